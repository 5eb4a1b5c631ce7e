"""Tests for column expressions on hand-picked inputs. The malformed JSON and HTML samples are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cotrend.functions import dates, html, json, stats, text
from tests.plain_pages import ElementParser
from tests.support import day, create_df, parse_timestamp


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict, dtype: str = "string") -> None:
        df = create_df(spark, f"value {dtype}", zip(expected))
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_outputs


def test_strict_date(check):
    malformed = [
        "2021-02-29",
        "2021-2-03",
        "2021-02-03 ",
        "2021-02-03\n",
        "2021-02-03T00",
        "0000-01-01",
        "２０２１-02-03",
        "",
        None,
    ]
    check(
        dates.strict_date, {"2020-02-29": day("2020-02-29"), **dict.fromkeys(malformed)}
    )


def test_required_date_raises_on_invalid_date(check):
    check(dates.required_date, {"2022-02-28": day("2022-02-28"), None: None})
    with pytest.raises(PySparkException, match="2022-02-30"):
        check(dates.required_date, {"2022-02-30": None})


def test_iso_text(check):
    check(
        dates.iso_text,
        {
            parse_timestamp("2022-02-06T00:00"): "2022-02-06",
            parse_timestamp("2022-02-06T23:59"): "2022-02-06",
        },
        "timestamp_ntz",
    )


def test_weeks_run_from_monday_to_sunday(check):
    check(
        dates.week_of,
        {day("2020-01-05"): day("2019-12-30"), day("2020-01-06"): day("2020-01-06")},
        "date",
    )


def test_dates_in_text(check):
    without_dates = [
        "none",
        "on February 30, 2022",
        "march 5, 2021",
        "March 5, 20211",
        "AMarch 5, 2021",
        "March 5, 0000",
    ]
    with_dates = {
        "Reviewed in Nowhere on February 14, 2022": [day("2022-02-14")],
        "on March 03, 2021, edited (April 5, 2021)": [
            day("2021-03-03"),
            day("2021-04-05"),
        ],
    }
    check(dates.dates_in_text, with_dates | dict.fromkeys(without_dates, []))


def test_dates_in_text_with_multiple_formats(check):
    expected = {"4 May 2021 or June 1, 2020": [day("2021-05-04"), day("2020-06-01")]}
    check(
        lambda label: dates.dates_in_text(label, [dates.MONTH_FIRST, dates.DAY_FIRST]),
        expected,
    )


def test_strip_text(check):
    check(
        text.strip_text,
        {
            "\t\u00a0a \r": "a",
            "\x1c\u3000a b\x85": "a b",
            "\u200ba": "\u200ba",
            " ": "",
            None: None,
        },
    )


def test_remove_emoji(check):
    check(
        text.remove_emoji,
        {
            "no scent \U0001f621": "no scent ",
            "\U0001f44e": "",
            "香り ok": " ok",
            "bad \U0001f922": "bad \U0001f922",
            "\U0001f468\u200d\U0001f469": "\u200d",
            "ⓁⓂ\U0001f251\U0001f252": "Ⓛ\U0001f252",
        },
    )


def test_mentions(check):
    check(
        text.mentions,
        {
            "No SCENT": True,
            "Fluorescent": True,
            "Smells great": True,
            "sent": False,
            "": False,
            None: None,
        },
    )
    check(
        lambda review: text.mentions(review, r"\bodou?r|ÉTÉ"),
        {"ODOR": True, "deodorant": False, "été": True},
    )


def test_denies_scent(check):
    negations = [
        "No scent",
        "UNSCENTED!",
        "can’t even really smell it",
        "not, I think, fragranced",
        "weak -\nsmell",
    ]
    non_matches = [
        "scent? no",
        "No. Scent is fine",
        "no one two three scent",
        "piano scent",
        "no fluorescent",
        "unscented's",
        "no' scent",
    ]
    check(
        text.denies_scent,
        dict.fromkeys(negations, True) | dict.fromkeys(non_matches, False),
    )


def test_make_bigrams(check):
    check(
        lambda review: text.make_bigrams(text.words(review)),
        {"Él, 2 b-c": ["él b", "b c"], "one": [], "": []},
    )


def test_is_json(check):
    valid = ["{}", " [1, 2]\n", "5", '"text"', "null", '{"a": 1, "a": 2}']
    malformed = [
        "",
        "{} {}",
        "{},{}",
        '{},"end":1}',
        "1]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '"a\nb"',
        "{} // c",
        None,
    ]
    check(json.is_json, dict.fromkeys(valid, True) | dict.fromkeys(malformed, False))


def test_duplicate_outer_json_keys_use_last_value(check):
    cases = {
        '{"All": {"dates": {"a": 1}, "dates": 7}}': None,
        '{"All": {"dates": 7, "dates": {"a": 2}}}': {"a": 2},
        '{"All": {"dates": {"a": 1}}, "All": {"dates": {"a": "3", "b": 4}}}': {
            "a": None,
            "b": 4,
        },
        '{"All": {"dates": "{}"}}': None,
    }
    check(
        lambda payload: json.extract_history_totals(
            payload, json.parse_history(payload)
        ),
        cases,
    )


def test_for_display_rounds_half_to_even(check):
    check(
        stats.for_display,
        {0.0625: 0.062, 0.1875: 0.188, -0.0625: -0.062, None: None},
        "double",
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a</p", ["a"]),
        ("<p>a<b title='x>y", ["a"]),
        ("<p>a<!-- </p> b", ["a"]),
        ("<p>a<script>b</p>", ["a"]),
        ("<p>a<!-->b<?x?>c<", ["abc<"]),
        ("<p>&am<b>p;</p>", ["&amp;"]),
        pytest.param(
            f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="overlong entities"
        ),
        ("<p/>a<p title=b/>c", ["", "c"]),
        ("<p>a<scripted>b</P >c", ["ab"]),
    ],
)
def test_find_elements_handles_truncated_and_unusual_markup(page, texts):
    assert html.find_elements(page, [("p", None)]) == [
        (0, content) for content in texts
    ]


MARKUP = [
    "<div>",
    "<div class=a>",
    "<DIV id='>' Class=\"a\">",
    "<div class='a b'>",
    "</div>",
    "<p>",
    "</p>",
    "<br>",
    "</b>",
    "<br/>",
]
CONTENT = [
    "x",
    " ",
    "\n",
    "&amp;",
    "&lt ",
    "&#65;",
    "1 < 2",
    "<!-- <p> -->",
    "<script><p></script>",
    "<style>p>b{}</style>",
]


def test_find_elements_matches_stdlib_parser_on_random_pages():
    rng = random.Random(9)
    selectors = [("div", "a"), ("p", None)]
    for _ in range(5_000):
        page = "".join(rng.choices(MARKUP + CONTENT, k=rng.randrange(26)))
        elements = [
            ((element.tag, element.css_class), element.text)
            for element in ElementParser(page).all
        ]
        expected = [
            (selectors.index(selector), content)
            for selector, content in elements
            if selector in selectors
        ]
        assert html.find_elements(page, selectors) == expected, page
