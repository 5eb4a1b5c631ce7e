"""Generators for small input tables with a high proportion of edge cases.

All text, markup and JSON here is synthetic, and much of it is intentionally malformed.
"""

import random
from datetime import date, datetime, time, timedelta

REVIEW_BLOCK_TAG = '<div class="a-row a-spacing-small review-data">'
DATE_LABEL_TAG = '<span class="a-size-base a-color-secondary review-date">'

FIRST_DAY = date(2019, 12, 26)
NUM_DAYS = 800

BAD_DATES = [
    None,
    "",
    "NaT",
    "2020-02-30",
    "2020-3-05",
    " 2020-03-05",
    "2020-03-05\n",
    "2020-03-05T00:00",
    "0000-01-01",
    "03/05/2020",
]

TEXTS = [
    None,
    "",
    " \u00a0\t",
    "The media could not be loaded.",
    "\x1f The media could not be loaded.\u3000",
    "No SCENT at all",
    "no. Smell is fine",
    "Can’t really even smell it!",
    "not one two three fragrance",
    "zero 2nd whiff: scent?",
    "Fluorescent, unscented; scented, SCENTED",
    "smell smell smell",
    "casino scent",
    "\U0001d41ano scent",
    "scentless's wax \U0001f621 ",
    "\U0001f44e",
    "香り ok \U0001f922\u200d",
    "CONTREFAÇON for $5, 8 oz. and late",
    "ozs of broken glass, refund my money",
    "two\nlines of soot",
]

EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "{}",
    '[{"All": {"dates": {"2022-03-30": 1}}}]',
    '{"all": {"dates": {"2022-03-30": 1}}}',
    '{"All": {"dates": []}}',
    '{"All": {"dates": ""}}',
    '{"All": 5}',
    '{"All": {"dates": {}}}',
    '{"All": {"dates": {"2022-03-30": 1}}} x',
    '{"All": {"dates": {"2022-03-30": 1}}}, "x": 1',
    '{"All": {"dates": {"2022-03-30": 1}}}]',
    '{"All": {"dates": {"2022-03-30": 1}}',
    "{'All': {'dates': {'2022-03-30': 1}}}",
]

EDGE_CASE_VALUES = [
    "null",
    '"7"',
    '" 7"',
    '"\\u0037"',
    "7.0",
    "7e1",
    "true",
    "[7]",
    '{"a": 1, "a": 2}',
    "9223372036854775808",
    "-3",
]


def label(day: date) -> str:
    return (
        f"{DATE_LABEL_TAG}Reviewed in Nowhere on {day:%B} {day.day}, {day.year}</span>"
    )


def review_page(reviews: list[tuple[date | None, str | None]]) -> str:
    """Build a well-formed page: two featured date labels, then a label and text block per review (omitted if None)."""
    cards = [
        (label(day) if day else "")
        + (f"{REVIEW_BLOCK_TAG}{text}\n</div>" if text else "")
        for day, text in reviews
    ]
    return label(date(2021, 5, 1)) + label(date(2021, 5, 2)) + "".join(cards)


def _generate_date_and_load_time(
    rng: random.Random, day: date
) -> tuple[str | None, datetime]:
    """Return a raw, occasionally invalid date string and the timestamp of the weekly run that loaded it."""
    load_date = day + timedelta(7 - day.weekday() + 7 * rng.choice([0] * 8 + [1, 15]))
    raw_date = rng.choice(BAD_DATES) if rng.random() < 0.05 else day.isoformat()
    return raw_date, datetime.combine(load_date, time(rng.choice([0, 20])))


def _generate_reviews(rng: random.Random) -> list[tuple]:
    rows = []
    for product_id, count in {
        1: 1500,
        2: 500,
        3: 300,
        4: 200,
        5: 40,
        6: 40,
        7: 40,
        8: 200,
        9: 3,
        99: 40,
    }.items():
        for _ in range(count):
            day = FIRST_DAY + timedelta(
                rng.choice([rng.randrange(NUM_DAYS)] * 8 + [rng.randrange(12), 300])
            )
            raw_date, loaded_at = _generate_date_and_load_time(rng, day)
            rows += [(product_id, raw_date, rng.choice(TEXTS), loaded_at)] * rng.choice(
                [1, 1, 1, 2]
            )
    return rows


def _generate_daily_cases(rng: random.Random) -> list[tuple]:
    # Area ID -> (start day offset, end day offset, fraction of days reported, scale of the daily increases).
    area_profiles = {
        1: (0, 790, 0.9, 40),
        2: (0, 790, 0.15, 10**5),
        3: (200, 500, 1, 9),
        4: (0, 790, 1, 0),
        5: (7, 10, 1, 5),
    }
    area_profiles |= {
        7: (40, 42, 1, 5),
        8: (0, 790, 1, 60),
        9: (0, 700, 1, 30),
        77: (0, 790, 0.9, 7),
    }
    rows = [
        (10, "NaT", 5, datetime(2020, 2, 3)),
        (11, "2020-02-01", None, datetime(2020, 2, 3)),
    ]
    for area_id, (
        start_offset,
        end_offset,
        report_rate,
        scale,
    ) in area_profiles.items():
        total = 0
        for offset in range(start_offset, end_offset):
            total += scale * rng.randrange(1 + 20 * (offset % 150 < 40))
            for _ in range((rng.random() < report_rate) * rng.choice([1, 1, 1, 2, 3])):
                raw_date, loaded_at = _generate_date_and_load_time(
                    rng, FIRST_DAY + timedelta(offset)
                )
                rows.append(
                    (
                        area_id,
                        raw_date,
                        rng.choice([total] * 20 + [None, total - scale, total + scale]),
                        loaded_at,
                    )
                )
    return rows


def _generate_case_payloads(rng: random.Random) -> list[tuple]:
    bodies = list(EDGE_CASE_BODIES)
    for _ in range(60):
        latest_date = rng.choice([date(2020, 1, 4), date(2022, 2, 20)]) + timedelta(
            rng.randrange(20)
        )
        keys = [
            (latest_date - timedelta(rng.randrange(15))).isoformat() for _ in range(12)
        ]
        keys += ["latest", "2022-02-30", "2022-4-01"]
        values = EDGE_CASE_VALUES * rng.randrange(2) + [
            str(rng.randrange(3)) for _ in range(15)
        ]
        entries = ",\n".join(
            f'"{key}" : {rng.choice(values)}'
            for key in rng.sample(keys, rng.randrange(len(keys)))
        )
        bodies.append(
            f'{{"North": {{"dates": {{"2022-04-01": 1}}}}, "All": {{"note": "a\\":", "dates": {{{entries}}}}}}}\n'
        )
    payload_ids = rng.sample(range(1000), len(bodies))
    statuses = [200] * len(EDGE_CASE_BODIES) + rng.choices(
        [200, 399, 400, None], [12, 1, 1, 1], k=60
    )
    return [
        (
            payload_id,
            rng.choice([1, 2, 5, 6]),
            datetime(2022, 3, rng.randrange(1, 6)),
            status,
            body,
        )
        for payload_id, status, body in zip(payload_ids, statuses, bodies)
    ]


def _generate_messy_review_html(rng: random.Random, day: date) -> str:
    text = rng.choice(TEXTS) or ""
    labels = [
        "",
        f"{DATE_LABEL_TAG} </span>",
        f"{DATE_LABEL_TAG}on February 30, 2022 or XMay 1, 2022</span>",
        f"<!-- {label(day)} -->",
    ]
    labels += [
        label(day).replace("</span>", ", <span>edited</span> March 09, 2022</SPAN>"),
        label(day) * 2,
    ]
    blocks = [
        "",
        f"{REVIEW_BLOCK_TAG}{text}</div>",
        f"{REVIEW_BLOCK_TAG}<b>{text}<br>&amp &lt;3 &nosuch; a < b\n<div>inner&#10;part</div>"
        "<script>'</div>'</script>&nbsp;\n</div>",
        f"<DIV title='a > b' CLASS='a-row a-spacing-small review-data'>{text}\n{REVIEW_BLOCK_TAG}nested\n</div></DIV>",
        f'<div class="a-row a-spacing-small review-data reply">{text}\n</div>',
    ]
    return rng.choice([label(day)] * 12 + labels) + rng.choice(
        [f"{REVIEW_BLOCK_TAG}<span>{text}</span>\n</div>"] * 10 + blocks
    )


def _generate_review_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for product_id in (1, 2, 9, 50):
        for hours in rng.sample(range(0, 30 * 24, 10), 9):
            crawled_at = datetime(2022, 2, 25) + timedelta(hours=hours)
            day = crawled_at.date() + timedelta(rng.choice([0, 0, -3, 4]))
            for page_no in sorted(rng.sample(range(1, 10), rng.randrange(1, 9))):
                days = [
                    day := day - timedelta(rng.choice([0, 0, 1, 1, 2, -1]))
                    for _ in range(rng.randrange(5))
                ]
                html = review_page([]) * (rng.random() < 0.9) + "".join(
                    _generate_messy_review_html(rng, day) for day in days
                )
                html = rng.choice(
                    [html] * 12 + [None, f"{html}{REVIEW_BLOCK_TAG}cut off &am"]
                )
                status = rng.choice([200] * 8 + [503, None])
                rows += [(product_id, crawled_at, page_no, status, html)] * rng.choice(
                    [1, 1, 1, 3]
                )
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    categories = {
        1: "candle",
        2: "candle",
        3: None,
        4: "unknown",
        5: "Candle",
        6: "soap",
        7: "soap",
        8: "all",
        9: "lamp",
        10: "lamp",
    }
    product_areas = {1: 1, 2: 1, 3: 2, 4: 3, 5: None, 6: 6, 7: 5, 8: 4, 9: 7, 10: 77}
    provinces = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: None, 8: 1, 9: 1}
    populations = {
        1: 50_000,
        2: 10**9,
        3: 800,
        4: 1_000,
        5: None,
        6: 0,
        7: 10,
        8: -1,
        9: 7,
    }
    topics = {
        "scent": ["SCENT", "smell", "smell"],
        "price": ["$", "refund", "oz."],
        "fake": ["contrefaçon", "late"],
        "none": [""],
    }
    pages = [
        None,
        "<p>nothing",
        "<article></article><ARTICLE>a<article class=ad>b</article>c",
        "<section><div class='ad'>x<b>y</section>z</div><div class=AD>no</div><div class='ad '>no</div>",
        '<div class=ad>1<div class="ad">2</p></div><style>b{}</style><!-- c -->&copy &#x41;&bogus;\r\n</div>',
    ]
    return {
        "reviews": _generate_reviews(rng),
        "daily_cases": _generate_daily_cases(rng),
        "case_payloads": _generate_case_payloads(rng),
        "review_pages": _generate_review_pages(rng),
        "products": [
            (product_id, None, category, product_areas[product_id])
            for product_id, category in categories.items()
        ],
        "areas": [
            (area_id, None, province, populations[area_id])
            for area_id, province in provinces.items()
        ],
        "labelled_reviews": [
            (
                label_id,
                None,
                rng.choice([None, date(2021, 6, 30), date(2021, 7, 1)]),
                rng.choice(TEXTS),
                rng.choice([None, True, False]),
            )
            for label_id in range(200)
        ],
        "topic_keywords": [
            (topic, keyword)
            for topic, keywords in topics.items()
            for keyword in keywords
        ],
        "pages": [(page_id, None, html) for page_id, html in enumerate(pages)],
    }
