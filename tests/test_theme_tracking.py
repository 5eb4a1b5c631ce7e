"""Tests for the weekly shares of predefined themes, using synthetic reviews."""

import pytest

from cotrend.models import themes
from cotrend.operators.weekly import WEEKLY_CASES_COL
from tests.support import assert_rows_equal, day, create_df, count_shuffles_above

WEEKS = [day("2021-01-04"), day("2021-01-11"), day("2021-01-18")]


def run_theme_tracking(spark):
    """Track themes where area 7 reports cases on Mondays only, area 8 has no cases and product 4 has no area."""
    theme_words = [
        ("wick", "wick", "wick soot"),
        ("soot", "wick", "wick soot"),
        ("van",) * 3,
        ("lid",) * 3,
    ]
    reviews = [
        (1, "2021-01-04", "Wick, soot and a van"),
        (2, "2021-01-04", "soot"),
        (1, "2021-01-05", "van van"),
        (2, "2021-01-11", "van"),
        (1, "2021-01-18", "nothing"),
        (1, "2021-01-18", None),
        (1, "2020-12-28", "lid"),
        (1, "2021-01-99", "wick"),
        (3, "2021-01-04", "wick"),
        (4, "2021-01-04", "wick"),
    ]
    weekly_cases = [
        (7, week, 10 * week_index, 1) for week_index, week in enumerate(WEEKS)
    ]
    return themes.track_themes(
        create_df(spark, "word string, theme_id string, top_words string", theme_words),
        create_df(
            spark, "product_id bigint, review_date string, review string", reviews
        ),
        create_df(
            spark,
            f"area_id bigint, week date, {WEEKLY_CASES_COL} bigint, reported_days int",
            weekly_cases,
        ),
        create_df(
            spark,
            "product_id bigint, area_id bigint",
            [(1, 7), (2, 7), (3, 8), (4, None)],
        ),
    )


def test_theme_week_grid_is_not_shuffled(spark):
    assert count_shuffles_above(run_theme_tracking(spark), "Generate inline(weeks") == 0


@pytest.mark.parametrize("broadcast_words", [0, 100])
def test_shares_use_only_reported_days_and_include_all_observed_themes(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(themes, "MAX_BROADCAST_WORDS", broadcast_words)
    monkeypatch.setattr("cotrend.operators.weekly.REVIEWS_PER_TASK", 2)
    expected_by_theme = {
        ("wick", "wick soot"): [
            (3, 0.75, 0, None),
            (0, 0.0, 10, None),
            (0, None, 20, -1.0),
        ],
        ("van", "van"): [(1, 0.25, 0, None), (1, 1.0, 10, None), (0, None, 20, 1.0)],
        ("lid", "lid"): [(0, 0.0, 0, None), (0, 0.0, 10, None), (0, None, 20, None)],
    }
    expected = [
        (7, *theme, week, *row)
        for theme, rows in expected_by_theme.items()
        for week, row in zip(WEEKS, rows)
    ]
    assert_rows_equal(run_theme_tracking(spark), expected)
