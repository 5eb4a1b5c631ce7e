"""DuckDB SQL for the series shared by multiple queries, written for clarity rather than speed."""

START_DATE_SQL = "DATE '2020-01-01'"
IS_FLAGGED = "regexp_matches(review, 'scent|smell|fragrance', 'i')"
WORDS = r"regexp_extract_all(lower(review), '\p{L}+')"
PRECEDING_WEEKS_WINDOW = (
    "ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def strict_date(expr: str) -> str:
    well_formed = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} > '0001'"
    return f"CASE WHEN {well_formed} THEN try_cast({expr} AS DATE) END"


def trunc_to_week(date_expr: str) -> str:
    return f"date_trunc('week', {date_expr})::DATE"


def pearson(x: str, y: str, over: str = "") -> str:
    both_vary = (
        f"min({x}) {over} < max({x}) {over} AND min({y}) {over} < max({y}) {over}"
    )
    return f"CASE WHEN {both_vary} THEN corr({x}, {y}) {over} END"


TYPED_REVIEWS = (
    f"SELECT * REPLACE ({strict_date('review_date')} AS review_date) FROM reviews"
)

TYPED_CASES = (
    f"SELECT * REPLACE ({strict_date('obs_date')} AS obs_date) FROM daily_cases"
)

DAILY_KEYWORD_COUNTS = f"""
SELECT product_id, review_date, count(review) AS num_negative_reviews,
       count(*) FILTER ({IS_FLAGGED}) AS num_no_scent_reviews
FROM ({TYPED_REVIEWS}) WHERE review_date > {START_DATE_SQL} GROUP BY ALL
"""

DAILY_NEW_CASES = f"""
WITH totals AS (
    SELECT * FROM ({TYPED_CASES}) WHERE obs_date > {START_DATE_SQL} AND number_of_cases IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, obs_date ORDER BY loaded_at DESC, number_of_cases DESC) = 1
)
SELECT area_id, obs_date, number_of_cases,
       coalesce(number_of_cases - lag(number_of_cases) OVER by_day, 0) AS new_cases,
       (obs_date - lag(obs_date) OVER by_day)::INT AS days_since_previous
FROM totals WINDOW by_day AS (PARTITION BY area_id ORDER BY obs_date)
"""

CASE_WEEKS = f"""
WITH sums AS (
    SELECT area_id, {trunc_to_week('obs_date')} AS week, sum(new_cases) AS cases, count(*) AS days
    FROM ({DAILY_NEW_CASES}) GROUP BY ALL
), grid AS (
    SELECT area_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM sums GROUP BY area_id
)
SELECT area_id, week, coalesce(cases, 0)::BIGINT AS number_of_cases_weekly, coalesce(days, 0)::INT AS days_reported
FROM grid LEFT JOIN sums USING (area_id, week) WHERE week > {START_DATE_SQL}
"""


def join_to_case_days(reviews_sql: str) -> str:
    """Build SQL that keeps rows whose product's area has a case total on ``review_date``, adding area and week."""
    return f"""
    SELECT r.*, p.area_id, {trunc_to_week('r.review_date')} AS week
    FROM ({reviews_sql}) r JOIN products p USING (product_id)
    JOIN ({DAILY_NEW_CASES}) c ON c.area_id = p.area_id AND c.obs_date = r.review_date
    """


WEEKLY_CORRELATION = f"""
WITH series AS (
    SELECT product_id, week, coalesce(sum(num_no_scent_reviews), 0)::BIGINT AS num_no_scent_reviews,
           number_of_cases_weekly
    FROM products JOIN ({CASE_WEEKS}) USING (area_id)
    LEFT JOIN ({join_to_case_days(DAILY_KEYWORD_COUNTS)}) USING (product_id, week) GROUP BY ALL
)
SELECT *, {pearson('num_no_scent_reviews', 'number_of_cases_weekly', 'OVER earlier')} AS correlation_coeff
FROM series WINDOW earlier AS (PARTITION BY product_id {PRECEDING_WEEKS_WINDOW})
"""

AREA_WEEKLY_CORRELATION = f"""
WITH series AS (
    SELECT area_id, week, coalesce(sum(num_negative_reviews), 0)::BIGINT AS num_negative_reviews,
           coalesce(sum(num_no_scent_reviews), 0)::BIGINT AS num_no_scent_reviews, number_of_cases_weekly
    FROM ({CASE_WEEKS}) LEFT JOIN ({join_to_case_days(DAILY_KEYWORD_COUNTS)}) USING (area_id, week)
    WHERE area_id IN (SELECT area_id FROM products) GROUP BY ALL
)
SELECT *, {pearson('num_no_scent_reviews', 'number_of_cases_weekly', 'OVER earlier')} AS correlation_coeff
FROM series WINDOW earlier AS (PARTITION BY area_id {PRECEDING_WEEKS_WINDOW})
"""
