"""DuckDB SQL for the results of ``plans.series_steps``."""

from cotrend.plans.correlations_sql import AREA_SERIES
from cotrend.plans.reviews_sql import DATED_REVIEWS
from cotrend.plans.shared_sql import (
    DAILY_KEYWORD_COUNTS,
    DAILY_NEW_CASES,
    IS_FLAGGED,
    START_DATE_SQL,
    TYPED_CASES,
    WEEKLY_CORRELATION,
    trunc_to_week,
    pearson,
    strict_date,
)
from cotrend.plans.tables_sql import STORED_ROWS

PARSE_DATE = f"SELECT *, {strict_date('obs_date')} AS day FROM daily_cases"

FORMAT_DATE = "SELECT *, strftime(loaded_at, '%Y-%m-%d') AS loaded_on FROM daily_cases"

SHIFT_DATE = f"""
SELECT area_id, obs_date, obs_date - 6 AS span_start, span_start + ((8 - isodow(span_start)) % 7)::INT AS week
FROM ({TYPED_CASES}) WHERE obs_date > {START_DATE_SQL}
"""

MAX_DATE = f"SELECT table_name, loaded_at, max({strict_date('raw_date')}) AS mark FROM ({STORED_ROWS}) GROUP BY ALL"

BATCH_ROW_COUNT = f"SELECT table_name, loaded_at, count(*) AS stored_rows FROM ({STORED_ROWS}) GROUP BY ALL"

FILTER_AFTER_MARK = f"SELECT product_id, review_date, review FROM ({DATED_REVIEWS})"

LATEST_ROWS = f"{FILTER_AFTER_MARK} QUALIFY rank() OVER (PARTITION BY product_id ORDER BY review_date DESC) = 1"

KEYWORD_FLAG = (
    f"SELECT product_id, review_date, review, {IS_FLAGGED} AS flagged FROM reviews"
)

FILTER_FLAGGED = (
    f"SELECT product_id, review_date, review FROM reviews WHERE {IS_FLAGGED}"
)

DAILY_COUNT = f"SELECT * EXCLUDE (num_no_scent_reviews) FROM ({DAILY_KEYWORD_COUNTS})"

DAILY_FLAGGED_COUNT = f"""
SELECT * EXCLUDE (num_negative_reviews) FROM ({DAILY_KEYWORD_COUNTS}) WHERE num_no_scent_reviews > 0
"""

LEFT_JOIN_COUNTS = f"""
SELECT * REPLACE (nullif(num_no_scent_reviews, 0) AS num_no_scent_reviews) FROM ({DAILY_KEYWORD_COUNTS})
"""

PROJECT_RENAME = f"""
SELECT product_id AS series_id, review_date AS date, num_no_scent_reviews AS value FROM ({DAILY_KEYWORD_COUNTS})
"""

SORT_BY_DATE = (
    f"SELECT * FROM ({DAILY_KEYWORD_COUNTS}) ORDER BY review_date DESC, product_id"
)

RIGHT_JOIN_SERIES = f"""
SELECT c.area_id, obs_date, sum(num_no_scent_reviews)::BIGINT AS num_no_scent_reviews, number_of_cases
FROM ({DAILY_KEYWORD_COUNTS}) JOIN products p USING (product_id)
RIGHT JOIN ({DAILY_NEW_CASES}) c ON c.area_id = p.area_id AND obs_date = review_date GROUP BY ALL
"""

FILL_ZERO = f"SELECT * REPLACE (coalesce(num_no_scent_reviews, 0) AS num_no_scent_reviews) FROM ({RIGHT_JOIN_SERIES})"

WEEKLY_SUM = f"""
SELECT product_id, {trunc_to_week('review_date')} AS week, sum(COLUMNS('num_'))::BIGINT
FROM ({DAILY_KEYWORD_COUNTS}) GROUP BY ALL
"""

WEEKLY_GAP_FILL = f"""
WITH sums AS ({WEEKLY_SUM}), grid AS (
    SELECT product_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
    FROM sums GROUP BY product_id
)
SELECT product_id, week, coalesce(COLUMNS('num_'), 0) FROM grid LEFT JOIN sums USING (product_id, week)
"""

PEARSON_CORR = f"SELECT area_id, {pearson('x', 'y')} AS correlation_coeff FROM ({AREA_SERIES}) GROUP BY ALL"

ROUND_COEFFICIENT = f"""
SELECT product_id, week, round_even(correlation_coeff, 3) AS correlation_coeff FROM ({WEEKLY_CORRELATION})
"""
