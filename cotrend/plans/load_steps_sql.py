"""DuckDB SQL equivalents of the queries in ``plans.load_steps`` that need no HTML parsing."""

from cotrend.plans.cases_sql import (
    PAYLOAD_ENTRIES,
    PAYLOAD_VERDICTS,
    RESET_AND_BACKFILL,
    USABLE_ENTRIES,
)
from cotrend.plans.reviews_sql import STRIPPED_REVIEW, REVIEW_WITHOUT_EMOJI
from cotrend.plans.shared_sql import START_DATE_SQL, TYPED_REVIEWS

JSON_PATH = f"""
SELECT payload_id, body ->> '$.All.country' AS country, (body ->> '$.All.population')::BIGINT AS population,
       list_unique(json_keys(body, '$.All.dates'))::INT AS dates
FROM (SELECT payload_id, if(verdict = 'ok', body, NULL) AS body FROM ({PAYLOAD_VERDICTS})) WHERE body IS NOT NULL
"""

MAP_TO_ROWS = (
    f"SELECT payload_id, key, number_of_cases AS value FROM ({PAYLOAD_ENTRIES})"
)

JSON_PAYLOAD_SCAN = f"SELECT area_id, obs_date, number_of_cases, fetched_at, payload_id FROM ({USABLE_ENTRIES})"

RUN_DATE_GUARD = f"""
WITH marks AS (SELECT product_id, max(review_date) AS stored FROM ({TYPED_REVIEWS}) GROUP BY ALL)
SELECT DISTINCT product_id, crawled_at, greatest(stored, {START_DATE_SQL}) AS mark, crawled_at::DATE > mark AS is_due
FROM review_pages LEFT JOIN marks USING (product_id)
"""

STRIP_TEXT = f"SELECT product_id, review_date, {STRIPPED_REVIEW} AS review FROM reviews"

REMOVE_EMOJI = (
    f"SELECT product_id, review_date, {REVIEW_WITHOUT_EMOJI} AS review FROM reviews"
)

CREATED_TABLE_SIZES = """
SELECT 'daily_cases' AS table_name, count(*) AS stored_rows FROM daily_cases
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT unnest(['daily_counts', 'weekly_correlation']), 0
"""

REVIEW_TABLE = "SELECT * FROM reviews"

TABLE_SIZES_AFTER_DROP = (
    f"SELECT * FROM ({CREATED_TABLE_SIZES}) WHERE table_name <> 'daily_cases'"
)

RESTATED_CASE_TABLE = f"""
SELECT * FROM daily_cases UNION ALL SELECT * REPLACE (obs_date::VARCHAR AS obs_date) FROM ({RESET_AND_BACKFILL})
"""
