"""DuckDB SQL for the final tables of ``plans.streams``."""

from cotrend.plans.cases_sql import USABLE_ENTRIES
from cotrend.plans.shared_sql import (
    DAILY_KEYWORD_COUNTS,
    START_DATE_SQL,
    TYPED_CASES,
    TYPED_REVIEWS,
)

STREAM_INGEST_CASES = f"""
WITH offers AS ({USABLE_ENTRIES}),
reach AS (SELECT area_id, fetched_at, payload_id, max(obs_date) AS last_date FROM offers GROUP BY ALL)
SELECT area_id, obs_date, number_of_cases, fetched_at AS loaded_at FROM offers o
WHERE obs_date > {START_DATE_SQL} AND NOT EXISTS (
    SELECT 1 FROM reach r WHERE r.area_id = o.area_id AND r.last_date >= o.obs_date
                            AND (r.fetched_at, r.payload_id) < (o.fetched_at, o.payload_id))
"""

STREAM_DAILY_KEYWORD_COUNTS = f"""
SELECT * FROM ({DAILY_KEYWORD_COUNTS})
JOIN (SELECT product_id, review_date, max(loaded_at) AS last_loaded_at FROM ({TYPED_REVIEWS}) GROUP BY ALL)
USING (product_id, review_date)
"""

STREAM_DAILY_NEW_CASES = f"""
WITH offers AS (
    SELECT area_id, obs_date, loaded_at, max(number_of_cases) AS number_of_cases
    FROM ({TYPED_CASES}) WHERE obs_date > {START_DATE_SQL} AND number_of_cases IS NOT NULL GROUP BY ALL
), reach AS (SELECT area_id, loaded_at, max(obs_date) AS last_date FROM offers GROUP BY ALL)
SELECT area_id, obs_date, number_of_cases,
       coalesce(number_of_cases - lag(number_of_cases) OVER (PARTITION BY area_id ORDER BY obs_date), 0) AS new_cases,
       loaded_at
FROM offers o
WHERE NOT EXISTS (
    SELECT 1 FROM reach r WHERE r.area_id = o.area_id AND r.loaded_at < o.loaded_at AND r.last_date >= o.obs_date)
"""
