"""DuckDB SQL for the results of ``plans.tables``."""

from cotrend.plans.shared_sql import (
    DAILY_KEYWORD_COUNTS,
    START_DATE_SQL,
    trunc_to_week,
    strict_date,
)
from cotrend.plans.tables import RECENT_WATERMARK

STORED_ROWS = """
SELECT 'daily_cases' AS table_name, area_id AS series_id, obs_date AS raw_date, loaded_at,
       number_of_cases IS NULL AS lacks_value
FROM daily_cases
UNION ALL SELECT 'reviews', product_id, review_date, loaded_at, review IS NULL FROM reviews
"""

READ_MARKS = f"""
WITH listed AS (
    SELECT 'daily_cases' AS table_name, area_id AS series_id FROM areas UNION SELECT 'reviews', product_id FROM products
), marks AS (
    SELECT table_name, series_id, greatest(max({strict_date('raw_date')}), {START_DATE_SQL}) AS mark,
           count(loaded_at) AS stored_rows
    FROM ({STORED_ROWS}) FULL JOIN listed USING (table_name, series_id) GROUP BY ALL
)
SELECT *, (max(mark) OVER (PARTITION BY table_name) - mark)::INT AS days_behind FROM marks
"""

QUARANTINE_STORED_ROWS = f"""
SELECT table_name, series_id, raw_date, loaded_at,
       CASE WHEN raw_date IS NULL THEN 'null_date' WHEN {strict_date('raw_date')} IS NULL THEN 'bad_date'
            WHEN lacks_value THEN 'null_value' END AS reason
FROM ({STORED_ROWS}) WHERE reason IS NOT NULL
"""

REVIEWS_AFTER_MARK = "SELECT product_id, review_date, review FROM reviews WHERE review_date > '2020-01-01'"

LOAD_DELAY_PROFILE = f"""
WITH delays AS (
    SELECT table_name, date_trunc('quarter', day)::DATE AS quarter,
           (({trunc_to_week('loaded_at')} - {trunc_to_week('day')}) // 7)::INT AS delay_weeks, count(*) AS stored_rows
    FROM (SELECT *, {strict_date('raw_date')} AS day FROM ({STORED_ROWS})) WHERE day > {START_DATE_SQL} GROUP BY ALL
)
SELECT *, sum(stored_rows) OVER (whole ORDER BY delay_weeks) / sum(stored_rows) OVER whole AS share_loaded
FROM delays WINDOW whole AS (PARTITION BY table_name, quarter)
"""

COUNTS_AFTER_MARK = f"SELECT * FROM ({DAILY_KEYWORD_COUNTS}) WHERE review_date > DATE '{RECENT_WATERMARK}'"
