"""DuckDB SQL for the results of ``plans.weekly``."""

from datetime import date

from cotrend.plans.shared_sql import PRECEDING_WEEKS_WINDOW, WEEKLY_CORRELATION
from cotrend.plans.weekly import HALF_YEAR_STARTS, LAST_REFRESH, QUARTER_STARTS


def weekly_correlation_before(cutoff: date) -> str:
    """Build SQL for the weekly table from rows loaded before ``cutoff``, adding the cutoff as ``as_of``."""
    return f"""(
    WITH reviews AS (SELECT * FROM main.reviews WHERE loaded_at < DATE '{cutoff}'),
         daily_cases AS (SELECT * FROM main.daily_cases WHERE loaded_at < DATE '{cutoff}')
    SELECT DATE '{cutoff}' AS as_of, * FROM ({WEEKLY_CORRELATION})
    )"""


REFRESH_WEEKLY_CORRELATION = f"""
WITH compared AS (
    SELECT f.*, CASE WHEN s.week IS NULL THEN 'insert'
                     WHEN s.num_no_scent_reviews <> f.num_no_scent_reviews THEN 'update'
                     WHEN s.number_of_cases_weekly <> f.number_of_cases_weekly THEN 'update' END AS change
    FROM ({WEEKLY_CORRELATION}) f LEFT JOIN {weekly_correlation_before(LAST_REFRESH)} s USING (product_id, week)
)
SELECT * EXCLUDE (change),
       coalesce(change, if(count(change) OVER earlier > 0, 'recompute', 'keep')) AS action
FROM compared WINDOW earlier AS (PARTITION BY product_id {PRECEDING_WEEKS_WINDOW})
"""

CORRELATION_AS_KNOWN = f"""
SELECT product_id, as_of, week, k.correlation_coeff AS known_coeff, f.correlation_coeff AS final_coeff
FROM ({' UNION ALL '.join(map(weekly_correlation_before, QUARTER_STARTS))}) k
LEFT JOIN ({WEEKLY_CORRELATION}) f USING (product_id, week)
QUALIFY week = max(week) OVER (PARTITION BY product_id, as_of)
"""

REPORT_WEEKLY_SERIES = f"""
SELECT product_id, week, (row_number() OVER (PARTITION BY product_id ORDER BY week))::INT AS position,
       num_no_scent_reviews, number_of_cases_weekly
FROM ({WEEKLY_CORRELATION})
"""

REPORT_CURRENT_CORRELATION = f"""
SELECT product_id, week, round_even(correlation_coeff, 3) AS correlation_coeff
FROM ({WEEKLY_CORRELATION}) QUALIFY week = max(week) OVER (PARTITION BY product_id)
"""

REPORT_CORRELATION_HISTORY = f"""
SELECT product_id, strftime(w.week, '%Y-%m-%d') AS week,
       (row_number() OVER (PARTITION BY product_id ORDER BY w.week DESC))::INT AS position, correlation_coeff
FROM ({WEEKLY_CORRELATION}) w
"""

REVIEWS_WITHOUT_RELOADS = """
SELECT * FROM reviews
QUALIFY (review IS NOT NULL AND review_date > '2020-01-01' AND length(review_date) = 10
         AND review_date = strftime(try_cast(review_date AS DATE), '%Y-%m-%d')
         AND loaded_at > min(loaded_at) OVER (PARTITION BY product_id, review_date, review)) IS NOT TRUE
"""

RESUMED_WEEKLY_ROWS = f"SELECT * EXCLUDE (action) FROM ({REFRESH_WEEKLY_CORRELATION}) WHERE action <> 'keep'"

WEEKLY_RUNNING_MOMENTS = f"""
SELECT product_id, week, count(*) OVER so_far AS weeks,
       avg(num_no_scent_reviews) OVER so_far AS mean_reviews, avg(number_of_cases_weekly) OVER so_far AS mean_cases,
       stddev_pop(num_no_scent_reviews) OVER so_far AS deviation_of_reviews,
       stddev_pop(number_of_cases_weekly) OVER so_far AS deviation_of_cases
FROM ({WEEKLY_CORRELATION}) WINDOW so_far AS (PARTITION BY product_id ORDER BY week)
"""

LATEST_WEEKLY_ROWS = f"SELECT * FROM ({WEEKLY_CORRELATION}) QUALIFY week = max(week) OVER (PARTITION BY product_id)"

CORRELATION_BY_PERIOD = f"""
SELECT product_id, {" + ".join(f"(week >= DATE '{boundary}')::INT" for boundary in HALF_YEAR_STARTS)} AS period,
       min(week) AS first_week, max(week) AS last_week, count(*) AS weeks,
       avg(num_no_scent_reviews) AS mean_reviews, avg(number_of_cases_weekly) AS mean_cases,
       CASE WHEN count(DISTINCT num_no_scent_reviews) > 1 AND count(DISTINCT number_of_cases_weekly) > 1
            THEN corr(num_no_scent_reviews, number_of_cases_weekly) END AS correlation_coeff
FROM ({WEEKLY_CORRELATION}) GROUP BY product_id, period
"""
