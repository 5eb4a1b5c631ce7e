"""DuckDB SQL equivalents of the queries in ``plans.correlations``."""

from cotrend.plans.cases_sql import AREA_COMOVEMENT_GROUPS
from cotrend.plans.reviews_sql import NEGATION_AWARE_COUNTS
from cotrend.plans.shared_sql import (
    AREA_WEEKLY_CORRELATION,
    PRECEDING_WEEKS_WINDOW,
    WEEKLY_CORRELATION,
    join_to_case_days,
    pearson,
)

PRODUCT_SERIES = f"""
SELECT product_id, week, num_no_scent_reviews AS x, number_of_cases_weekly AS y FROM ({WEEKLY_CORRELATION})
"""

AREA_SERIES = f"""
SELECT area_id, week, num_no_scent_reviews AS x, number_of_cases_weekly AS y, num_negative_reviews AS z
FROM ({AREA_WEEKLY_CORRELATION})
"""

OVERALL_FIT = f"""
count(*)::INT AS weeks, sum(x)::BIGINT AS flagged_reviews, sum(y)::BIGINT AS cases,
{pearson('x', 'y')} AS correlation_coeff,
CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
"""

OVERALL_CORRELATION = (
    f"SELECT product_id, {OVERALL_FIT} FROM ({PRODUCT_SERIES}) GROUP BY ALL"
)

TOP_CORRELATED_PRODUCTS = f"""
SELECT coalesce(category, 'unknown') AS category, (row_number() OVER best_first)::INT AS position,
       product_id, flagged_reviews, correlation_coeff
FROM ({OVERALL_CORRELATION}) JOIN products p USING (product_id)
WHERE correlation_coeff IS NOT NULL AND flagged_reviews >= 20
WINDOW best_first AS (PARTITION BY coalesce(p.category, 'unknown')
                      ORDER BY round(correlation_coeff, 9) DESC, product_id)
QUALIFY position <= 10
"""

ROLLING_CORRELATION = f"""
SELECT product_id, week,
       CASE WHEN count(*) OVER last_13 = 13 THEN {pearson('x', 'y', 'OVER last_13')} END AS coeff_13w,
       CASE WHEN count(*) OVER last_26 = 26 THEN {pearson('x', 'y', 'OVER last_26')} END AS coeff_26w
FROM ({PRODUCT_SERIES})
WINDOW last_13 AS (PARTITION BY product_id ORDER BY week ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING),
       last_26 AS (PARTITION BY product_id ORDER BY week ROWS BETWEEN 26 PRECEDING AND 1 PRECEDING)
"""

LAGGED_CORRELATION = f"""
WITH points AS ({PRODUCT_SERIES}),
lags AS (SELECT product_id, unnest(range(-8, 9))::INT AS lag_weeks FROM points GROUP BY product_id),
fits AS (
    SELECT product_id, (b.week - a.week) // 7 AS lag_weeks, count(*) AS pairs,
           {pearson('a.x', 'b.y')} AS correlation_coeff
    FROM points a JOIN points b USING (product_id) WHERE abs(b.week - a.week) <= 56 GROUP BY ALL
)
SELECT product_id, lags.lag_weeks, coalesce(pairs, 0)::INT AS pairs, correlation_coeff,
       correlation_coeff IS NOT NULL AND row_number() OVER best_first = 1 AS is_best
FROM lags LEFT JOIN fits USING (product_id, lag_weeks)
WINDOW best_first AS (PARTITION BY product_id
                      ORDER BY round(correlation_coeff, 9) DESC NULLS LAST, abs(lag_weeks), lag_weeks)
"""

RANK_CORRELATION = f"""
WITH points AS ({PRODUCT_SERIES}), compared AS (
    SELECT product_id, a.week, sum(sign(a.x - b.x)) AS x_rank, sum(sign(a.y - b.y)) AS y_rank,
           sum(sign(a.x - b.x) * sign(a.y - b.y)) AS balance,
           count(*) FILTER (a.x <> b.x) AS unequal_x, count(*) FILTER (a.y <> b.y) AS unequal_y
    FROM points a JOIN points b USING (product_id) GROUP BY ALL
)
SELECT product_id, count(*)::INT AS weeks, {pearson('x_rank', 'y_rank')} AS spearman,
       sum(balance) / nullif(sqrt(sum(unequal_x) * sum(unequal_y)), 0) AS kendall
FROM compared GROUP BY ALL
"""

CORRELATION_BREAKPOINT = f"""
WITH points AS ({PRODUCT_SERIES}), splits AS (
    SELECT product_id, s.week AS break_week,
           count(*) FILTER (p.week < s.week) AS n1, {pearson('p.x', 'p.y', 'FILTER (p.week < s.week)')} AS coeff_before,
           count(*) FILTER (p.week >= s.week) AS n2, {pearson('p.x', 'p.y', 'FILTER (p.week >= s.week)')} AS coeff_after
    FROM points s JOIN points p USING (product_id) GROUP BY ALL
)
SELECT product_id, break_week, coeff_before, coeff_after,
       (atanh(coeff_after) - atanh(coeff_before)) / sqrt(1 / (n1 - 3) + 1 / (n2 - 3)) AS score
FROM splits WHERE n1 >= 10 AND n2 >= 10 AND abs(coeff_before) < 0.999999 AND abs(coeff_after) < 0.999999
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY round(abs(score), 9) DESC, break_week) = 1
"""

CONFOUNDER_ADJUSTED_CORRELATION = f"""
WITH points AS (
    SELECT *, x - lag(x) OVER by_week AS dx, y - lag(y) OVER by_week AS dy
    FROM ({AREA_SERIES}) WINDOW by_week AS (PARTITION BY area_id ORDER BY week)
), fits AS (
    SELECT area_id, {pearson('x', 'y')} AS plain_coeff, {pearson('dx', 'dy')} AS change_coeff,
           {pearson('x / z', 'y', 'FILTER (z > 0)')} AS share_coeff,
           {pearson('x', 'z')} AS xz, {pearson('y', 'z')} AS yz
    FROM points GROUP BY ALL
)
SELECT * EXCLUDE (xz, yz), CASE WHEN 1 - xz ^ 2 >= 1e-9 AND 1 - yz ^ 2 >= 1e-9
                                THEN (plain_coeff - xz * yz) / sqrt((1 - xz ^ 2) * (1 - yz ^ 2)) END AS partial_coeff
FROM fits
"""

CASE_WAVE_COMPLAINTS = f"""
WITH points AS (SELECT *, y > avg(y) OVER (PARTITION BY area_id) AS high FROM ({AREA_SERIES})),
runs AS (SELECT *, week - 7 * (row_number() OVER (PARTITION BY area_id, high ORDER BY week))::INT AS run FROM points),
marked AS (SELECT *, high AND count(*) OVER (PARTITION BY area_id, high, run) >= 3 AS in_wave FROM runs),
calm AS (SELECT area_id, avg(x) AS calm_rate FROM marked WHERE NOT in_wave GROUP BY ALL)
SELECT area_id, min(week) AS first_week, max(week) AS last_week, first(week ORDER BY y DESC, week) AS peak_week,
       max(y) AS peak_cases, first(week ORDER BY x DESC, week) FILTER (x > 0) AS complaint_peak_week,
       avg(x) AS flagged_per_week, avg(x) / nullif(calm_rate, 0) AS lift
FROM marked JOIN calm USING (area_id) WHERE in_wave GROUP BY area_id, run, calm_rate
"""

CASE_NOWCAST_BACKTEST = f"""
WITH examples AS (
    SELECT area_id, week, y, lag(y::HUGEINT) OVER (PARTITION BY area_id ORDER BY week) AS u, x::HUGEINT AS v
    FROM ({AREA_SERIES}) QUALIFY u IS NOT NULL
), sums AS (
    SELECT area_id, t.week, t.y AS actual, count(*) AS n, avg(e.y) AS mean_y,
           t.u - avg(e.u) AS du, t.v - avg(e.v) AS dv,
           n * sum(e.u * e.u) - sum(e.u) * sum(e.u) AS uu, n * sum(e.v * e.v) - sum(e.v) * sum(e.v) AS vv,
           n * sum(e.u * e.v) - sum(e.u) * sum(e.v) AS uv,
           n * sum(e.u * e.y) - sum(e.u) * sum(e.y) AS uy, n * sum(e.v * e.y) - sum(e.v) * sum(e.y) AS vy
    FROM examples t JOIN examples e USING (area_id) WHERE e.week < t.week GROUP BY area_id, t.week, t.y, t.u, t.v
)
SELECT area_id, week, actual, CASE WHEN uu > 0 THEN mean_y + uy / uu * du END AS baseline,
       CASE WHEN uu * vv > 0 AND uv * uv / (uu * vv) <= 0.999999
            THEN mean_y + ((uy * vv - vy * uv) * du + (vy * uu - uy * uv) * dv) / (uu * vv - uv * uv) END AS nowcast
FROM sums WHERE n >= 20
"""

NOWCAST_ERROR_BY_AREA = f"""
SELECT area_id, count(baseline + nowcast) AS weeks,
       avg(abs(baseline - actual)) FILTER (nowcast IS NOT NULL) AS baseline_error,
       avg(abs(nowcast - actual)) FILTER (baseline IS NOT NULL) AS nowcast_error
FROM ({CASE_NOWCAST_BACKTEST}) GROUP BY ALL
"""

MOST_INFLUENTIAL_WEEK = f"""
WITH points AS ({PRODUCT_SERIES}), tried AS (
    SELECT product_id, s.week, {pearson('p.x', 'p.y')} AS correlation_coeff,
           {pearson('p.x', 'p.y', 'FILTER (p.week <> s.week)')} AS coeff_without
    FROM points s JOIN points p USING (product_id) GROUP BY ALL
)
SELECT * FROM tried WHERE correlation_coeff IS NOT NULL
WINDOW by_change AS (
    PARTITION BY product_id ORDER BY round(abs(coeff_without - correlation_coeff), 9) DESC NULLS FIRST, week
)
QUALIFY row_number() OVER by_change = 1
"""

CATEGORY_CORRELATION = f"""
WITH points AS (
    SELECT area_id, coalesce(category, 'unknown') AS category, week, sum(x) AS x, y
    FROM ({PRODUCT_SERIES}) JOIN products USING (product_id) GROUP BY ALL
)
SELECT area_id, category, {OVERALL_FIT} FROM points GROUP BY ALL
"""

DENIAL_WEEKLY_CORRELATION = f"""
WITH series AS (
    SELECT area_id, week, coalesce(sum(num_denials), 0)::BIGINT AS num_denials, number_of_cases_weekly
    FROM ({AREA_WEEKLY_CORRELATION}) LEFT JOIN ({join_to_case_days(NEGATION_AWARE_COUNTS)}) USING (area_id, week)
    GROUP BY ALL
)
SELECT *, {pearson('num_denials', 'number_of_cases_weekly', 'OVER earlier')} AS correlation_coeff
FROM series WINDOW earlier AS (PARTITION BY area_id {PRECEDING_WEEKS_WINDOW})
"""

POOLED_GROUP_CORRELATION = f"""
WITH series AS (
    SELECT group_id, week, sum(COLUMNS('^num'))::BIGINT
    FROM ({AREA_WEEKLY_CORRELATION}) JOIN ({AREA_COMOVEMENT_GROUPS}) USING (area_id) GROUP BY ALL
)
SELECT *, {pearson('num_no_scent_reviews', 'number_of_cases_weekly', 'OVER earlier')} AS correlation_coeff
FROM series WINDOW earlier AS (PARTITION BY group_id {PRECEDING_WEEKS_WINDOW})
"""
