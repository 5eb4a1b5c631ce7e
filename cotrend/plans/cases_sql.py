"""DuckDB reference queries for ``plans.cases``."""

from cotrend.plans.shared_sql import (
    CASE_WEEKS,
    DAILY_NEW_CASES,
    START_DATE_SQL,
    TYPED_CASES,
    pearson,
    strict_date,
)

PAYLOAD_VERDICTS = """
SELECT *, CASE WHEN http_status IS NULL OR body IS NULL THEN 'no_response'
               WHEN http_status >= 400 THEN 'http_error'
               WHEN NOT json_valid(body) THEN 'malformed'
               WHEN json_type(body, '$.All.dates') = 'OBJECT' THEN 'ok'
               ELSE 'missing_dates' END AS verdict
FROM case_payloads
"""

PAYLOAD_ENTRIES = f"""
WITH entries AS (
    SELECT payload_id, area_id, fetched_at, unnest(json_keys(dates)) AS key,
           unnest(json_extract(dates, '$.*')) AS value, generate_subscripts(json_keys(dates), 1) AS place
    FROM (SELECT *, CASE WHEN verdict = 'ok' THEN json_extract(body, '$.All.dates') END AS dates
           FROM ({PAYLOAD_VERDICTS}))
)
SELECT payload_id, area_id, fetched_at, key, {strict_date('key')} AS obs_date,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS BIGINT) END AS number_of_cases
FROM entries QUALIFY place = max(place) OVER (PARTITION BY payload_id, key)
"""

USABLE_ENTRIES = f"SELECT * FROM ({PAYLOAD_ENTRIES}) WHERE obs_date IS NOT NULL AND number_of_cases IS NOT NULL"

VALIDATE_PAYLOADS = f"""
WITH counted AS (SELECT payload_id, count(*) AS keys FROM ({PAYLOAD_ENTRIES}) GROUP BY ALL),
usable AS (
    SELECT payload_id, count(*) AS days, min(obs_date) AS first_date, max(obs_date) AS last_date,
           arg_max(number_of_cases, obs_date) AS last_total
    FROM ({USABLE_ENTRIES}) GROUP BY ALL
)
SELECT payload_id, verdict, if(verdict = 'ok', coalesce(keys, 0), NULL) AS entries,
       if(verdict = 'ok', coalesce(days, 0), NULL) AS usable_entries, first_date, last_date, last_total
FROM ({PAYLOAD_VERDICTS}) LEFT JOIN counted USING (payload_id) LEFT JOIN usable USING (payload_id)
"""

PAYLOAD_WATERMARKS = f"""
WITH stored AS (SELECT area_id, max(obs_date) AS mark FROM ({TYPED_CASES}) GROUP BY ALL),
offered AS (SELECT payload_id, max(obs_date) AS last_date FROM ({USABLE_ENTRIES}) GROUP BY ALL)
SELECT payload_id, area_id, greatest({START_DATE_SQL}, mark, max(last_date) OVER earlier) AS mark_before
FROM case_payloads LEFT JOIN stored USING (area_id) LEFT JOIN offered USING (payload_id)
WINDOW earlier AS (PARTITION BY area_id
                   ORDER BY fetched_at, payload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

INGEST_CASE_SERIES = f"""
SELECT area_id, obs_date, number_of_cases, fetched_at AS loaded_at
FROM ({USABLE_ENTRIES}) JOIN ({PAYLOAD_WATERMARKS}) USING (payload_id, area_id) WHERE obs_date > mark_before
"""

CASE_LOAD_LOG = f"""
SELECT payload_id, area_id, mark_before, greatest(mark_before, max(obs_date)) AS mark_after,
       count(obs_date) AS rows_offered, count(*) FILTER (obs_date > mark_before) AS rows_appended
FROM ({PAYLOAD_WATERMARKS}) LEFT JOIN ({USABLE_ENTRIES}) USING (payload_id, area_id)
GROUP BY payload_id, area_id, mark_before
"""

RESET_AND_BACKFILL = f"""
WITH newest AS (
    SELECT payload_id FROM ({PAYLOAD_VERDICTS}) WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT area_id, obs_date, number_of_cases, fetched_at AS loaded_at
FROM ({USABLE_ENTRIES}) JOIN newest USING (payload_id) WHERE obs_date > {START_DATE_SQL}
"""

UPSERT_CASE_REVISIONS = f"""
WITH offered AS (
    SELECT area_id, obs_date, number_of_cases AS offer FROM ({USABLE_ENTRIES}) WHERE obs_date > {START_DATE_SQL}
    QUALIFY row_number() OVER (PARTITION BY area_id, obs_date ORDER BY fetched_at DESC, payload_id DESC) = 1
), stored AS (SELECT area_id, obs_date, number_of_cases AS previous_cases FROM ({DAILY_NEW_CASES}))
SELECT area_id, obs_date, coalesce(offer, previous_cases) AS number_of_cases, previous_cases,
       CASE WHEN previous_cases IS NULL THEN 'insert' WHEN offer <> previous_cases THEN 'update'
            ELSE 'keep' END AS action
FROM stored FULL JOIN offered USING (area_id, obs_date)
"""

CASE_REVISION_HISTORY = f"""
WITH changes AS (
    SELECT * FROM ({USABLE_ENTRIES})
    QUALIFY number_of_cases IS DISTINCT FROM
            lag(number_of_cases) OVER (PARTITION BY area_id, obs_date ORDER BY fetched_at, payload_id)
)
SELECT area_id, obs_date, (row_number() OVER versions)::INT AS version, number_of_cases, fetched_at AS valid_from,
       lead(fetched_at) OVER versions AS valid_to, number_of_cases - lag(number_of_cases) OVER versions AS revision
FROM changes WINDOW versions AS (PARTITION BY area_id, obs_date ORDER BY fetched_at, payload_id)
"""

WEEKLY_NEW_CASES = f"""
SELECT w.*, CASE WHEN population > 0 THEN number_of_cases_weekly * 1e5 / population END AS cases_per_100k
FROM ({CASE_WEEKS}) w LEFT JOIN areas USING (area_id)
"""

INTERPOLATE_CASE_GAPS = f"""
WITH reported AS ({DAILY_NEW_CASES}), grid AS (
    SELECT area_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM reported GROUP BY area_id
), filled AS (
    SELECT g.area_id, g.obs_date, a.obs_date = b.obs_date AS reported,
           a.number_of_cases + coalesce((b.number_of_cases - a.number_of_cases) * (g.obs_date - a.obs_date)
                                        / nullif(b.obs_date - a.obs_date, 0), 0) AS total_cases
    FROM grid g ASOF JOIN reported a ON a.area_id = g.area_id AND a.obs_date <= g.obs_date
                ASOF JOIN reported b ON b.area_id = g.area_id AND b.obs_date >= g.obs_date
), steps AS (
    SELECT *, coalesce(total_cases - lag(total_cases) OVER (PARTITION BY area_id ORDER BY obs_date), 0) AS new_cases
    FROM filled
)
SELECT *, CASE WHEN row_number() OVER last_seven > 7 THEN avg(new_cases) OVER last_seven END AS mean_7d
FROM steps WINDOW last_seven AS (PARTITION BY area_id ORDER BY obs_date ROWS 6 PRECEDING)
"""

CASE_SERIES_QUALITY = f"""
WITH stored AS (
    SELECT area_id, count(*) AS stored_rows, count(*) FILTER (obs_date IS NULL OR number_of_cases IS NULL) AS bad_rows
    FROM ({TYPED_CASES}) GROUP BY ALL
), copies AS (
    SELECT area_id, obs_date, count(number_of_cases) AS copies, count(DISTINCT number_of_cases) AS versions
    FROM ({TYPED_CASES}) GROUP BY ALL
)
SELECT area_id, stored_rows, bad_rows, count(obs_date) AS days,
       count(*) FILTER (copies > 1) AS repeated_days, count(*) FILTER (versions > 1) AS conflicting_days,
       coalesce(sum(days_since_previous - 1), 0)::BIGINT AS missing_days,
       coalesce(max(days_since_previous - 1), 0)::BIGINT AS longest_gap, count(*) FILTER (new_cases < 0) AS falling_days
FROM stored LEFT JOIN ({DAILY_NEW_CASES}) USING (area_id) LEFT JOIN copies USING (area_id, obs_date) GROUP BY ALL
"""

AREA_PAIR_CORRELATION = f"""
WITH placed AS (
    SELECT area_id, province_id, week, number_of_cases_weekly AS cases FROM ({CASE_WEEKS}) JOIN areas USING (area_id)
)
SELECT a.area_id AS area_a, b.area_id AS area_b, province_id, count(*)::INT AS weeks,
       {pearson('a.cases', 'b.cases')} AS correlation_coeff
FROM placed a JOIN placed b USING (province_id, week) WHERE a.area_id < b.area_id GROUP BY ALL HAVING count(*) >= 26
"""

AREA_COMOVEMENT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([area_a, area_b]) AS source, unnest([area_b, area_a]) AS target
    FROM ({AREA_PAIR_CORRELATION}) WHERE round(correlation_coeff, 9) >= 0.9
), reach AS (
    SELECT area_id, area_id AS reached FROM areas
    UNION SELECT area_id, target FROM reach JOIN links ON source = reached
)
SELECT area_id, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach GROUP BY area_id
"""
