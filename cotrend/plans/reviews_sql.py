"""DuckDB SQL equivalents of the queries in ``plans.reviews``."""

from cotrend.plans.shared_sql import (
    AREA_WEEKLY_CORRELATION,
    DAILY_KEYWORD_COUNTS,
    DAILY_NEW_CASES,
    IS_FLAGGED,
    START_DATE_SQL,
    TYPED_REVIEWS,
    WORDS,
    trunc_to_week,
    join_to_case_days,
    pearson,
)

STRIPPED_REVIEW = r"regexp_replace(review, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')"
REVIEW_WITHOUT_EMOJI = r"regexp_replace(review, '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]', '', 'g')"

HAS_SCENT_NEGATION = r"""
list_bool_or(list_transform(
    list_transform(regexp_split_to_array(replace(lower(review), '’', ''''), '[.!?]'),
                   lambda sentence: regexp_extract_all(sentence, '[\p{L}0-9'']+')),
    lambda words: len(list_filter(words, lambda word, place:
        word IN ('unscented', 'scentless') OR regexp_matches(word, '^(scent|smell|fragrance)') AND len(list_filter(
            words[greatest(place - 3, 1):place - 1], lambda earlier: earlier LIKE '%n''t' OR earlier IN
                ('no', 'not', 'zero', 'without', 'barely', 'hardly', 'weak', 'faint', 'cannot'))) > 0)) > 0))
"""

DATED_REVIEWS = f"SELECT * FROM ({TYPED_REVIEWS}) WHERE review_date > {START_DATE_SQL}"

REVIEW_LOAD_WATERMARKS = f"""
SELECT product_id, loaded_at, greatest({START_DATE_SQL}, max(max(review_date)) OVER earlier) AS mark
FROM ({TYPED_REVIEWS}) GROUP BY product_id, loaded_at
WINDOW earlier AS (PARTITION BY product_id ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

INCREMENTAL_KEYWORD_COUNTS = f"""
SELECT product_id, review_date, count(review) AS num_negative_reviews,
       count(*) FILTER ({IS_FLAGGED}) AS num_no_scent_reviews, loaded_at
FROM ({TYPED_REVIEWS}) JOIN ({REVIEW_LOAD_WATERMARKS}) USING (product_id, loaded_at) WHERE review_date > mark GROUP BY ALL
"""

NON_BLANK_REVIEWS = f"""
SELECT * FROM (SELECT product_id, review_date, {STRIPPED_REVIEW} AS review FROM reviews)
WHERE review NOT IN ('', 'The media could not be loaded.')
"""

CLEAN_REVIEW_TEXT = f"""
SELECT product_id, review_date, cleaned AS review, (length(review) - length(cleaned))::INT AS removed_chars
FROM (SELECT *, {REVIEW_WITHOUT_EMOJI} AS cleaned FROM ({NON_BLANK_REVIEWS}))
"""

REVIEW_LOAD_QUALITY = f"""
WITH classed AS (
    SELECT product_id, CASE
        WHEN review IS NULL OR review_date IS NULL THEN 'bad'
        WHEN review_date <= {START_DATE_SQL} THEN 'early'
        WHEN loaded_at > min(loaded_at) OVER (PARTITION BY product_id, review_date, review) THEN 'reloaded'
        WHEN row_number() OVER (PARTITION BY product_id, review_date, review, loaded_at) > 1 THEN 'repeated'
        WHEN review_date <= mark THEN 'late' ELSE 'timely' END AS class
    FROM ({TYPED_REVIEWS}) JOIN ({REVIEW_LOAD_WATERMARKS}) USING (product_id, loaded_at)
)
SELECT product_id, count(*) FILTER (class = 'bad') AS bad_rows, count(*) FILTER (class = 'early') AS early_rows,
       count(*) FILTER (class = 'reloaded') AS reloaded_rows, count(*) FILTER (class = 'repeated') AS repeated_rows,
       count(*) FILTER (class = 'late') AS late_rows, count(*) FILTER (class = 'timely') AS timely_rows
FROM classed GROUP BY ALL
"""

LOST_REVIEW_DAYS = f"""
WITH reported AS ({DAILY_NEW_CASES}),
spans AS (SELECT area_id, min(obs_date) AS first_day, max(obs_date) AS last_day FROM reported GROUP BY ALL)
SELECT d.*, CASE WHEN p.product_id IS NULL THEN 'unlisted_product' WHEN p.area_id IS NULL THEN 'no_area'
                 WHEN first_day IS NULL THEN 'no_series' WHEN review_date < first_day THEN 'before_series'
                 WHEN review_date > last_day THEN 'after_series' ELSE 'gap' END AS reason
FROM ({DAILY_KEYWORD_COUNTS}) d LEFT JOIN products p ON p.product_id = d.product_id
LEFT JOIN spans s ON s.area_id = p.area_id
ANTI JOIN reported r ON r.area_id = p.area_id AND r.obs_date = d.review_date
"""

NEGATION_AWARE_COUNTS = f"""
SELECT product_id, review_date, count(*) FILTER ({IS_FLAGGED}) AS num_no_scent_reviews,
       count(*) FILTER ({HAS_SCENT_NEGATION}) AS num_denials
FROM ({DATED_REVIEWS}) GROUP BY ALL
"""

KEYWORD_FLAG_ACCURACY = f"""
WITH rules AS (SELECT unnest(['scent', 'smell', 'fragrance', 'any_keyword', 'denial']) AS rule), judged AS (
    SELECT rule, no_scent, CASE rule WHEN 'any_keyword' THEN {IS_FLAGGED} WHEN 'denial' THEN {HAS_SCENT_NEGATION}
                                     ELSE contains(lower(review), rule) END AS flagged
    FROM rules LEFT JOIN labelled_reviews ON review IS NOT NULL
)
SELECT rule, count(*) FILTER (flagged AND no_scent) AS true_pos,
       count(*) FILTER (flagged AND NOT no_scent) AS false_pos,
       count(*) FILTER (NOT flagged AND no_scent) AS false_neg,
       count(*) FILTER (NOT flagged AND NOT no_scent) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision, true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM judged GROUP BY rule
"""

KEYWORD_MATCH_FORMS = f"""
WITH found AS (
    SELECT row_number() OVER () AS review_no, product_id,
           list_filter({WORDS}, lambda word: regexp_matches(word, 'scent|smell|fragrance')) AS forms
    FROM reviews
)
SELECT form, count(*) AS occurrences, count(DISTINCT review_no) AS num_reviews,
       count(DISTINCT product_id) AS num_products,
       count(DISTINCT review_no) FILTER (list_unique(forms) = 1) AS sole_trigger
FROM (SELECT *, unnest(forms) AS form FROM found) GROUP BY form
"""

TOPIC_MATCHES = f"""
SELECT DISTINCT review_no, product_id, review_date, topic
FROM (SELECT row_number() OVER () AS review_no, *, lower(review) AS text FROM ({DATED_REVIEWS}))
JOIN topic_keywords ON keyword <> '' AND contains(text, lower(keyword))
"""

TOPIC_WEEKLY_COUNTS = f"""
SELECT product_id, topic, {trunc_to_week('review_date')} AS week, count(*) AS num_reviews FROM ({TOPIC_MATCHES}) GROUP BY ALL
"""

TOPIC_CORRELATION = f"""
WITH series AS (
    SELECT area_id, topic, week, number_of_cases_weekly AS cases, count(review_no) AS matches
    FROM ({AREA_WEEKLY_CORRELATION}) JOIN (SELECT DISTINCT topic FROM topic_keywords) ON true
    LEFT JOIN ({join_to_case_days(TOPIC_MATCHES)}) USING (area_id, topic, week) GROUP BY ALL
)
SELECT area_id, topic, sum(matches)::BIGINT AS num_reviews, {pearson('matches', 'cases')} AS correlation_coeff
FROM series GROUP BY ALL
"""

TERM_CORRELATION_SEARCH = f"""
WITH area_weeks AS ({AREA_WEEKLY_CORRELATION}), counted AS (
    SELECT area_id, week, term, count(*) AS uses
    FROM (SELECT area_id, week, unnest(list_distinct({WORDS})) AS term FROM ({join_to_case_days(DATED_REVIEWS)}))
    WHERE week > {START_DATE_SQL} GROUP BY ALL
), common AS (SELECT area_id, term, sum(uses)::BIGINT AS num_reviews FROM counted GROUP BY ALL HAVING sum(uses) >= 20),
scored AS (
    SELECT area_id, term, num_reviews, {pearson('coalesce(uses, 0)', 'number_of_cases_weekly')} AS correlation_coeff
    FROM common JOIN area_weeks USING (area_id) LEFT JOIN counted USING (area_id, week, term) GROUP BY ALL
)
SELECT area_id,
       (row_number() OVER (PARTITION BY area_id ORDER BY round(correlation_coeff, 9) DESC, term))::INT AS position,
       term, num_reviews, correlation_coeff
FROM scored WHERE correlation_coeff IS NOT NULL QUALIFY position <= 10
"""

COMPLAINT_SPIKES = f"""
WITH weeks AS (
    SELECT product_id, {trunc_to_week('review_date')} AS week, sum(num_no_scent_reviews)::BIGINT AS flagged
    FROM ({DAILY_KEYWORD_COUNTS}) GROUP BY ALL
)
SELECT product_id, w.week, w.flagged AS num_no_scent_reviews,
       coalesce(sum(e.flagged) FILTER (w.week - e.week <= 56), 0) / 8 AS baseline
FROM weeks w JOIN weeks e USING (product_id) WHERE e.week < w.week AND w.flagged >= 5
GROUP BY product_id, w.week, w.flagged HAVING w.week - min(e.week) >= 56 AND w.flagged > 3 * baseline
"""

MONTHLY_FLAGGED_SHARE = f"""
WITH members AS (
    SELECT d.*, unnest(['category', 'area', 'all']) AS level, unnest([category, area_id::VARCHAR, 'all']) AS name
    FROM ({DAILY_KEYWORD_COUNTS}) d LEFT JOIN products USING (product_id)
)
SELECT level, coalesce(name, 'unknown') AS member, date_trunc('month', review_date)::DATE AS month,
       count(DISTINCT product_id) AS num_products, sum(num_negative_reviews)::BIGINT AS num_negative_reviews,
       sum(num_no_scent_reviews)::BIGINT AS num_no_scent_reviews,
       sum(num_no_scent_reviews) / nullif(sum(num_negative_reviews), 0) AS flagged_share
FROM members GROUP BY ALL
"""

# Exact counterparts of the two sketch-based approximate queries.
EXACT_COMPLAINING_PRODUCTS = f"""
WITH weeks AS (
    SELECT product_id, {trunc_to_week('review_date')} AS week, count(*) AS flagged
    FROM ({DATED_REVIEWS}) WHERE {IS_FLAGGED} GROUP BY ALL
)
SELECT w.week, (sum(flagged) FILTER (e.week = w.week))::BIGINT AS flagged_reviews,
       count(*) FILTER (e.week = w.week) AS products_week,
       count(DISTINCT product_id) FILTER (w.week - e.week <= 21) AS products_4w,
       count(DISTINCT product_id) AS products_to_date
FROM (SELECT DISTINCT week FROM weeks) w JOIN weeks e ON e.week <= w.week GROUP BY w.week
"""

EXACT_PHRASE_COUNTS = f"""
WITH phrases AS (
    SELECT date_trunc('quarter', review_date)::DATE AS quarter,
           unnest(list_transform(words[2:], lambda word, place: words[place] || ' ' || word)) AS phrase
    FROM (SELECT review_date, {WORDS} AS words FROM ({DATED_REVIEWS}) WHERE {IS_FLAGGED})
)
SELECT quarter, phrase, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY quarter))::BIGINT AS total_phrases
FROM phrases GROUP BY quarter, phrase
"""
