"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant computes one query's result from the raw tables registered as
views ``business``, ``review``, ``lexicon`` and ``comments``. The tests run
these in DuckDB and compare with the Spark queries. The SQL is written for
clarity, not speed, and shares nothing with the Spark plans except meaning.

DuckDB notes: regular expressions are RE2, whose ``\\s`` lacks the vertical
tab, so whitespace is spelled out; RE2 has no look-behind, so the whole-word
negation rule captures the preceding character instead.
"""

from reviewlens.functions.places import CUISINES, US_STATES
from reviewlens.operators.lexicon import GENERIC_NEGATIVE, GENERIC_POSITIVE

WS = r"[ \t\n\x0B\f\r]"
STATES_LIST = ", ".join(f"'{s}'" for s in US_STATES)
CUISINE_CASE = "CASE " + " ".join(
    f"WHEN contains(categories, '{c}') THEN '{c}'" for c in CUISINES) + " END"
GENERIC_POSITIVE_LIST = ", ".join(f"'{w}'" for w in GENERIC_POSITIVE)
GENERIC_NEGATIVE_LIST = ", ".join(f"'{w}'" for w in GENERIC_NEGATIVE)


def _clean(expr: str) -> str:
    return rf"regexp_replace({expr}, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')"


def _normalize(expr: str) -> str:
    return _clean(f"lower({expr})")


def _drop_negated(expr: str) -> str:
    return rf"regexp_replace({expr}, 'not \w+', '', 'g')"


def _drop_negated_whole_word(expr: str) -> str:
    return (rf"regexp_replace({expr}, '(^|[^a-zA-Z0-9_])not{WS}+\w+', '\1', 'g')")


CATALOG_CTE = f"""
catalog AS (
    SELECT * FROM (
        SELECT business_id, name, city, state, stars AS avg_star, {CUISINE_CASE} AS category
        FROM business
        WHERE state IN ({STATES_LIST})
          AND categories IS NOT NULL AND contains(categories, 'Restaurants')
    ) WHERE category IS NOT NULL
)"""

DISTINCT_REVIEWS_CTE = """
distinct_reviews AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id) AS copy_no FROM review
    ) WHERE copy_no = 1
)"""

RESTAURANT_REVIEWS_CTE = f"""{CATALOG_CTE},{DISTINCT_REVIEWS_CTE},
restaurant_reviews AS (
    SELECT r.review_id, r.business_id, r.user_id, r.stars AS review_star, c.avg_star,
           c.category, r.text, r.date
    FROM distinct_reviews r JOIN catalog c USING (business_id)
)"""


def _token_cte(tokens_expr: str, where: str = "") -> str:
    return f"""
tokens AS (
    SELECT review_id, business_id, category, review_star, date, polarity,
           unnest(generate_series(0, len(toks) - 1)) AS position, unnest(toks) AS token
    FROM (
        SELECT *, {tokens_expr} AS toks,
               CASE WHEN review_star > 3 THEN 'positive' WHEN review_star < 3 THEN 'negative' END AS polarity
        FROM restaurant_reviews WHERE text IS NOT NULL {where}
    )
)"""


DEFAULT_TOKENS = f"string_split({_drop_negated(_normalize('text'))}, ' ')"

HITS_CTE = f"""{RESTAURANT_REVIEWS_CTE},{_token_cte(DEFAULT_TOKENS)},
words AS (SELECT DISTINCT polarity, word FROM lexicon WHERE word <> ''),
hits AS (
    SELECT t.* FROM tokens t
    WHERE t.polarity IS NOT NULL
      AND EXISTS (SELECT 1 FROM words w WHERE w.polarity = t.polarity AND w.word = t.token)
)"""

FILTER_STATES_SQL = f"SELECT business_id, state FROM business WHERE state IN ({STATES_LIST})"

FILTER_RESTAURANTS_SQL = """
SELECT business_id, categories FROM business
WHERE categories IS NOT NULL AND contains(categories, 'Restaurants')"""

TAG_CUISINE_SQL = f"SELECT business_id, {CUISINE_CASE} AS category FROM business"

RESTAURANT_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

FILTER_CUISINES_SQL = f"""WITH {CATALOG_CTE}
SELECT business_id, category FROM catalog
WHERE category IN ('Thai', 'Korean', 'Vietnamese', 'Japanese')"""

CATALOG_DROP_REASONS_SQL = f"""
SELECT reason, count(*) AS businesses FROM (
    SELECT CASE
        WHEN state IS NULL OR state NOT IN ({STATES_LIST}) THEN 'state'
        WHEN categories IS NULL OR NOT contains(categories, 'Restaurants') THEN 'not_restaurant'
        WHEN {CUISINE_CASE} IS NULL THEN 'no_cuisine'
        ELSE 'kept' END AS reason
    FROM business
) GROUP BY reason"""

STATE_CUISINE_COUNTS_SQL = f"""WITH {CATALOG_CTE}
SELECT state, category, count(*) AS restaurants FROM catalog GROUP BY state, category"""

BUSINESS_TAGS_CTE = """
business_tags AS (
    SELECT DISTINCT business_id, tag FROM (
        SELECT business_id, trim(unnest(string_split(categories, ',')), ' ') AS tag
        FROM business WHERE categories IS NOT NULL
    ) WHERE tag <> ''
)"""

BUSINESS_TAG_CATALOG_SQL = f"WITH {BUSINESS_TAGS_CTE} SELECT business_id, tag FROM business_tags"

TOPIC_COUNTS_SQL = f"""WITH {BUSINESS_TAGS_CTE}
SELECT t.tag, count(DISTINCT r.review_id) AS review_count
FROM business_tags t JOIN review r USING (business_id)
GROUP BY t.tag"""

RATING_POLARITY_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, stars,
       CASE WHEN stars > 3 THEN 'positive' WHEN stars < 3 THEN 'negative' END AS polarity
FROM distinct_reviews"""

RATING_LABEL_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, CAST(stars >= 3 AS INTEGER) AS label
FROM distinct_reviews WHERE stars IS NOT NULL"""

CLEAN_TEXT_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, {_clean('text')} AS cleaned_text,
       CAST(length({_clean('text')}) AS INTEGER) AS cleaned_length
FROM distinct_reviews"""

NORMALIZE_TEXT_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, {_normalize('text')} AS normalized_text FROM distinct_reviews"""

DROP_NEGATED_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, {_drop_negated(_normalize('text'))} AS text_without_not FROM distinct_reviews"""

REVIEW_TOKENS_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS position,
       unnest(toks) AS token
FROM (SELECT review_id, {DEFAULT_TOKENS} AS toks FROM distinct_reviews WHERE text IS NOT NULL)"""

REVIEW_DUPLICATES_SQL = """
SELECT review_id, count(*) AS copies FROM review GROUP BY review_id HAVING count(*) > 1"""

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(DISTINCT review_id) AS reviews FROM review
WHERE business_id NOT IN (SELECT business_id FROM business)
GROUP BY business_id"""

REVIEW_COUNT_CHECK_SQL = """
SELECT b.business_id, b.review_count AS listed, coalesce(c.counted, 0) AS counted,
       b.review_count - coalesce(c.counted, 0) AS difference
FROM business b LEFT JOIN (
    SELECT business_id, count(DISTINCT review_id) AS counted FROM review GROUP BY business_id
) c USING (business_id)"""

REVIEW_SAMPLE_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, business_id, stars, text FROM distinct_reviews ORDER BY review_id LIMIT 10"""

RESTAURANT_REVIEWS_SQL = f"WITH {RESTAURANT_REVIEWS_CTE} SELECT * FROM restaurant_reviews"

LENGTHS_CTE = f"""{RESTAURANT_REVIEWS_CTE},
lengths AS (SELECT *, length({_clean('text')}) AS len FROM restaurant_reviews)"""

LENGTH_BY_STAR_CUISINE_SQL = f"""WITH {LENGTHS_CTE}
SELECT review_star, category, avg(len) AS average_text_length
FROM lengths WHERE review_star IS NOT NULL GROUP BY review_star, category"""

LENGTH_BY_STAR_SQL = f"""WITH {LENGTHS_CTE}
SELECT review_star, avg(len) AS average_text_length
FROM lengths WHERE review_star IS NOT NULL GROUP BY review_star"""

LENGTH_HISTOGRAM_SQL = f"""WITH {LENGTHS_CTE}
SELECT review_star, CAST(floor(len / 100) * 100 AS BIGINT) AS bucket, count(*) AS reviews
FROM lengths WHERE review_star IS NOT NULL AND len IS NOT NULL
GROUP BY review_star, bucket"""

MONTHLY_REVIEW_VOLUME_SQL = f"""WITH {LENGTHS_CTE}
SELECT strftime(timezone('UTC', date), '%Y-%m') AS month, category, count(*) AS reviews,
       avg(review_star) AS mean_review_star, avg(len) AS mean_length
FROM lengths GROUP BY month, category"""

RESTAURANT_RATING_HISTORY_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE},
years AS (
    SELECT business_id, CAST(year(timezone('UTC', date)) AS INTEGER) AS year, count(*) AS rated_reviews,
           avg(review_star) AS mean_review_star
    FROM restaurant_reviews WHERE review_star IS NOT NULL GROUP BY 1, 2
)
SELECT *, mean_review_star - lag(mean_review_star) OVER (PARTITION BY business_id ORDER BY year) AS change
FROM years"""

LATE_REVIEW_SHARE_SQL = """WITH dated AS (
    SELECT review_id, date, min(arrived_at) AS arrived_at
    FROM (SELECT DISTINCT review_id, date FROM review) JOIN arrivals USING (review_id) GROUP BY ALL
),
judged AS (
    SELECT arrived_at, date < max(date) OVER (
        ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS late
    FROM dated
)
SELECT strftime(timezone('UTC', arrived_at), '%Y-%m') AS month, count(*) AS reviews,
       avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share
FROM judged GROUP BY 1"""

CUISINE_POLARITY_SHARE_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE}
SELECT category, count(*) AS reviews,
       avg(CASE WHEN review_star > 3 THEN 1.0 ELSE 0.0 END) AS positive_share,
       avg(CASE WHEN review_star < 3 THEN 1.0 ELSE 0.0 END) AS negative_share,
       avg(CASE WHEN review_star = 3 OR review_star IS NULL THEN 1.0 ELSE 0.0 END) AS neutral_share
FROM restaurant_reviews GROUP BY category"""

CUISINE_STAR_SUMMARY_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE}
SELECT c.category, c.restaurants, coalesce(r.reviews, 0) AS reviews, r.mean_review_star,
       c.mean_avg_star
FROM (SELECT category, count(*) AS restaurants, avg(avg_star) AS mean_avg_star
      FROM catalog GROUP BY category) c
LEFT JOIN (SELECT category, count(*) AS reviews, avg(review_star) AS mean_review_star
           FROM restaurant_reviews GROUP BY category) r USING (category)"""

TOP_RESTAURANTS_BY_REVIEWS_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, business_id) AS INTEGER) AS rank,
       business_id, name, category, n AS reviews
FROM (SELECT business_id, count(*) AS n FROM restaurant_reviews GROUP BY business_id)
JOIN catalog USING (business_id)
ORDER BY n DESC, business_id LIMIT 20"""

AVG_STAR_VS_REVIEW_STAR_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE}
SELECT business_id, any_value(avg_star) AS avg_star, count(*) AS rated_reviews,
       avg(review_star) AS mean_review_star,
       any_value(avg_star) - avg(review_star) AS difference
FROM restaurant_reviews WHERE review_star IS NOT NULL GROUP BY business_id"""

SCAN_LEXICON_SQL = "SELECT DISTINCT polarity, word FROM lexicon"

LEXICON_HITS_SQL = f"""WITH {HITS_CTE}
SELECT review_id, CAST(position AS INTEGER) AS position, polarity, token AS word FROM hits"""

SENTIMENT_WORD_COUNTS_SQL = f"""WITH {HITS_CTE}
SELECT polarity, token AS word, count(*) AS count FROM hits GROUP BY polarity, token"""

SPECIFIC_WORDS_CTE = f"""{HITS_CTE},
specific AS (
    SELECT polarity, token AS word, count(*) AS count FROM hits
    WHERE NOT ((polarity = 'positive' AND token IN ({GENERIC_POSITIVE_LIST}))
            OR (polarity = 'negative' AND token IN ({GENERIC_NEGATIVE_LIST})))
    GROUP BY polarity, token
)"""

SPECIFIC_WORDS_SQL = f"WITH {SPECIFIC_WORDS_CTE} SELECT * FROM specific"

TOP_POSITIVE_WORDS_SQL = f"""WITH {SPECIFIC_WORDS_CTE}
SELECT word, count FROM specific WHERE polarity = 'positive'
ORDER BY count DESC, word LIMIT 20"""

TOP_NEGATIVE_WORDS_SQL = f"""WITH {SPECIFIC_WORDS_CTE}
SELECT word, count FROM specific WHERE polarity = 'negative'
ORDER BY count DESC, word LIMIT 20"""


def _top_variant(tokens_expr: str, polarity: str, words_sql: str) -> str:
    generic = GENERIC_POSITIVE_LIST if polarity == "positive" else GENERIC_NEGATIVE_LIST
    return f"""WITH {RESTAURANT_REVIEWS_CTE},{_token_cte(tokens_expr)},
words AS ({words_sql})
SELECT token AS word, count(*) AS count FROM tokens t
WHERE t.polarity = '{polarity}' AND token NOT IN ({generic})
  AND EXISTS (SELECT 1 FROM words w WHERE w.polarity = t.polarity AND w.word = t.token)
GROUP BY token ORDER BY count DESC, word LIMIT 20"""


PLAIN_WORDS = "SELECT DISTINCT polarity, word FROM lexicon WHERE word <> ''"

TOP_WORDS_NORMALIZED_LEXICON_SQL = _top_variant(
    DEFAULT_TOKENS, "positive",
    f"""SELECT DISTINCT polarity, w AS word FROM (
          SELECT polarity, {_normalize('word')} AS w FROM lexicon)
        WHERE w <> '' AND NOT regexp_matches(w, '{WS}')""")

TOP_WORDS_WHITESPACE_SPLIT_SQL = _top_variant(
    f"list_filter(regexp_split_to_array({_drop_negated(_normalize('text'))}, '{WS}+'), lambda x: x <> '')",
    "positive", PLAIN_WORDS)

TOP_WORDS_WORD_BOUNDARY_SQL = _top_variant(
    f"string_split({_drop_negated_whole_word(_normalize('text'))}, ' ')", "negative", PLAIN_WORDS)

TOP_WORDS_BY_CUISINE_SQL = f"""WITH {HITS_CTE},
counts AS (
    SELECT category, polarity, token AS word, count(*) AS count FROM hits
    WHERE NOT ((polarity = 'positive' AND token IN ({GENERIC_POSITIVE_LIST}))
            OR (polarity = 'negative' AND token IN ({GENERIC_NEGATIVE_LIST})))
    GROUP BY category, polarity, token
)
SELECT category, polarity, CAST(rank AS INTEGER) AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY category, polarity ORDER BY count DESC, word) AS rank
    FROM counts) WHERE rank <= 10"""

YEARLY_TOP_WORDS_SQL = f"""WITH {HITS_CTE},
counts AS (
    SELECT CAST(year(timezone('UTC', date)) AS INTEGER) AS year, polarity, token AS word,
           count(*) AS count FROM hits
    WHERE NOT ((polarity = 'positive' AND token IN ({GENERIC_POSITIVE_LIST}))
            OR (polarity = 'negative' AND token IN ({GENERIC_NEGATIVE_LIST})))
    GROUP BY 1, 2, 3
)
SELECT year, polarity, CAST(rank AS INTEGER) AS rank, word, count FROM (
    SELECT *, row_number() OVER (PARTITION BY year, polarity ORDER BY count DESC, word) AS rank
    FROM counts) WHERE rank <= 10"""

LEXICON_SCORE_CTE = f"""{RESTAURANT_REVIEWS_CTE},{_token_cte(DEFAULT_TOKENS)},
words AS (SELECT DISTINCT polarity, word FROM lexicon WHERE word <> ''),
per_review AS (
    SELECT t.review_id,
           count(*) FILTER (WHERE w.polarity = 'positive') AS positive_hits,
           count(*) FILTER (WHERE w.polarity = 'negative') AS negative_hits
    FROM tokens t JOIN words w ON w.word = t.token
    GROUP BY t.review_id
),
scored AS (
    SELECT r.review_id, r.business_id, r.category, r.review_star, r.text,
           coalesce(p.positive_hits, 0) AS positive_hits,
           coalesce(p.negative_hits, 0) AS negative_hits,
           coalesce(p.positive_hits, 0) - coalesce(p.negative_hits, 0) AS score
    FROM restaurant_reviews r LEFT JOIN per_review p USING (review_id)
),
agreement AS (
    SELECT *, CASE
        WHEN review_star > 3 THEN score > 0
        WHEN review_star < 3 THEN score < 0 END AS agrees
    FROM scored
)"""

REVIEW_LEXICON_SCORE_SQL = f"""WITH {LEXICON_SCORE_CTE}
SELECT review_id, review_star, positive_hits, negative_hits, score, agrees FROM agreement"""

STAR_MISMATCH_REVIEWS_SQL = f"""WITH {LEXICON_SCORE_CTE}
SELECT review_id, category, review_star, score, text FROM agreement WHERE agrees = false"""

RESTAURANT_SENTIMENT_BALANCE_SQL = f"""WITH {LEXICON_SCORE_CTE}
SELECT business_id, any_value(category) AS category, count(*) AS reviews,
       sum(positive_hits) AS positive_hits, sum(negative_hits) AS negative_hits,
       sum(score) AS net_score, sum(score) / count(*) AS net_per_review
FROM agreement GROUP BY business_id"""

LEXICON_HITS_BY_STAR_SQL = f"""WITH {LEXICON_SCORE_CTE}
SELECT review_star, count(*) AS reviews, sum(positive_hits) AS positive_hits,
       sum(negative_hits) AS negative_hits
FROM agreement GROUP BY review_star"""

LEXICON_COVERAGE_SQL = f"""WITH {HITS_CTE},
used AS (SELECT polarity, count(DISTINCT token) AS used FROM hits GROUP BY polarity),
entries AS (
    SELECT polarity, count(*) AS entries,
           count(*) FILTER (WHERE regexp_full_match(word, '[a-z0-9]+')) AS matchable
    FROM (SELECT DISTINCT polarity, word FROM lexicon) GROUP BY polarity
)
SELECT e.polarity, e.entries, e.matchable, coalesce(u.used, 0) AS used
FROM entries e LEFT JOIN used u USING (polarity)"""

NEGATED_PRAISE_WORDS_SQL = rf"""WITH {RESTAURANT_REVIEWS_CTE},
negated AS (
    SELECT review_id, unnest(regexp_extract_all({_normalize('text')}, 'not (\w+)', 1)) AS word
    FROM restaurant_reviews WHERE review_star < 3 AND text IS NOT NULL
)
SELECT word, count(*) AS count FROM negated
WHERE word IN (SELECT word FROM lexicon WHERE polarity = 'positive' AND word <> '')
GROUP BY word ORDER BY count DESC, word LIMIT 20"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, CAST(stars >= 3 AS INTEGER) AS label,
       CASE WHEN substr(md5('1234:' || review_id), 1, 1) < '8' THEN 'train' ELSE 'test' END AS split
FROM distinct_reviews WHERE stars IS NOT NULL AND text IS NOT NULL"""

COMMENT_VOLUME_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, channel,
       count(DISTINCT comment_id) AS comments
FROM comments GROUP BY 1, 2"""

BUSINESS_INGEST_SQL = """
SELECT * REPLACE (upper(trim(state, ' ')) AS state) FROM business
WHERE state IS NOT NULL AND regexp_full_match(upper(trim(state, ' ')), '[A-Z]{2}')"""

REVIEW_INGEST_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
       CAST(year(timezone('UTC', date)) AS INTEGER) AS year
FROM distinct_reviews
WHERE stars IN (1.0, 2.0, 3.0, 4.0, 5.0) AND text IS NOT NULL"""

REVIEW_QUARANTINE_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, CASE
    WHEN stars IS NULL THEN 'null_stars'
    WHEN stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN 'bad_stars'
    WHEN text IS NULL THEN 'null_text' END AS reason
FROM distinct_reviews
WHERE stars IS NULL OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0) OR text IS NULL"""


def _length_report_between(condition: str) -> str:
    return f"""
        SELECT review_star, category, avg(len) AS average_text_length
        FROM lengths WHERE review_star IS NOT NULL AND {condition}
        GROUP BY review_star, category"""


SINK_UPSERT_SQL = f"""WITH {LENGTHS_CTE},
existing AS ({_length_report_between("date < TIMESTAMPTZ '2015-01-01 00:00:00+00'")}),
batch AS ({_length_report_between("date >= TIMESTAMPTZ '2015-01-01 00:00:00+00'")})
SELECT * FROM batch
UNION ALL
SELECT * FROM existing e
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.review_star = e.review_star AND b.category = e.category)"""

SINK_REPLACE_SQL = TOP_NEGATIVE_WORDS_SQL

REVIEW_REPORTS_JOB_SQL = f"""WITH {SPECIFIC_WORDS_CTE},
lengths AS (SELECT *, length({_clean('text')}) AS len FROM restaurant_reviews)
SELECT 'text_length' AS report, review_star, category, NULL::VARCHAR AS word,
       avg(len) AS value
FROM lengths WHERE review_star IS NOT NULL GROUP BY review_star, category
UNION ALL
SELECT * FROM (SELECT 'positive_common_count', NULL::DOUBLE, NULL::VARCHAR, word,
       CAST(count AS DOUBLE) FROM specific WHERE polarity = 'positive'
       ORDER BY count DESC, word LIMIT 20)
UNION ALL
SELECT * FROM (SELECT 'negative_common_count', NULL::DOUBLE, NULL::VARCHAR, word,
       CAST(count AS DOUBLE) FROM specific WHERE polarity = 'negative'
       ORDER BY count DESC, word LIMIT 20)"""

DISTINCT_COMMENTS_SQL = """
SELECT comment_id, received_at, business_id, channel, text FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id) AS copy_no FROM comments
) WHERE copy_no = 1"""

DISTINCT_REVIEW_ROWS_SQL = f"""WITH {DISTINCT_REVIEWS_CTE}
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date
FROM distinct_reviews"""

BUSINESS_ROWS_SQL = "SELECT * FROM business"

REVIEW_ROWS_SQL = "SELECT * FROM review"

REVIEWER_ACTIVITY_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE}
SELECT user_id, count(*) AS reviews, avg(review_star) AS mean_review_star,
       count(DISTINCT category) AS cuisines, min(date) AS first_review, max(date) AS last_review
FROM restaurant_reviews GROUP BY user_id"""

REVIEW_VOTE_LEADERS_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE}
SELECT category, CAST(rank AS INTEGER) AS rank, review_id, business_id, useful FROM (
    SELECT r.category, r.review_id, r.business_id, d.useful,
           row_number() OVER (PARTITION BY r.category ORDER BY d.useful DESC, r.review_id) AS rank
    FROM restaurant_reviews r JOIN distinct_reviews d USING (review_id)
) WHERE rank <= 5"""

BUSINESS_HOURS_COVERAGE_SQL = f"""WITH {CATALOG_CTE},
days AS (SELECT unnest(['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday',
                        'sunday']) AS weekday),
hours AS (
    SELECT c.business_id, c.state, d.weekday,
           CASE d.weekday WHEN 'monday' THEN b.hours.monday WHEN 'tuesday' THEN b.hours.tuesday
                WHEN 'wednesday' THEN b.hours.wednesday WHEN 'thursday' THEN b.hours.thursday
                WHEN 'friday' THEN b.hours.friday WHEN 'saturday' THEN b.hours.saturday
                ELSE b.hours.sunday END AS open_hours
    FROM catalog c JOIN business b USING (business_id) CROSS JOIN days d
)
SELECT state, weekday, count(*) AS restaurants, count(open_hours) AS open
FROM hours GROUP BY state, weekday"""

LEXICON_WORDS_CTE = f"""{RESTAURANT_REVIEWS_CTE},
lexicon_words AS (SELECT DISTINCT word FROM lexicon WHERE word <> '')"""

JUDGED_TOPICS_BY_CUISINE_SQL = f"""WITH {LEXICON_WORDS_CTE},
sentences AS (
    SELECT category, row_number() OVER () AS sentence,
           list_distinct(regexp_split_to_array({_drop_negated(_normalize('part'))}, '{WS}+')) AS words
    FROM (SELECT category, unnest(regexp_split_to_array(text, '[.!?\\n\\r]')) AS part
          FROM restaurant_reviews WHERE text IS NOT NULL)
),
tokens AS (SELECT category, sentence, unnest(words) AS word FROM sentences),
judged AS (
    SELECT t.sentence, bool_or(l.polarity = 'positive') AS praised, bool_or(l.polarity = 'negative') AS blamed
    FROM tokens t JOIN lexicon l ON t.word = l.word AND l.word <> '' GROUP BY t.sentence
)
SELECT category, word, count(*) AS sentences, count_if(coalesce(praised, false)) AS praised,
       count_if(coalesce(blamed, false)) AS blamed
FROM tokens LEFT JOIN judged USING (sentence)
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM lexicon_words)
GROUP BY category, word"""

LEXICON_CANDIDATES_SQL = f"""WITH {LEXICON_WORDS_CTE},
rated AS (
    SELECT review_star > 3 AS positive, list_distinct(regexp_split_to_array({_normalize('text')}, '{WS}+')) AS words
    FROM restaurant_reviews WHERE text IS NOT NULL AND review_star <> 3
),
totals AS (SELECT count_if(positive) AS p, count_if(NOT positive) AS n FROM rated),
counts AS (
    SELECT word, count_if(positive) AS positive_reviews, count_if(NOT positive) AS negative_reviews
    FROM (SELECT positive, unnest(words) AS word FROM rated) GROUP BY word
)
SELECT word, positive_reviews, negative_reviews,
       ((positive_reviews + 1) / (p + 1)) / ((negative_reviews + 1) / (n + 1)) AS lean
FROM counts, totals
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM lexicon_words)"""

RESTAURANT_CARDS_SQL = f"""WITH {SPECIFIC_WORDS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY business_id, polarity ORDER BY n DESC, word) AS place FROM (
        SELECT h.business_id, h.polarity, h.token AS word, count(*) AS n
        FROM hits h JOIN specific s ON s.polarity = h.polarity AND s.word = h.token GROUP BY ALL)
),
card_words AS (
    SELECT business_id, list(word ORDER BY place) FILTER (polarity = 'positive') AS praise,
           list(word ORDER BY place) FILTER (polarity = 'negative') AS complaint
    FROM ranked WHERE place <= 5 GROUP BY business_id
),
reviewed AS (
    SELECT business_id, count(*) AS reviews, avg(review_star) AS mean_review_star, max(date) AS last_review
    FROM restaurant_reviews GROUP BY business_id
)
SELECT business_id, name, state, city, category, avg_star, coalesce(reviews, 0), mean_review_star, last_review,
       coalesce(praise, []), coalesce(complaint, [])
FROM catalog LEFT JOIN reviewed USING (business_id) LEFT JOIN card_words USING (business_id)"""

REVIEW_VOLUME_TOTALS_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE},
placed AS (
    SELECT c.state, r.category, CAST(year(timezone('UTC', r.date)) AS INTEGER) AS year, r.user_id, r.review_star
    FROM restaurant_reviews r JOIN catalog c USING (business_id)
)
SELECT state, category, year, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, avg(review_star) AS mean_review_star
FROM placed GROUP BY CUBE (state, category, year) HAVING count(*) > 0"""

RATING_AT_WRITING_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE},
messages AS (
    SELECT 'review' AS source, review_id AS id, business_id, date AS written_at, review_star FROM restaurant_reviews
    UNION ALL
    SELECT DISTINCT 'comment', CAST(comment_id AS VARCHAR), business_id, received_at, CAST(NULL AS DOUBLE)
    FROM comments WHERE business_id IN (SELECT business_id FROM catalog)
),
earlier AS (
    SELECT m.source, m.id, count(r.review_star) AS earlier_ratings, avg(r.review_star) AS rating
    FROM messages m JOIN restaurant_reviews r ON r.business_id = m.business_id AND r.date < m.written_at
    GROUP BY m.source, m.id
)
SELECT source, id, business_id, written_at, review_star, coalesce(earlier_ratings, 0), rating
FROM messages LEFT JOIN earlier USING (source, id)"""

DELIVERY_REPLAY_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE},
records AS (
    SELECT CAST(year(timezone('UTC', arrived_at)) AS INTEGER) AS year, review_id,
           row_number() OVER (PARTITION BY review_id ORDER BY arrived_at, arrival_id) AS turn FROM arrivals
),
classed AS (
    SELECT year, review_id, CASE
        WHEN r.review_id IS NULL THEN 'unknown'
        WHEN turn > 1 THEN 'repeated'
        WHEN stars IN (1.0, 2.0, 3.0, 4.0, 5.0) AND text IS NOT NULL THEN 'landed'
        ELSE 'rejected' END AS class
    FROM records LEFT JOIN distinct_reviews r USING (review_id)
),
lengths AS (
    SELECT year, sum(length({_clean('text')})) AS total, count(*) AS texts
    FROM classed JOIN restaurant_reviews USING (review_id) WHERE class = 'landed' GROUP BY year
),
accounts AS (
    SELECT year, count(*) AS records, count_if(class = 'landed') AS landed, count_if(class = 'rejected') AS rejected,
           count_if(class = 'repeated') AS repeated, count_if(class = 'unknown') AS unknown
    FROM classed GROUP BY year
)
SELECT accounts.*, sum(total) OVER (ORDER BY year) / sum(texts) OVER (ORDER BY year) AS average_text_length
FROM accounts LEFT JOIN lengths USING (year)"""

ALSO_LIKED_SQL = f"""WITH {RESTAURANT_REVIEWS_CTE},
fans AS (SELECT DISTINCT user_id, business_id FROM restaurant_reviews WHERE review_star > 3),
totals AS (SELECT business_id, count(*) AS fans FROM fans GROUP BY ALL),
shared AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared_fans
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL
),
similar_pairs AS (
    SELECT s.*, shared_fans / (a.fans + b.fans - shared_fans) AS similarity
    FROM shared s JOIN totals a ON a.business_id = s.business_id JOIN totals b ON b.business_id = s.other_id
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id) AS rank,
       other_id, shared_fans, similarity
FROM similar_pairs QUALIFY rank <= 5"""

NEAREST_RIVALS_SQL = f"""WITH {CATALOG_CTE},
placed AS (
    SELECT c.business_id, c.category, c.avg_star, radians(latitude) AS lat, radians(longitude) AS lon
    FROM catalog c JOIN business b USING (business_id)
    WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.business_id, b.business_id AS rival_id, a.avg_star - b.avg_star AS rating_gap,
           round(2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
                 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 3) AS distance_km
    FROM placed a JOIN placed b ON a.category = b.category AND a.business_id <> b.business_id
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, rival_id) AS rank,
       rival_id, distance_km, rating_gap
FROM pairs QUALIFY rank <= 5"""
