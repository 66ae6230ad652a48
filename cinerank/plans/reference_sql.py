"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Every statement reads the input tables registered as views under their own
names (``movie_details``, ``movie_credits``, ``watched`` ...) and computes a
job's result independently of the Spark code, so tests can compare the two.
The shared parts (the cleaned catalog, the kept credits, the documents) are
common table expressions that several statements start from.
"""

from __future__ import annotations

from cinerank.functions.text import stop_words


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOP_WORDS_SQL = _sql_list(stop_words("russian"))

# Payload rows with at least one non-null column, their languages, and the cleaned catalog.
CATALOG_CTE = """
present AS (
  SELECT * FROM movie_details
  WHERE NOT (id IS NULL AND title IS NULL AND tagline IS NULL AND overview IS NULL
             AND poster_path IS NULL AND original_language IS NULL AND production_companies IS NULL
             AND genres IS NULL AND release_date IS NULL AND runtime IS NULL AND popularity IS NULL
             AND vote_average IS NULL AND vote_count IS NULL)
),
lang_stats AS (
  SELECT original_language, count(id) AS movie_count, avg(popularity) AS avg_popularity
  FROM present GROUP BY original_language
),
lang_top AS (
  SELECT row_number() OVER (ORDER BY movie_count DESC, avg_popularity DESC NULLS LAST,
                                     original_language ASC NULLS FIRST)::INTEGER AS rank, *
  FROM lang_stats
  ORDER BY movie_count DESC, avg_popularity DESC NULLS LAST, original_language ASC NULLS FIRST
  LIMIT 30
),
kept AS (
  SELECT * FROM present
  WHERE original_language IN (SELECT original_language FROM lang_top WHERE original_language IS NOT NULL)
    AND runtime BETWEEN 60 AND 200 AND vote_count <> 0 AND vote_average <> 0
    AND vote_average >= 5.5 AND overview IS NOT NULL AND id IS NOT NULL
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY popularity DESC NULLS LAST,
        vote_count DESC NULLS LAST, title ASC NULLS LAST, tagline ASC NULLS LAST,
        overview ASC NULLS LAST, poster_path ASC NULLS LAST, original_language ASC NULLS LAST,
        release_date ASC NULLS LAST, runtime ASC NULLS LAST, vote_average ASC NULLS LAST) AS rn
    FROM kept) WHERE rn = 1
),
movie AS (
  SELECT id, title, tagline, overview, poster_path, original_language, release_date, runtime,
         popularity, vote_average, vote_count FROM clean
)"""

# Kept credit payloads, their rows and the person table.
CREDITS_CTE = CATALOG_CTE + """,
credit_payloads AS (
  SELECT * FROM movie_credits
  WHERE id IN (SELECT id FROM clean) AND "cast" IS NOT NULL AND crew IS NOT NULL
),
credit_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY len("cast") + len(crew) DESC,
        list_transform("cast", lambda e: e.id) ASC, list_transform(crew, lambda e: e.id) ASC) AS rn
    FROM credit_payloads) WHERE rn = 1
),
credit_elems AS (
  SELECT k.id AS movie_id, 'cast' AS credit, r.pos::INTEGER AS position, k."cast"[r.pos].id AS person_id,
         k."cast"[r.pos]."character" AS role, k."cast"[r.pos].name AS name,
         k."cast"[r.pos].popularity AS popularity, k."cast"[r.pos].known_for_department AS dept
  FROM credit_kept k, range(1, len(k."cast") + 1) r(pos)
  WHERE k."cast"[r.pos] IS NOT NULL AND k."cast"[r.pos].id IS NOT NULL
  UNION ALL
  SELECT k.id, 'crew', r.pos::INTEGER, k.crew[r.pos].id, k.crew[r.pos].job, k.crew[r.pos].name,
         k.crew[r.pos].popularity, k.crew[r.pos].known_for_department
  FROM credit_kept k, range(1, len(k.crew) + 1) r(pos)
  WHERE k.crew[r.pos] IS NOT NULL AND k.crew[r.pos].id IS NOT NULL
),
person AS (
  SELECT person_id AS id, name, popularity, dept AS known_for_department FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY popularity DESC NULLS LAST,
        name ASC NULLS LAST, dept ASC NULLS LAST) AS rn FROM credit_elems) WHERE rn = 1
),
top_cast AS (
  SELECT * FROM (
    SELECT c.movie_id, row_number() OVER (PARTITION BY c.movie_id ORDER BY p.popularity DESC NULLS LAST,
             c.person_id ASC, c.position ASC)::INTEGER AS rank,
           c.person_id, p.name, c.role AS "character", p.popularity,
           concat_ws(' ', p.name, 'играет', c.role) AS phrase
    FROM credit_elems c LEFT JOIN person p ON p.id = c.person_id
    WHERE c.credit = 'cast') WHERE rank <= 3
),
directors AS (
  SELECT c.movie_id, row_number() OVER (PARTITION BY c.movie_id ORDER BY c.person_id, c.position)::INTEGER
           AS ordinal, c.person_id, p.name, concat_ws(' ', 'director filma', p.name) AS phrase
  FROM credit_elems c LEFT JOIN person p ON p.id = c.person_id
  WHERE c.credit = 'crew' AND c.role = 'Директор'
),
content_docs AS (
  SELECT m.id AS movie_id,
         concat_ws(' ', m.title, m.tagline, m.overview,
                   nullif(array_to_string((SELECT list(t.phrase ORDER BY t.rank) FROM top_cast t
                                           WHERE t.movie_id = m.id), ' '), ''),
                   nullif(array_to_string((SELECT list(d.phrase ORDER BY d.ordinal) FROM directors d
                                           WHERE d.movie_id = m.id), ' '), '')) AS text
  FROM movie m
)"""

LANGUAGE_STATS_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM lang_stats"
TOP_LANGUAGES_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM lang_top"
CLEAN_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM clean"
NORMALIZE_MOVIES_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM movie"

VOTE_STATISTICS_SQL = "WITH " + CATALOG_CTE + """
SELECT count(*) AS movie_count, avg(vote_average) AS mean_vote,
       quantile_disc(vote_count, 0.9)::INTEGER AS vote_count_p90
FROM movie"""

WEIGHTED_RATINGS_SQL = "WITH " + CATALOG_CTE + """,
s AS (SELECT avg(vote_average) AS c, quantile_disc(vote_count, 0.9) AS m FROM movie)
SELECT id AS movie_id,
       CASE WHEN vote_count + s.m = 0 THEN NULL
            ELSE vote_count / (vote_count + s.m) * vote_average + s.m / (vote_count + s.m) * s.c END
         AS score_rating
FROM movie, s"""

POPULAR_MOVIES_SQL = "WITH " + CATALOG_CTE + """,
s AS (SELECT avg(vote_average) AS c, quantile_disc(vote_count, 0.9) AS m FROM movie),
scored AS (
  SELECT id AS movie_id,
         vote_count / (vote_count + s.m) * vote_average + s.m / (vote_count + s.m) * s.c AS score_rating
  FROM movie, s
  WHERE vote_count >= s.m AND release_date >= DATE '2024-01-01'
)
SELECT row_number() OVER (ORDER BY round(score_rating, 6) DESC, movie_id)::INTEGER AS rank, movie_id, score_rating
FROM scored ORDER BY round(score_rating, 6) DESC, movie_id LIMIT 20"""


def _dimension_sql(array_col: str, prefix: str) -> str:
    return "WITH " + CATALOG_CTE + f""",
elems AS (
  SELECT c.id AS movie_id, e.id AS dim_id, e.name AS name
  FROM clean c, unnest(c.{array_col}) AS u(e)
  WHERE e IS NOT NULL AND e.id IS NOT NULL
),
spellings AS (SELECT dim_id, name, count(*) AS n FROM elems GROUP BY dim_id, name),
names AS (
  SELECT dim_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY dim_id ORDER BY n DESC, name ASC NULLS LAST) AS rn
    FROM spellings) WHERE rn = 1
)
SELECT DISTINCT e.movie_id, e.dim_id AS {prefix}_id, n.name AS {prefix}_name
FROM elems e JOIN names n ON n.dim_id = e.dim_id"""


NORMALIZE_GENRES_SQL = _dimension_sql("genres", "genre")
NORMALIZE_COMPANIES_SQL = _dimension_sql("production_companies", "company")

KEYWORDS_CTE = """,
kw_payloads AS (
  SELECT id AS movie_id,
         list_transform(list_filter(coalesce(keywords, []), lambda e: e IS NOT NULL AND e.id IS NOT NULL),
                        lambda e: {'id': e.id, 'name': e.name}) AS kw
  FROM movie_keywords WHERE id IN (SELECT id FROM clean)
),
kw_kept AS (
  SELECT movie_id, kw FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY len(kw) DESC, kw ASC) AS rn
    FROM kw_payloads) WHERE rn = 1
),
kw_elems AS (SELECT k.movie_id, e.id AS dim_id, e.name AS name FROM kw_kept k, unnest(k.kw) AS u(e)),
kw_spellings AS (SELECT dim_id, name, count(*) AS n FROM kw_elems GROUP BY dim_id, name),
keyword AS (
  SELECT dim_id AS id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY dim_id ORDER BY n DESC, name ASC NULLS LAST) AS rn
    FROM kw_spellings) WHERE rn = 1
),
keyword_movie AS (SELECT DISTINCT movie_id, dim_id AS keyword_id FROM kw_elems)"""

NORMALIZE_KEYWORDS_SQL = "WITH " + CATALOG_CTE + KEYWORDS_CTE + """
SELECT b.movie_id, b.keyword_id, k.name AS keyword_name
FROM keyword_movie b JOIN keyword k ON k.id = b.keyword_id"""

NORMALIZE_CREDITS_SQL = "WITH " + CREDITS_CTE + """
SELECT movie_id, credit, position, person_id, role FROM credit_elems"""

TOP_CAST_PER_MOVIE_SQL = "WITH " + CREDITS_CTE + "\nSELECT * FROM top_cast"
MOVIE_DIRECTORS_SQL = "WITH " + CREDITS_CTE + "\nSELECT * FROM directors"
CONTENT_DOCUMENTS_SQL = "WITH " + CREDITS_CTE + "\nSELECT * FROM content_docs"

SEARCH_DOCUMENTS_SQL = "WITH " + CREDITS_CTE + KEYWORDS_CTE + """
SELECT d.movie_id,
       concat_ws(' ', d.text, nullif(array_to_string((SELECT list(b.keyword_id::VARCHAR ORDER BY b.keyword_id)
                                                      FROM keyword_movie b WHERE b.movie_id = d.movie_id), ' '),
                                     '')) AS text
FROM content_docs d"""

SEARCH_DOCUMENTS_NAMED_SQL = "WITH " + CREDITS_CTE + KEYWORDS_CTE + """
SELECT d.movie_id,
       concat_ws(' ', d.text, nullif(array_to_string((SELECT list(k.name ORDER BY b.keyword_id)
                                                      FROM keyword_movie b JOIN keyword k ON k.id = b.keyword_id
                                                      WHERE b.movie_id = d.movie_id), ' '), '')) AS text
FROM content_docs d"""

TOKENS_CTE = f""",
doc_tokens AS (
  SELECT movie_id,
         list_filter(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]+'),
                     lambda t: t <> '' AND NOT list_contains({STOP_WORDS_SQL}, t)) AS tokens
  FROM content_docs
),
token_rows AS (
  SELECT d.movie_id, r.pos::INTEGER AS position, d.tokens[r.pos] AS token
  FROM doc_tokens d, range(1, len(d.tokens) + 1) r(pos)
),
tf AS (SELECT movie_id, token AS term, count(*) AS tf FROM token_rows GROUP BY movie_id, token),
n_docs AS (SELECT count(*) AS n FROM content_docs),
idf AS (
  SELECT term, count(*) AS df,
         CASE WHEN count(*) >= 5 THEN ln((n_docs.n + 1.0) / (count(*) + 1.0)) ELSE 0.0 END AS idf
  FROM tf, n_docs GROUP BY term, n_docs.n
),
x AS (SELECT tf.movie_id, tf.term, tf.tf * idf.idf AS x FROM tf JOIN idf USING (term) WHERE tf.tf * idf.idf > 0),
vectors AS (
  SELECT movie_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS weight FROM x
),
edges AS (
  SELECT a.movie_id, b.movie_id AS other_id, sum(a.weight * b.weight) AS cos_sim
  FROM vectors a JOIN vectors b ON a.term = b.term AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id HAVING sum(a.weight * b.weight) > 0
)"""

DOCUMENT_TOKENS_SQL = "WITH " + CREDITS_CTE + TOKENS_CTE + "\nSELECT * FROM token_rows"
TERM_FREQUENCIES_SQL = "WITH " + CREDITS_CTE + TOKENS_CTE + "\nSELECT movie_id, term, tf::BIGINT AS tf FROM tf"
IDF_TABLE_SQL = "WITH " + CREDITS_CTE + TOKENS_CTE + "\nSELECT term, df::BIGINT AS df, idf FROM idf"
CONTENT_VECTORS_SQL = "WITH " + CREDITS_CTE + TOKENS_CTE + "\nSELECT * FROM vectors"
MOVIE_SIMILARITY_EDGES_SQL = "WITH " + CREDITS_CTE + TOKENS_CTE + "\nSELECT * FROM edges"
SIMILAR_MOVIES_SQL = "WITH " + CREDITS_CTE + TOKENS_CTE + """
SELECT * FROM (
  SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(cos_sim, 6) DESC, other_id)::INTEGER
           AS rank, other_id, cos_sim
  FROM edges) WHERE rank <= 8"""

# Recent interactions as of 2025-01-01 (cutoff 2024-07-01).
RECENT_CTE = """
recent AS (
  SELECT user_id, 'watched' AS list_name, movie_id, datetime_added AS ts, NULL::INTEGER AS rating,
         NULL::VARCHAR AS type_review FROM watched WHERE datetime_added >= TIMESTAMP '2024-07-01'
  UNION ALL SELECT user_id, 'watchlist', movie_id, datetime_added, NULL, NULL FROM watchlist
    WHERE datetime_added >= TIMESTAMP '2024-07-01'
  UNION ALL SELECT user_id, 'dislikes', movie_id, datetime_added, NULL, NULL FROM dislikes
    WHERE datetime_added >= TIMESTAMP '2024-07-01'
  UNION ALL SELECT user_id, 'ratings', movie_id, latest_change, rating, NULL FROM ratings
    WHERE latest_change >= TIMESTAMP '2024-07-01'
  UNION ALL SELECT user_id, 'reviews', movie_id, latest_change, NULL, type_review FROM reviews
    WHERE latest_change >= TIMESTAMP '2024-07-01'
),
mean_rating AS (
  SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM recent
  WHERE list_name = 'ratings' GROUP BY user_id
),
seeds AS (
  SELECT DISTINCT user_id, movie_id FROM (
    SELECT user_id, movie_id FROM recent WHERE list_name IN ('watched', 'watchlist')
    UNION ALL SELECT r.user_id, r.movie_id FROM recent r JOIN mean_rating m USING (user_id)
      WHERE r.list_name = 'ratings' AND r.rating >= m.mean_rating
    UNION ALL SELECT user_id, movie_id FROM recent
      WHERE list_name = 'reviews' AND type_review IN ('positive', 'neutral'))
),
recent_dislikes AS (SELECT DISTINCT user_id, movie_id FROM recent WHERE list_name = 'dislikes'),
active AS (SELECT DISTINCT id AS user_id FROM viewers WHERE latest_activity >= TIMESTAMP '2024-12-18')"""

RECENT_INTERACTIONS_SQL = "WITH " + RECENT_CTE + "\nSELECT * FROM recent"
USER_MEAN_RATING_SQL = "WITH " + RECENT_CTE + "\nSELECT user_id, n_ratings::BIGINT AS n_ratings, mean_rating FROM mean_rating"
USER_SEEDS_SQL = "WITH " + RECENT_CTE + "\nSELECT * FROM seeds"
ACTIVE_USERS_SQL = "WITH " + RECENT_CTE + "\nSELECT * FROM active"
RUN_INPUTS_SQL = "WITH " + RECENT_CTE + """
SELECT DISTINCT user_id, movie_id FROM (SELECT * FROM seeds UNION ALL SELECT * FROM recent_dislikes)
WHERE user_id IN (SELECT user_id FROM active)"""


def _recommend_sql(active_only: bool, similar: bool = False) -> str:
    users = "WHERE s.user_id IN (SELECT user_id FROM active)" if active_only else ""
    close = """
  AND NOT EXISTS (SELECT 1 FROM recent_dislikes d JOIN edges e ON e.movie_id = d.movie_id
                  WHERE d.user_id = c.user_id AND e.other_id = c.movie_id AND e.cos_sim > 0.1)""" \
        if similar else ""
    return "WITH " + CREDITS_CTE + TOKENS_CTE + "," + RECENT_CTE + f""",
pairs AS (
  SELECT s.user_id, s.movie_id AS seed_id, e.other_id AS movie_id, e.cos_sim
  FROM seeds s JOIN edges e ON e.movie_id = s.movie_id {users}
),
cands AS (
  SELECT p.* FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM seeds s WHERE s.user_id = p.user_id AND s.movie_id = p.movie_id)
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY cos_sim DESC, seed_id) AS rn
    FROM cands) WHERE rn = 1
),
cut AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, seed_id ORDER BY round(cos_sim, 6) DESC, movie_id) AS k
    FROM best) WHERE k <= 10
)
SELECT c.user_id, c.movie_id, c.seed_id, c.cos_sim FROM cut c
WHERE NOT EXISTS (SELECT 1 FROM recent_dislikes d WHERE d.user_id = c.user_id AND d.movie_id = c.movie_id)""" + close


RECOMMEND_FOR_USERS_SQL = _recommend_sql(False)
RECOMMEND_ACTIVE_USERS_SQL = _recommend_sql(True)
RECOMMEND_ACTIVE_USERS_SIMILAR_SQL = _recommend_sql(True, similar=True)

USERS_EXIST_SQL = """
SELECT DISTINCT l.user_id, l.user_id IN (SELECT id FROM viewers) AS known
FROM list_changes l WHERE l.user_id IS NOT NULL"""

DECODE_CHANGE_ENUMS_SQL = """
SELECT DISTINCT change_id,
       CASE rating WHEN 1 THEN 'ONE' WHEN 2 THEN 'TWO' WHEN 3 THEN 'THREE' WHEN 4 THEN 'FOUR'
         WHEN 5 THEN 'FIVE' WHEN 6 THEN 'SIX' WHEN 7 THEN 'SEVEN' WHEN 8 THEN 'EIGHT'
         WHEN 9 THEN 'NINE' WHEN 10 THEN 'TEN' END AS rating_name,
       CASE type_review WHEN 'Положительный' THEN 'positive' WHEN 'Нейтральный' THEN 'neutral'
         WHEN 'Отрицательный' THEN 'negative' END AS type_review_name
FROM list_changes"""

LATEST_ACTIVITY_SQL = """
SELECT v.id AS user_id, greatest(v.latest_activity, coalesce(c.last, v.latest_activity)) AS latest_activity
FROM viewers v LEFT JOIN (
  SELECT user_id, max(changed_at) AS last FROM list_changes
  WHERE action IN ('add', 'update', 'delete') GROUP BY user_id) c ON c.user_id = v.id"""

CHECK_UNIQUE_SQL = """
SELECT 'movie_details' AS "table", id::VARCHAR AS row_key, count(*)::BIGINT AS copies FROM movie_details
  WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'movie_keywords', id::VARCHAR, count(*) FROM movie_keywords WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'movie_credits', id::VARCHAR, count(*) FROM movie_credits WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'viewers', id::VARCHAR, count(*) FROM viewers WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) > 1
""" + "\n".join(
    f"UNION ALL SELECT '{t}', user_id::VARCHAR || '|' || movie_id::VARCHAR, count(*) FROM {t}\n"
    f"  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id HAVING count(*) > 1"
    for t in ("watched", "watchlist", "dislikes", "ratings", "reviews"))

CHECK_REFERENCES_SQL = "WITH " + CATALOG_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", user_id, movie_id, 'user' AS missing FROM {t} "
    f"WHERE user_id NOT IN (SELECT id FROM viewers WHERE id IS NOT NULL)\n"
    f"UNION ALL SELECT '{t}', user_id, movie_id, 'movie' FROM {t} WHERE movie_id NOT IN (SELECT id FROM clean)"
    for t in ("watched", "watchlist", "dislikes", "ratings", "reviews"))

SEARCH_KEYS_SQL = """
WITH keyed AS (
  SELECT *, regexp_replace(lower(input_search), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS k
  FROM search_requests
)
SELECT k AS search_key, count(*)::BIGINT AS requests, min(request_id) AS first_request_id,
       arg_min(requested_at, request_id) AS first_requested_at
FROM keyed WHERE k IS NOT NULL AND k <> '' GROUP BY k"""

SEARCH_BY_TITLE_SQL = "WITH " + CATALOG_CTE + """,
texts AS (
  SELECT line_no, regexp_replace(lower(name), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS t
  FROM title_requests
),
titles AS (
  SELECT id, regexp_replace(lower(title), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS k FROM movie
)
SELECT * FROM (
  SELECT x.line_no, row_number() OVER (PARTITION BY x.line_no ORDER BY m.id)::INTEGER AS rank, m.id AS movie_id
  FROM texts x JOIN titles m ON strpos(m.k, x.t) > 0
  WHERE x.t IS NOT NULL AND x.t <> '') WHERE rank <= 10"""

USER_LIST_PAGES_SQL = "WITH " + CATALOG_CTE + """,
rows AS (
  SELECT user_id, 'watched' AS list_name, movie_id, datetime_added, NULL::INTEGER AS rating,
         NULL::VARCHAR AS title, NULL::VARCHAR AS type_review, NULL::VARCHAR AS review FROM watched
  UNION ALL SELECT user_id, 'watchlist', movie_id, datetime_added, NULL, NULL, NULL, NULL FROM watchlist
  UNION ALL SELECT user_id, 'dislikes', movie_id, datetime_added, NULL, NULL, NULL, NULL FROM dislikes
  UNION ALL SELECT user_id, 'ratings', movie_id, datetime_added, rating, NULL, NULL, NULL FROM ratings
  UNION ALL SELECT user_id, 'reviews', movie_id, datetime_added, NULL, title, type_review, review FROM reviews
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, list_name ORDER BY datetime_added, movie_id)::INTEGER
           AS position
  FROM rows WHERE movie_id IN (SELECT id FROM clean)
)
SELECT user_id, list_name, position, ((position - 1) // 10 + 1)::INTEGER AS page, movie_id, datetime_added,
       rating, title, type_review, review
FROM numbered"""

REGISTER_USERS_SQL = """
WITH regs AS (SELECT DISTINCT * FROM list_changes WHERE action = 'register'),
firsts AS (
  SELECT user_id, min(change_id) AS first_id FROM regs
  WHERE user_id NOT IN (SELECT id FROM viewers) GROUP BY user_id
)
SELECT r.change_id, r.user_id,
       CASE WHEN r.change_id = f.first_id THEN 'accepted' ELSE 'exists' END AS outcome
FROM regs r LEFT JOIN firsts f USING (user_id)"""

DELETE_INTERACTIONS_SQL = """
WITH dels AS (SELECT DISTINCT * FROM list_changes WHERE action = 'delete'),
snap AS (
  SELECT 'watched' AS list_name, user_id, movie_id FROM watched
  UNION ALL SELECT 'watchlist', user_id, movie_id FROM watchlist
  UNION ALL SELECT 'dislikes', user_id, movie_id FROM dislikes
  UNION ALL SELECT 'ratings', user_id, movie_id FROM ratings
  UNION ALL SELECT 'reviews', user_id, movie_id FROM reviews
),
judged AS (
  SELECT d.change_id, d.list_name, d.user_id, d.movie_id,
         row_number() OVER (PARTITION BY d.list_name, d.user_id, d.movie_id ORDER BY d.change_id) AS nth,
         EXISTS (SELECT 1 FROM snap s WHERE s.list_name = d.list_name AND s.user_id = d.user_id
                 AND s.movie_id = d.movie_id) AS present
  FROM dels d
)
SELECT change_id, list_name, CASE WHEN present AND nth = 1 THEN 'deleted' ELSE 'not_found' END AS outcome
FROM judged"""

RESOLVE_TITLE_IDS_SQL = """
WITH lines AS (
  SELECT line_no,
         regexp_replace(regexp_replace(lower(name), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                        '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS k,
         CASE WHEN regexp_full_match(substr(date, 1, 4), '[0-9]{4}') THEN substr(date, 1, 4)::INTEGER END AS y
  FROM title_requests
),
movies AS (
  SELECT id,
         regexp_replace(regexp_replace(lower(title), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'),
                        '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS k,
         year(release_date) AS ry
  FROM movie_details WHERE id IS NOT NULL AND release_date IS NOT NULL
),
pop AS (SELECT id, max(popularity) AS p FROM movie_details WHERE id IS NOT NULL GROUP BY id),
cands AS (
  SELECT DISTINCT l.line_no, m.id,
         CASE WHEN l.y IS NULL OR m.ry = l.y THEN 1 WHEN abs(m.ry - l.y) = 1 THEN 2 END AS tier
  FROM lines l JOIN movies m ON m.k = l.k AND l.k <> ''
),
best AS (
  SELECT line_no, id FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.line_no ORDER BY c.tier, p.p DESC NULLS LAST, c.id) AS rn
    FROM cands c JOIN pop p USING (id) WHERE c.tier IS NOT NULL) WHERE rn = 1
)
SELECT l.line_no, b.id AS movie_id FROM lines l LEFT JOIN best b USING (line_no)"""


SEARCH_TOKENS_CTE = f""",
search_docs AS (
  SELECT d.movie_id,
         concat_ws(' ', d.text, nullif(array_to_string((SELECT list(b.keyword_id::VARCHAR ORDER BY b.keyword_id)
                                                        FROM keyword_movie b WHERE b.movie_id = d.movie_id), ' '),
                                       '')) AS text
  FROM content_docs d
),
search_tokens AS (
  SELECT movie_id,
         list_filter(string_split_regex(lower(text), '[ \\t\\n\\x0B\\f\\r]+'),
                     lambda t: t <> '' AND NOT list_contains({STOP_WORDS_SQL}, t)) AS tokens
  FROM search_docs
),
bigram_rows AS (
  SELECT s.movie_id, r.pos::INTEGER AS position, s.tokens[r.pos] || ' ' || s.tokens[r.pos + 1] AS term
  FROM search_tokens s, range(1, len(s.tokens)) r(pos)
),
search_tf AS (SELECT movie_id, term, count(*) AS tf FROM bigram_rows GROUP BY movie_id, term),
search_n AS (SELECT count(*) AS n FROM search_docs),
search_idf AS (
  SELECT term, count(*) AS df,
         CASE WHEN count(*) >= 5 THEN ln((search_n.n + 1.0) / (count(*) + 1.0)) ELSE 0.0 END AS idf
  FROM search_tf, search_n GROUP BY term, search_n.n
),
search_x AS (
  SELECT t.movie_id, t.term, t.tf * i.idf AS x FROM search_tf t JOIN search_idf i USING (term)
  WHERE t.tf * i.idf > 0
),
search_vectors AS (
  SELECT movie_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY movie_id)) AS weight FROM search_x
)"""

SEARCH_NGRAMS_SQL = "WITH " + CREDITS_CTE + KEYWORDS_CTE + SEARCH_TOKENS_CTE + "\nSELECT * FROM bigram_rows"
SEARCH_VECTORS_SQL = "WITH " + CREDITS_CTE + KEYWORDS_CTE + SEARCH_TOKENS_CTE + "\nSELECT * FROM search_vectors"

DIMENSIONS_CTE = """,
genre_elems AS (
  SELECT e.id AS dim_id, e.name AS name FROM clean c, unnest(c.genres) AS u(e)
  WHERE e IS NOT NULL AND e.id IS NOT NULL
),
genre AS (
  SELECT dim_id AS id, name FROM (
    SELECT dim_id, name, row_number() OVER (PARTITION BY dim_id ORDER BY count(*) DESC, name ASC NULLS LAST) AS rn
    FROM genre_elems GROUP BY dim_id, name) WHERE rn = 1
),
company_elems AS (
  SELECT e.id AS dim_id, e.name AS name FROM clean c, unnest(c.production_companies) AS u(e)
  WHERE e IS NOT NULL AND e.id IS NOT NULL
),
company AS (
  SELECT dim_id AS id, name FROM (
    SELECT dim_id, name, row_number() OVER (PARTITION BY dim_id ORDER BY count(*) DESC, name ASC NULLS LAST) AS rn
    FROM company_elems GROUP BY dim_id, name) WHERE rn = 1
)"""


def _finding(table: str, key: str, column: str, rule: str, severity: str, cond: str, source: str) -> str:
    return (f"SELECT '{table}' AS \"table\", {key} AS row_key, '{column}' AS \"column\", '{rule}' AS rule, "
            f"'{severity}' AS severity FROM {source} WHERE {cond}")


_CHECKS = []
for _c in ("title", "release_date", "runtime", "popularity", "vote_average", "vote_count"):
    _CHECKS.append(_finding("movie", "id::VARCHAR", _c, "not_null", "error", f"{_c} IS NULL", "movie"))
for _c in ("runtime", "popularity", "vote_average", "vote_count"):
    _CHECKS.append(_finding("movie", "id::VARCHAR", _c, "negative", "error", f"{_c} < 0", "movie"))
_CHECKS += [
    _finding("person", "id::VARCHAR", "name", "not_null", "error", "name IS NULL", "person"),
    _finding("person", "id::VARCHAR", "popularity", "not_null", "error", "popularity IS NULL", "person"),
    _finding("person", "id::VARCHAR", "popularity", "negative", "error", "popularity < 0", "person"),
    _finding("person", "id::VARCHAR", "name", "too_long", "warning", "length(name) > 64", "person"),
    _finding("person", "id::VARCHAR", "known_for_department", "too_long", "warning",
             "length(known_for_department) > 64", "person"),
    _finding("cast", "movie_id::VARCHAR || '|' || position::VARCHAR", "character", "too_long", "warning",
             "credit = 'cast' AND length(role) > 64", "credit_elems"),
    _finding("crew", "movie_id::VARCHAR || '|' || position::VARCHAR", "job", "too_long", "warning",
             "credit = 'crew' AND length(role) > 64", "credit_elems"),
    _finding("keyword", "id::VARCHAR", "name", "too_long", "warning", "length(name) > 64", "keyword"),
    _finding("genre", "id::VARCHAR", "name", "too_long", "warning", "length(name) > 64", "genre"),
    _finding("company", "id::VARCHAR", "name", "too_long", "warning", "length(name) > 64", "company"),
    _finding("ratings", "user_id::VARCHAR || '|' || movie_id::VARCHAR", "rating", "enum", "error",
             "rating IS NULL OR rating NOT BETWEEN 1 AND 10", "ratings"),
    _finding("reviews", "user_id::VARCHAR || '|' || movie_id::VARCHAR", "type_review", "enum", "error",
             "type_review IS NULL OR type_review NOT IN ('positive', 'neutral', 'negative')", "reviews"),
]
CHECK_VALUES_SQL = "WITH " + CREDITS_CTE + KEYWORDS_CTE + DIMENSIONS_CTE + "\n" + "\nUNION ALL\n".join(_CHECKS)

ADD_INTERACTIONS_SQL = "WITH " + CATALOG_CTE + """,
adds AS (SELECT DISTINCT * FROM list_changes WHERE action = 'add'),
snap AS (
  SELECT 'watched' AS list_name, user_id, movie_id FROM watched
  UNION ALL SELECT 'watchlist', user_id, movie_id FROM watchlist
  UNION ALL SELECT 'dislikes', user_id, movie_id FROM dislikes
  UNION ALL SELECT 'ratings', user_id, movie_id FROM ratings
  UNION ALL SELECT 'reviews', user_id, movie_id FROM reviews
),
checked AS (
  SELECT a.change_id, a.list_name, a.user_id, a.movie_id,
         CASE
           WHEN a.list_name IS NULL OR a.list_name NOT IN ('watched', 'watchlist', 'dislikes', 'ratings', 'reviews')
             THEN 'invalid'
           WHEN a.list_name = 'ratings' AND (a.rating IS NULL OR a.rating NOT BETWEEN 1 AND 10) THEN 'invalid'
           WHEN a.list_name = 'reviews' AND (a.title IS NULL OR a.review IS NULL OR a.type_review IS NULL
                OR a.type_review NOT IN ('Положительный', 'Нейтральный', 'Отрицательный')) THEN 'invalid'
           WHEN a.user_id NOT IN (SELECT id FROM viewers WHERE id IS NOT NULL) THEN 'unknown_user'
           WHEN a.movie_id IS NULL OR a.movie_id NOT IN (SELECT id FROM clean) THEN 'unknown_movie'
         END AS pre
  FROM adds a
),
valid AS (
  SELECT c.*, row_number() OVER (PARTITION BY list_name, user_id, movie_id ORDER BY change_id) AS nth,
         EXISTS (SELECT 1 FROM snap s WHERE s.list_name = c.list_name AND s.user_id = c.user_id
                 AND s.movie_id = c.movie_id) AS present
  FROM checked c WHERE pre IS NULL
)
SELECT change_id, list_name, pre AS outcome FROM checked WHERE pre IS NOT NULL
UNION ALL
SELECT change_id, list_name, CASE WHEN present OR nth > 1 THEN 'exists' ELSE 'accepted' END FROM valid"""


def _bridge_cte(array_col: str, prefix: str) -> str:
    return f""",
{prefix}_elems AS (
  SELECT c.id AS movie_id, e.id AS dim_id, e.name AS name FROM clean c, unnest(c.{array_col}) AS u(e)
  WHERE e IS NOT NULL AND e.id IS NOT NULL
),
{prefix}_names AS (
  SELECT dim_id, name FROM (
    SELECT dim_id, name, row_number() OVER (PARTITION BY dim_id ORDER BY count(*) DESC, name ASC NULLS LAST) AS rn
    FROM {prefix}_elems GROUP BY dim_id, name) WHERE rn = 1
),
{prefix}_links AS (SELECT DISTINCT movie_id, dim_id FROM {prefix}_elems)"""


MOVIE_CARDS_SQL = "WITH " + CATALOG_CTE + _bridge_cte("genres", "genre") + _bridge_cte("production_companies",
                                                                                      "company") + """,
cards AS (
  SELECT m.id, m.title, m.tagline, m.overview, m.vote_average, m.release_date, m.poster_path,
         coalesce((SELECT list({'genre': {'id': l.dim_id, 'name': n.name}} ORDER BY l.dim_id)
                   FROM genre_links l JOIN genre_names n ON n.dim_id = l.dim_id WHERE l.movie_id = m.id),
                  []) AS genres,
         coalesce((SELECT list({'company': {'id': l.dim_id, 'name': n.name}} ORDER BY l.dim_id)
                   FROM company_links l JOIN company_names n ON n.dim_id = l.dim_id WHERE l.movie_id = m.id),
                  []) AS companies
  FROM movie m
)
SELECT row_number() OVER (ORDER BY id)::INTEGER AS position,
       ((row_number() OVER (ORDER BY id) - 1) // 10 + 1)::INTEGER AS page, *
FROM cards"""


MOVIE_CARD_PAGES_BY_IDS_SQL = f"""
WITH cards AS ({MOVIE_CARDS_SQL}),
wanted AS (SELECT DISTINCT request_id, unnest(movie_ids) AS id FROM card_requests),
numbered AS (
  SELECT request_id, id, row_number() OVER (PARTITION BY request_id ORDER BY id)::INTEGER AS position
  FROM wanted WHERE id IN (SELECT id FROM cards)
)
SELECT n.request_id, n.position, ((n.position - 1) // 10 + 1)::INTEGER AS page, c.* EXCLUDE (position, page)
FROM numbered n JOIN cards c USING (id)
"""


def _credit_list(kind: str, role: str) -> str:
    return f"""coalesce((SELECT list({{'id': e.position::BIGINT,
                          'person': (SELECT {{'id': p.id, 'name': p.name, 'popularity': p.popularity,
                                             'known_for_department': p.known_for_department}}
                                     FROM person p WHERE p.id = e.person_id),
                          '{role}': e.role}} ORDER BY e.position)
                   FROM credit_elems e WHERE e.movie_id = m.id AND e.credit = '{kind}'), [])"""


MOVIE_CREDIT_CARDS_SQL = "WITH " + CREDITS_CTE + f"""
SELECT m.id, {_credit_list("crew", "job")} AS crew, {_credit_list("cast", "character")} AS "cast"
FROM movie m"""


UPDATE_INTERACTIONS_SQL = """
WITH ups AS (SELECT DISTINCT * FROM list_changes WHERE action = 'update'),
snap AS (
  SELECT 'ratings' AS list_name, user_id, movie_id FROM ratings
  UNION ALL SELECT 'reviews', user_id, movie_id FROM reviews
)
SELECT u.change_id,
       CASE
         WHEN u.list_name IS NULL OR u.list_name NOT IN ('ratings', 'reviews') THEN 'invalid'
         WHEN u.list_name = 'ratings' AND u.rating IS NULL THEN 'invalid'
         WHEN u.list_name = 'reviews' AND u.title IS NULL AND u.review IS NULL AND u.type_review IS NULL
           THEN 'invalid'
         WHEN u.list_name = 'ratings' AND u.rating NOT BETWEEN 1 AND 10 THEN 'invalid'
         WHEN u.list_name = 'reviews' AND u.type_review IS NOT NULL
              AND u.type_review NOT IN ('Положительный', 'Нейтральный', 'Отрицательный') THEN 'invalid'
         WHEN EXISTS (SELECT 1 FROM snap s WHERE s.list_name = u.list_name AND s.user_id = u.user_id
                      AND s.movie_id = u.movie_id) THEN 'accepted'
         ELSE 'not_found'
       END AS outcome
FROM ups u"""


DATA_QUALITY_REPORT_SQL = f"""
SELECT 'values' AS "check", "table", row_key, "column", rule, severity FROM ({CHECK_VALUES_SQL})
UNION ALL
SELECT 'unique', "table", row_key, NULL, 'repeated', 'error' FROM ({CHECK_UNIQUE_SQL})
UNION ALL
SELECT 'references', "table", user_id::VARCHAR || '|' || movie_id::VARCHAR,
       CASE WHEN missing = 'user' THEN 'user_id' ELSE 'movie_id' END, 'missing_' || missing, 'error'
FROM ({CHECK_REFERENCES_SQL})"""


EXPORT_PAYLOAD_JSON_SQL = "SELECT * FROM movie_details"
EXPORT_MOVIES_CSV_SQL = NORMALIZE_MOVIES_SQL

_TABLE_COUNTS = """
SELECT 'movie' AS "table", count(*)::BIGINT AS rows FROM movie
UNION ALL SELECT 'genre', count(*) FROM genre_names
UNION ALL SELECT 'company', count(*) FROM company_names
UNION ALL SELECT 'keyword', count(*) FROM keyword
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'cast', count(*) FROM credit_elems WHERE credit = 'cast'
UNION ALL SELECT 'crew', count(*) FROM credit_elems WHERE credit = 'crew'
UNION ALL SELECT 'keyword_movie', count(*) FROM keyword_movie
UNION ALL SELECT 'genre_movie', count(*) FROM genre_links
UNION ALL SELECT 'company_movie', count(*) FROM company_links"""

_ALL_TABLES_CTE = (CREDITS_CTE + KEYWORDS_CTE + _bridge_cte("genres", "genre")
                   + _bridge_cte("production_companies", "company"))
CATALOG_ETL_SQL = "WITH " + _ALL_TABLES_CTE + _TABLE_COUNTS
PUBLISH_CATALOG_SQL = ("WITH " + _ALL_TABLES_CTE + ",\ncounts AS (" + _TABLE_COUNTS + ")\n"
                       "SELECT \"table\", rows, 'appended' AS status FROM counts")

ALSO_WATCHED_SQL = "WITH " + CATALOG_CTE + """,
seen AS (SELECT DISTINCT user_id, movie_id FROM watched WHERE movie_id IN (SELECT id FROM movie)),
sizes AS (SELECT movie_id, count(*) AS n FROM seen GROUP BY movie_id),
shared AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*)::BIGINT AS shared_users
  FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2 HAVING count(*) > 1
),
scored AS (
  SELECT s.*, s.shared_users / sqrt(x.n::DOUBLE * y.n) AS cos_sim
  FROM shared s JOIN sizes x ON x.movie_id = s.movie_id JOIN sizes y ON y.movie_id = s.other_id
)
SELECT * FROM (
  SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(cos_sim, 6) DESC, other_id)::INTEGER
           AS rank, other_id, shared_users, cos_sim
  FROM scored) WHERE rank <= 8"""

_AUDIENCE_FIGURES = """count(*) FILTER (kind = 'watched')::BIGINT AS viewings,
  count(DISTINCT user_id) FILTER (kind = 'watched')::BIGINT AS viewers,
  count(*) FILTER (kind = 'rated')::BIGINT AS ratings, avg(rating) AS mean_rating"""
AUDIENCE_REPORT_SQL = f"WITH genre_bridge AS ({NORMALIZE_GENRES_SQL}), " + CATALOG_CTE + f""",
list_rows AS (
  SELECT 'watched' AS kind, user_id, movie_id, date_trunc('month', datetime_added)::DATE AS month, NULL AS rating
  FROM watched WHERE movie_id IN (SELECT id FROM movie)
  UNION ALL
  SELECT 'rated', user_id, movie_id, date_trunc('month', datetime_added)::DATE, rating
  FROM ratings WHERE movie_id IN (SELECT id FROM movie)
)
SELECT CASE WHEN grouping(month) = 1 THEN 'genre' ELSE 'genre_month' END AS level, month, genre_id,
  any_value(genre_name) AS genre_name, {_AUDIENCE_FIGURES}
FROM list_rows JOIN genre_bridge USING (movie_id) GROUP BY GROUPING SETS ((genre_id, month), (genre_id))
UNION ALL
SELECT CASE WHEN grouping(month) = 1 THEN 'all' ELSE 'month' END, month, NULL, NULL, {_AUDIENCE_FIGURES}
FROM list_rows GROUP BY GROUPING SETS ((month), ())"""

STREAM_TRENDING_MOVIES_SQL = "WITH " + CATALOG_CTE + """,
added AS (
  SELECT changed_at::DATE AS day, movie_id, count(DISTINCT user_id)::BIGINT AS users FROM list_changes
  WHERE action = 'add' AND list_name IN ('watched', 'watchlist') AND movie_id IN (SELECT id FROM movie) GROUP BY 1, 2
)
SELECT * FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY users DESC, movie_id)::INTEGER AS rank, movie_id, users
  FROM added) WHERE rank <= 20"""

# Query name to reference SQL.
ORACLES = {
    "also_watched": ALSO_WATCHED_SQL,
    "audience_report": AUDIENCE_REPORT_SQL,
    "stream_trending_movies": STREAM_TRENDING_MOVIES_SQL,
    "language_stats": LANGUAGE_STATS_SQL,
    "top_languages": TOP_LANGUAGES_SQL,
    "clean_catalog": CLEAN_CATALOG_SQL,
    "normalize_movies": NORMALIZE_MOVIES_SQL,
    "normalize_genres": NORMALIZE_GENRES_SQL,
    "normalize_companies": NORMALIZE_COMPANIES_SQL,
    "normalize_keywords": NORMALIZE_KEYWORDS_SQL,
    "normalize_credits": NORMALIZE_CREDITS_SQL,
    "top_cast_per_movie": TOP_CAST_PER_MOVIE_SQL,
    "movie_directors": MOVIE_DIRECTORS_SQL,
    "content_documents": CONTENT_DOCUMENTS_SQL,
    "search_documents": SEARCH_DOCUMENTS_SQL,
    "search_documents_named": SEARCH_DOCUMENTS_NAMED_SQL,
    "document_tokens": DOCUMENT_TOKENS_SQL,
    "term_frequencies": TERM_FREQUENCIES_SQL,
    "idf_table": IDF_TABLE_SQL,
    "content_vectors": CONTENT_VECTORS_SQL,
    "recent_interactions": RECENT_INTERACTIONS_SQL,
    "user_mean_rating": USER_MEAN_RATING_SQL,
    "user_seeds": USER_SEEDS_SQL,
    "active_users": ACTIVE_USERS_SQL,
    "run_inputs": RUN_INPUTS_SQL,
    "recommend_for_users": RECOMMEND_FOR_USERS_SQL,
    "recommend_active_users": RECOMMEND_ACTIVE_USERS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_references": CHECK_REFERENCES_SQL,
    "resolve_title_ids": RESOLVE_TITLE_IDS_SQL,
    "recommend_active_users_similar": RECOMMEND_ACTIVE_USERS_SIMILAR_SQL,
    "search_ngrams": SEARCH_NGRAMS_SQL,
    "search_vectors": SEARCH_VECTORS_SQL,
    "check_values": CHECK_VALUES_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "export_payload_json": EXPORT_PAYLOAD_JSON_SQL,
    "export_movies_csv": EXPORT_MOVIES_CSV_SQL,
    "catalog_etl": CATALOG_ETL_SQL,
    "publish_catalog": PUBLISH_CATALOG_SQL,
}
