"""Reference SQL (DuckDB dialect) for the jobs, written independently of the Spark
code from the job definitions; the test suite compares the two on real tables.

Each constant reads the tables ``posts``, ``teams`` and ``context_terms`` (and
others where named) registered as views.  ``MENTIONS`` defines the mention rows
as common table expressions that the report queries build on.
"""

from __future__ import annotations

# Dictionaries, cleaning, matching and mention rows.
MENTIONS = r"""
WITH flat AS (
  SELECT ord, tag, unnest(synonyms) AS raw, generate_subscripts(synonyms, 1) AS i FROM teams
), syn AS (
  SELECT replace(raw, '"', '') AS synonym, min(ord * 100000 + i) AS first,
         arg_max(tag, ord * 100000 + i) AS tag
  FROM flat WHERE raw IS NOT NULL GROUP BY 1
), ctx AS (
  SELECT term, min(ord) AS first FROM context_terms WHERE term IS NOT NULL GROUP BY term
), pats AS (
  SELECT
    (SELECT string_agg(regexp_replace(synonym, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g'), '|' ORDER BY first) FROM syn) AS tp,
    (SELECT string_agg(regexp_replace(term, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g'), '|' ORDER BY first) FROM ctx) AS cp
), cleaned AS (
  SELECT row_number() OVER () AS rid, id, created_at,
         lower(regexp_replace(regexp_replace(text, '@[A-Za-z0-9_]+|#|https[^ \t\n\x0B\f\r]+', '', 'g'),
               '[^\x00-\x20\x30-\x39\x41-\x5a\x61-\x7a\xc0-\xff]+', '', 'g')) AS clean
  FROM posts WHERE text IS NOT NULL
), matched AS (
  SELECT c.*, regexp_extract_all(c.clean, p.tp) AS syn_all,
         regexp_replace(c.clean, p.tp, '', 'g') AS rest, p.cp
  FROM cleaned c, pats p
), tagged AS (
  SELECT rid, id, created_at, rest,
         list_filter(syn_all, lambda x, i: list_position(syn_all, x) = i) AS synonyms,
         list_filter(regexp_extract_all(rest, cp), lambda x, i: list_position(regexp_extract_all(rest, cp), x) = i) AS contexts
  FROM matched
), kept AS (
  SELECT *, list_filter(regexp_split_to_array(rest, '[ \t\n\x0B\f\r]'), lambda w: w <> '') AS words
  FROM tagged WHERE len(synonyms) > 0 AND len(contexts) > 0
), counted AS (
  SELECT k.rid, k.id, k.created_at, k.synonyms, k.contexts,
         (SELECT coalesce(list({'word': w, 'count': c} ORDER BY w), [])
            FROM (SELECT w, count(*)::INTEGER AS c FROM unnest(k.words) AS t(w) GROUP BY w)) AS words_count
  FROM kept k
), mentions AS (
  SELECT c.created_at, c.id::DECIMAL(19,0) AS tweet_id, c.words_count, c.contexts, s.tag AS team,
         CAST(timezone('UTC', c.created_at) AS DATE) AS created_date, c.rid
  FROM counted c, unnest(c.synonyms) AS u(synonym) JOIN syn s ON s.synonym = u.synonym
), in_range AS (
  SELECT * FROM mentions
  WHERE created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-08 00:00:00+00'
)
"""

MENTION_COUNT = MENTIONS + "SELECT count(*)::BIGINT AS n FROM in_range"

WORD_TOTALS = MENTIONS + """
SELECT w.word, sum(w.count)::BIGINT AS n
FROM (SELECT unnest(words_count, recursive := true) FROM in_range) AS w
GROUP BY w.word
"""

TOP_WORDS = MENTIONS + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM (
    SELECT w.word, sum(w.count)::BIGINT AS n
    FROM (SELECT unnest(words_count, recursive := true) FROM in_range) AS w GROUP BY w.word))
WHERE rank <= 50
"""

TOP_CONTEXTS = MENTIONS + """
SELECT row_number() OVER (ORDER BY n DESC, context)::INTEGER AS rank, context, n FROM (
  SELECT context, count(*)::BIGINT AS n FROM (SELECT unnest(contexts) AS context FROM in_range) GROUP BY context)
"""

TOP_TEAMS = MENTIONS + """, names AS (SELECT tag, arg_min(name, ord) AS name FROM teams GROUP BY tag)
SELECT row_number() OVER (ORDER BY c.n DESC, c.team)::INTEGER AS rank, c.team, names.name, c.n
FROM (SELECT team, count(*)::BIGINT AS n FROM in_range GROUP BY team) c LEFT JOIN names ON names.tag = c.team
"""

RECENT_MENTIONS = MENTIONS + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, tweet_id DESC, team)::INTEGER AS rank,
         tweet_id, created_at, team,
         'https://posts.example/status/' || CAST(tweet_id AS VARCHAR) AS url
  FROM in_range)
WHERE rank <= 5
"""

FILTER_MENTIONS = MENTIONS + "SELECT tweet_id, created_at, team FROM in_range"

DAILY_MENTIONS = MENTIONS + """
SELECT created_date, count(*)::BIGINT AS n, count(DISTINCT tweet_id)::BIGINT AS posts
FROM mentions GROUP BY created_date
"""

DAILY_TEAM_MENTIONS = MENTIONS + """
SELECT created_date, team, count(*)::BIGINT AS n FROM mentions GROUP BY created_date, team
"""

HOURLY_TEAM_MENTIONS = MENTIONS + """
SELECT team, date_trunc('hour', timezone('UTC', created_at)) AS hour, count(*)::BIGINT AS n
FROM mentions GROUP BY 1, 2
"""

CONTEXTS_PER_TEAM = MENTIONS + """
SELECT team, context, count(*)::BIGINT AS n
FROM (SELECT team, unnest(contexts) AS context FROM in_range) GROUP BY team, context
"""

CONTEXT_TREND = MENTIONS + """
SELECT created_date, context, count(*)::BIGINT AS n
FROM (SELECT created_date, unnest(contexts) AS context FROM in_range) GROUP BY created_date, context
"""

TEAM_COOCCURRENCE = MENTIONS + """
SELECT a.team AS team_a, b.team AS team_b, count(DISTINCT a.rid)::BIGINT AS posts
FROM in_range a JOIN in_range b ON a.rid = b.rid AND a.team < b.team
GROUP BY a.team, b.team
"""

TOP_WORDS_PER_TEAM = MENTIONS + """
SELECT team, rank, word, n FROM (
  SELECT team, word, n, row_number() OVER (PARTITION BY team ORDER BY n DESC, word)::INTEGER AS rank
  FROM (SELECT team, w.word AS word, sum(w.count)::BIGINT AS n
        FROM (SELECT team, unnest(words_count) AS w FROM in_range) GROUP BY team, w.word))
WHERE rank <= 50
"""

RECENT_PER_TEAM = MENTIONS + """
SELECT team, rank, tweet_id, created_at FROM (
  SELECT team, tweet_id, created_at,
         row_number() OVER (PARTITION BY team ORDER BY created_at DESC, tweet_id DESC)::INTEGER AS rank
  FROM in_range)
WHERE rank <= 5
"""

PERMALINKS = MENTIONS + """
SELECT DISTINCT tweet_id, 'https://posts.example/status/' || CAST(tweet_id AS VARCHAR) AS url FROM mentions
"""

MENTION_ROWS = MENTIONS + """
SELECT created_at, tweet_id, words_count, contexts, team, created_date FROM mentions
"""
