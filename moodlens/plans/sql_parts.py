"""Shared pieces of the DuckDB statements that state what the batch jobs return.

The statements are tests: they restate each job's rules in plain SQL over the
raw tables so a Spark result can be compared row for row.
"""

# The canonical copy of each archived status (earliest retrieval, then created_at, text, full_text).
CANONICAL_STATUSES = """
canon AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_str ORDER BY retrieved_at NULLS FIRST,
      created_at NULLS FIRST, text NULLS FIRST, full_text NULLS FIRST, user_id NULLS FIRST,
      screen_name NULLS FIRST, user_location NULLS FIRST, lang NULLS FIRST,
      extended_tweet NULLS FIRST, retweeted_status NULLS FIRST) AS rn
    FROM statuses WHERE id_str IS NOT NULL) WHERE rn = 1
)"""

# The archive's complete post text.
HISTORY_TEXT = "CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.full_text ELSE full_text END"

# Whole-word match of the default topic term, ignoring case.
TOPIC_KOVRA = r"regexp_matches({text}, '(?i)(^|[^\p{{L}}\p{{N}}_])(kovra)([^\p{{L}}\p{{N}}_]|$)')"

# The collector's cleansing, in order: line feeds, emoji, links, mentions, hashtags, '&amp;', trim.
CLEANSE = (r"regexp_replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
           r"replace({text}, chr(10), ''),"
           r" '[\x{{24C2}}-\x{{1F251}}\x{{1F300}}-\x{{1F64F}}\x{{1F680}}-\x{{1F6FF}}\x{{1F910}}-\x{{1F9FF}}]+', '', 'g'),"
           r" '[A-z]+://[^\t\n\x0B\f\r\x1C-\x1F\x{{85}}\p{{Z}}]*', '', 'g'),"
           r" '@[\p{{L}}\p{{N}}_]+', '', 'g'),"
           r" '#[\p{{L}}\p{{N}}_]+', '', 'g'),"
           r" '&amp;', ''),"
           r" '^[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\p{{Z}}]+$', '', 'g')")


def lexicon_scores(source: str, keys: str, text: str) -> str:
    """CTEs `words`, `hits`, `scores` scoring `text` of `source` per `keys` (comma list)."""
    return f"""
words AS (
  SELECT {keys}, ws, unnest(generate_series(1, len(ws))) AS i
  FROM (SELECT {keys}, list_transform(regexp_extract_all({text}, '[A-Za-z]+'), lambda x: lower(x)) AS ws
        FROM {source} WHERE {text} IS NOT NULL)
), hits AS (
  SELECT {', '.join('w.' + k.strip() for k in keys.split(','))},
         greatest(-1000000, least(1000000, l.polarity_milli::BIGINT * coalesce(m.factor_milli, 1000))) AS c
  FROM words w JOIN polarity_lexicon l ON l.word = w.ws[w.i]
  LEFT JOIN modifier_words m ON w.i > 1 AND m.word = w.ws[w.i - 1]
), sums AS (
  SELECT {keys}, count(*)::INT AS h, sum(c)::BIGINT AS s FROM hits GROUP BY ALL
), scores AS (
  SELECT src.*, coalesce(sums.h, 0) AS hits, coalesce(sums.s, 0)::BIGINT AS sum_milli,
         CASE WHEN coalesce(sums.h, 0) > 0 THEN sums.s / sums.h / 1e6 ELSE 0.0 END AS score,
         CASE WHEN coalesce(sums.s, 0) > 0 THEN 1 WHEN coalesce(sums.s, 0) < 0 THEN 2 ELSE 0 END AS label
  FROM {source} src LEFT JOIN sums USING ({keys})
  WHERE src.{text} IS NOT NULL
)"""


# Topic lines of the feed: statuses parsed strictly, post text, whole-word topic match, line-feed split.
FEED_TOPIC_LINES = r"""
WITH parsed AS (SELECT line_id, arrived_at, try(value::JSON) AS j FROM feed_lines),
st AS (SELECT line_id, arrived_at, CASE WHEN json_type(j, '$.extended_tweet.full_text') = 'VARCHAR'
              THEN j ->> '$.extended_tweet.full_text' ELSE j ->> '$.text' END AS post_text FROM parsed
       WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id_str') = 'VARCHAR'
         AND (json_type(j, '$.text') = 'VARCHAR' OR json_type(j, '$.extended_tweet.full_text') = 'VARCHAR')),
topic AS (SELECT * FROM st WHERE regexp_matches(post_text, '(?i)(^|[^\p{L}\p{N}_])(kovra)([^\p{L}\p{N}_]|$)')),
lines AS (SELECT line_id, arrived_at, unnest(generate_series(0, len(ps) - 1))::INT AS pos, ps
          FROM (SELECT line_id, arrived_at, string_split(post_text, chr(10)) AS ps FROM topic)),
tl AS (SELECT line_id, arrived_at, pos, ps[pos + 1] AS text,
             make_timestamp((epoch_us(arrived_at) // 10000000) * 10000000) AS window_start FROM lines)
"""

# Statuses of the feed with every declared field and the post text.
FEED_STATUSES = r"""
parsed AS (SELECT line_id, arrived_at, try(value::JSON) AS j FROM feed_lines),
fs AS (
  SELECT line_id, arrived_at, j ->> '$.id_str' AS id_str,
    CASE WHEN regexp_matches(j ->> '$.created_at', '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$')
         THEN try_strptime(substr(j ->> '$.created_at', 5), '%b %d %H:%M:%S +0000 %Y') END AS created_at,
    CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN j ->> '$.lang' END AS lang,
    TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) AS user_id,
    CASE WHEN json_type(j, '$.user.screen_name') = 'VARCHAR' THEN j ->> '$.user.screen_name' END AS screen_name,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j ->> '$.text' END AS text,
    CASE WHEN json_type(j, '$.extended_tweet.full_text') = 'VARCHAR' THEN j ->> '$.extended_tweet.full_text' END AS full_text,
    CASE WHEN json_type(j, '$.retweeted_status.full_text') = 'VARCHAR' THEN j ->> '$.retweeted_status.full_text' END AS retweeted_text,
    CASE WHEN json_type(j, '$.extended_tweet.full_text') = 'VARCHAR' THEN j ->> '$.extended_tweet.full_text' ELSE j ->> '$.text' END AS post_text
  FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.id_str') = 'VARCHAR'
    AND (json_type(j, '$.text') = 'VARCHAR' OR json_type(j, '$.extended_tweet.full_text') = 'VARCHAR')
)"""

TOPIC_KOVRA_POST = r"regexp_matches(post_text, '(?i)(^|[^\p{L}\p{N}_])(kovra)([^\p{L}\p{N}_]|$)')"
