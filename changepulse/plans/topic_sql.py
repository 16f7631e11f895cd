"""The topic queries stated in DuckDB SQL, over views named after the raw tables.

Each constant computes the same result as the query of the same name in
:mod:`changepulse.plans.topic`; the tests run both and compare. Windows are
computed from epoch microseconds, so they are aligned to 1970-01-01 UTC.
"""

# Window sizes in seconds, by name.
SIZES = {"1 hour": 3600, "24 hours": 86400, "7 days": 604800, "30 days": 2592000}

# Decoded records: the value as UTF-8 JSON, fields only of their declared JSON type.
TOPIC_DECODED_CTE = """
WITH raw AS (
  SELECT partition, "offset", timestamp AS ts, TRY(decode(key)) AS host,
    CASE WHEN coalesce(json_valid(TRY(decode(value))), false) THEN TRY(decode(value)) END AS body
  FROM topic_records
), decoded AS (
  SELECT partition, "offset", ts, host,
    CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN json_extract_string(body, '$.type') END AS type,
    CASE WHEN json_type(body, '$.bot') = 'BOOLEAN' THEN CAST(json_extract(body, '$.bot') AS BOOLEAN) END AS bot,
    CASE WHEN json_type(body, '$.user') = 'VARCHAR' THEN json_extract_string(body, '$.user') END AS user_name,
    CASE WHEN json_type(body, '$.server_name') = 'VARCHAR' THEN json_extract_string(body, '$.server_name') END AS server_name,
    CASE WHEN json_type(body, '$.meta.domain') = 'VARCHAR' THEN json_extract_string(body, '$.meta.domain') END AS domain,
    CASE WHEN json_type(body, '$.meta.dt') = 'VARCHAR' THEN json_extract_string(body, '$.meta.dt') END AS event_dt,
    CASE WHEN json_type(body, '$.namespace') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.namespace') AS INTEGER) END AS namespace,
    CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title') END AS title,
    CASE WHEN json_type(body, '$.length.old') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.length.old') AS BIGINT) END AS old_length,
    CASE WHEN json_type(body, '$.length.new') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.length.new') AS BIGINT) END AS new_length
  FROM raw
), classed AS (
  SELECT partition, "offset", ts, host AS server_name, type, bot,
    CASE WHEN bot THEN 'bot' ELSE 'human' END AS user_type,
    CASE WHEN strpos(host, '.') = 3 THEN substr(host, 1, 2) END AS language
  FROM decoded
  WHERE host IS NOT NULL AND type IN ('new', 'edit') AND bot IS NOT NULL
), sizes(window_size, secs, grace) AS (VALUES
  ('1 hour', 3600::BIGINT, 82800), ('24 hours', 86400::BIGINT, 0), ('7 days', 604800::BIGINT, 0), ('30 days', 2592000::BIGINT, 0)
), windowed AS (
  SELECT c.*, s.window_size, s.secs, s.grace,
    to_timestamp((epoch_us(c.ts) // (s.secs * 1000000)) * s.secs) AS window_start,
    to_timestamp((epoch_us(c.ts) // (s.secs * 1000000)) * s.secs + s.secs) AS window_end
  FROM classed c, sizes s
)
"""

DECODE_CHANGES_SQL = TOPIC_DECODED_CTE + """
SELECT partition, "offset", ts, id, type, bot, user_name, server_name, domain, event_dt,
  namespace, title, old_length, new_length FROM decoded
"""

SCAN_TOPIC_SQL = """
SELECT topic, partition, "offset", timestamp, TRY(decode(key)) AS key_text, TRY(decode(value)) AS value_text
FROM topic_records
"""

ACTION_ACTOR_CLASSES_SQL = TOPIC_DECODED_CTE + """
SELECT partition, "offset", type, CASE WHEN bot THEN 'bot' ELSE 'human' END AS user_type
FROM decoded WHERE type IN ('new', 'edit') AND bot IS NOT NULL
"""

ACTIVITY_ALL_WINDOWS_SQL = TOPIC_DECODED_CTE + """
SELECT window_size, window_start, window_end, server_name, language, type, user_type, count(*) AS n
FROM windowed GROUP BY ALL
"""

HOURLY_ACTIVITY_BY_WIKI_SQL = TOPIC_DECODED_CTE + """
SELECT window_start, window_end, server_name, language, type, user_type, count(*) AS n
FROM windowed WHERE window_size = '1 hour' GROUP BY ALL
"""


def class_window_sql(size: str, change_type: str, actor: str) -> str:
    """One of the sixteen fixed counts: one class at one window size."""
    return TOPIC_DECODED_CTE + f"""
SELECT window_start, window_end, server_name, count(*) AS n
FROM windowed WHERE window_size = '{size}' AND type = '{change_type}' AND user_type = '{actor}'
GROUP BY ALL
"""


ACTIVITY_MESSAGES_SQL = TOPIC_DECODED_CTE + """
SELECT window_size, window_start, server_name, type, user_type, count(*) AS n,
  CASE WHEN language IS NULL THEN 'no language found'
       ELSE 'number of ' || CASE type WHEN 'new' THEN 'NEW' ELSE 'EDITED' END || ' pages of '
            || upper(user_type) || ' user-type with url of LANGUAGE ' || language || ': ' || CAST(count(*) AS VARCHAR)
  END AS message
FROM windowed GROUP BY window_size, window_start, server_name, type, user_type, language
"""

ROUTED_UPDATES_SQL = TOPIC_DECODED_CTE + """
SELECT DISTINCT 'pipe-' || CAST(
    4 * CASE window_size WHEN '1 hour' THEN 0 WHEN '24 hours' THEN 1 WHEN '7 days' THEN 2 ELSE 3 END
    + CASE WHEN type = 'new' AND bot THEN 1 WHEN type = 'new' THEN 2 WHEN bot THEN 3 ELSE 4 END AS VARCHAR) AS topic,
  window_start, server_name AS key, server_name AS value
FROM windowed
"""

ACTIVITY_BY_LANGUAGE_SQL = TOPIC_DECODED_CTE + """
SELECT window_start, language, type, user_type, count(*) AS n
FROM windowed WHERE window_size = '24 hours' AND language IS NOT NULL GROUP BY ALL
"""

BOT_SHARE_PER_WIKI_SQL = TOPIC_DECODED_CTE + """
SELECT server_name,
  count(*) FILTER (WHERE type = 'new' AND bot) AS new_bot,
  count(*) FILTER (WHERE type = 'new' AND NOT bot) AS new_human,
  count(*) FILTER (WHERE type = 'edit' AND bot) AS edit_bot,
  count(*) FILTER (WHERE type = 'edit' AND NOT bot) AS edit_human,
  CASE WHEN count(*) FILTER (WHERE type = 'edit') > 0
       THEN CAST(count(*) FILTER (WHERE type = 'edit' AND bot) AS DOUBLE) / count(*) FILTER (WHERE type = 'edit')
  END AS bot_edit_share
FROM classed GROUP BY server_name
"""

BUSIEST_HOUR_PER_WIKI_SQL = TOPIC_DECODED_CTE + """
SELECT server_name, window_start, n FROM (
  SELECT server_name, window_start, count(*) AS n,
    row_number() OVER (PARTITION BY server_name ORDER BY count(*) DESC, window_start) AS r
  FROM windowed WHERE window_size = '1 hour' GROUP BY server_name, window_start)
WHERE r = 1
"""

TOP_WIKIS_PER_DAY_SQL = TOPIC_DECODED_CTE + """
SELECT window_start, rank, server_name, n_edits FROM (
  SELECT window_start, server_name, n_edits,
    CAST(row_number() OVER (PARTITION BY window_start ORDER BY n_edits DESC, f_ts, f_p, f_o) AS INTEGER) AS rank
  FROM (
    SELECT to_timestamp((epoch_us(ts) // 86400000000) * 86400) AS window_start, host AS server_name,
      count(*) AS n_edits, arg_min(ts, (ts, partition, "offset")) AS f_ts,
      arg_min(partition, (ts, partition, "offset")) AS f_p, arg_min("offset", (ts, partition, "offset")) AS f_o
    FROM decoded WHERE type = 'edit' AND host IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

# Stream time of a record: the largest timestamp of earlier class records of its
# partition and class. Dropped records never raise it (they are older than their
# window end, hence than the stream time that dropped them).
LATE_MARKED_CTE = TOPIC_DECODED_CTE + """
, seen AS (
  SELECT *, max(ts) OVER (PARTITION BY partition, type, bot ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM classed
), marked AS (
  SELECT s.*, w.window_size, w.window_start, w.window_end,
    coalesce(w.window_end + to_seconds(w.grace) <= s.seen, false) AS late
  FROM seen s JOIN windowed w USING (partition, "offset")
)
"""

LATE_CUTOFF_COUNTS_SQL = LATE_MARKED_CTE + """
SELECT window_size, window_start, window_end, server_name, type, user_type, count(*) AS n
FROM marked WHERE NOT late GROUP BY ALL
"""

LATE_RECORDS_SQL = LATE_MARKED_CTE + """
SELECT window_size, partition, "offset", server_name, type, user_type, ts AS timestamp, window_end, seen
FROM marked WHERE late
"""

COUNT_CHANGELOG_SQL = TOPIC_DECODED_CTE + """
SELECT window_size, partition, "offset", server_name, type, user_type, window_start,
  count(*) OVER (PARTITION BY window_size, type, bot, server_name, window_start
                 ORDER BY partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM windowed
"""

# Tokens: lower case, runs of ASCII letters, digits and '_', plus one leading
# empty token for empty text or text that starts with a separator before a word.
WORD_TOKENS_CTE = """
WITH texts AS (
  SELECT partition, "offset", timestamp, lower(TRY(decode(value))) AS t
  FROM topic_records WHERE value IS NOT NULL
), toks AS (
  SELECT partition, "offset", timestamp,
    CASE WHEN t = '' OR regexp_matches(t, '^[^A-Za-z0-9_]+[A-Za-z0-9_]') THEN [''] ELSE [] END
      || regexp_extract_all(t, '[A-Za-z0-9_]+') AS words
  FROM texts
), occ AS (
  SELECT partition, "offset", timestamp, CAST(generate_subscripts(words, 1) AS INTEGER) AS position,
    unnest(words) AS word
  FROM toks
)
"""

WORD_COUNT_SQL = WORD_TOKENS_CTE + "SELECT word, count(*) AS n FROM occ GROUP BY word"

WORD_CHANGELOG_SQL = WORD_TOKENS_CTE + """
SELECT partition, "offset", position, word,
  count(*) OVER (PARTITION BY word ORDER BY timestamp, partition, "offset", position
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM occ
"""

PENDING_AFTER_STOP_SQL = """
WITH latest AS (
  SELECT group_id, partition, arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM consumer_commits GROUP BY ALL
), logs AS (
  SELECT partition, max("offset") + 1 AS log_end FROM topic_records GROUP BY partition
), pairs AS (
  SELECT g.group_id, l.partition, l.log_end, coalesce(x.resume_offset, 0) AS resume_offset
  FROM (SELECT DISTINCT group_id FROM consumer_commits) g CROSS JOIN logs l
  LEFT JOIN latest x ON x.group_id = g.group_id AND x.partition = l.partition
)
SELECT p.group_id, p.partition, p.resume_offset, p.log_end,
  (SELECT count(*) FROM topic_records r WHERE r.partition = p.partition AND r."offset" >= p.resume_offset) AS pending
FROM pairs p
"""

LATE_SHARE_PER_PARTITION_SQL = LATE_MARKED_CTE + """
SELECT window_size, partition, count(*) AS n_records, count(*) FILTER (WHERE late) AS n_late,
  CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM marked GROUP BY ALL
"""

ACTIVITY_BY_NAMESPACE_SQL = TOPIC_DECODED_CTE + """
, labels(code, label) AS (VALUES
  (-2, 'Media'), (-1, 'Special'), (0, 'main namespace'), (1, 'Talk'),
  (2, 'User'), (4, 'Wikipedia'), (6, 'File'), (8, 'MediaWiki'), (10, 'Template'),
  (12, 'Help'), (14, 'Category'), (100, 'Portal'), (108, 'Book'), (118, 'Draft'),
  (446, 'Education Program'), (710, 'TimedText'), (828, 'Module'), (2300, 'Gadget'),
  (2302, 'Gadget definition')
), all_labels AS (
  SELECT code, label FROM labels
  UNION ALL SELECT code + 1, label || ' Talk' FROM labels WHERE code >= 2
)
SELECT to_timestamp((epoch_us(d.ts) // 86400000000) * 86400) AS window_start, d.host AS server_name,
  coalesce(l.label, 'unknown') AS namespace, d.type, CASE WHEN d.bot THEN 'bot' ELSE 'human' END AS user_type,
  count(*) AS n
FROM decoded d LEFT JOIN all_labels l ON l.code = d.namespace
WHERE d.host IS NOT NULL AND d.type IN ('new', 'edit') AND d.bot IS NOT NULL
GROUP BY ALL
"""

EVENT_TIME_COUNTS_SQL = TOPIC_DECODED_CTE + r"""
, times AS (
  SELECT d.ts, d.host AS server_name, d.type, CASE WHEN d.bot THEN 'bot' ELSE 'human' END AS user_type,
    CASE WHEN regexp_matches(event_dt, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}([.]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
      THEN TRY_CAST(event_dt AS TIMESTAMPTZ) END AS happened
  FROM decoded d WHERE host IS NOT NULL AND type IN ('new', 'edit') AND bot IS NOT NULL
), both_times AS (
  SELECT epoch_us(ts) AS us, server_name, type, user_type, 0 AS happened, 1 AS sent FROM times
  UNION ALL
  SELECT epoch_us(happened), server_name, type, user_type, 1, 0 FROM times WHERE happened IS NOT NULL
)
SELECT window_size, to_timestamp((us // (secs * 1000000)) * secs) AS window_start,
  to_timestamp((us // (secs * 1000000)) * secs + secs) AS window_end, server_name, type, user_type,
  sum(happened)::BIGINT AS n_happened, sum(sent)::BIGINT AS n_sent
FROM both_times, sizes GROUP BY ALL
"""

ACTIVE_EDITORS_SQL = TOPIC_DECODED_CTE + """
SELECT s.window_size, to_timestamp((epoch_us(ts) // (secs * 1000000)) * secs) AS window_start,
  to_timestamp((epoch_us(ts) // (secs * 1000000)) * secs + secs) AS window_end, host AS server_name,
  CASE WHEN bot THEN 'bot' ELSE 'human' END AS user_type, count(DISTINCT user_name) AS n_users
FROM decoded, sizes s
WHERE host IS NOT NULL AND type = 'edit' AND bot IS NOT NULL AND user_name IS NOT NULL
GROUP BY ALL
"""

PAGE_TABLE_SQL = TOPIC_DECODED_CTE + """
, revised AS (
  SELECT d.*, CASE WHEN json_type(body, '$.revision.new') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(body, '$.revision.new') AS BIGINT) END AS revision
  FROM decoded d JOIN raw USING (partition, "offset")
)
SELECT DISTINCT server_name, title, revision, new_length AS length, user_name, ts AS changed_at
FROM revised WHERE type IN ('edit', 'new') AND server_name IS NOT NULL AND title IS NOT NULL AND revision IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY server_name, title ORDER BY revision DESC, partition DESC, "offset" DESC) = 1
"""

ACTIVITY_AGAINST_USUAL_SQL = TOPIC_DECODED_CTE + """
, hourly AS (
  SELECT server_name, epoch_us(ts) // 3600000000 AS hour, count(*) AS n FROM classed GROUP BY ALL
), firsts AS (
  SELECT server_name, min(epoch_us(ts)) AS first_us FROM classed GROUP BY ALL
), compared AS (
  SELECT h.server_name, h.hour, h.n, CASE WHEN h.hour * 3600000000 - f.first_us >= 168 * 3600000000
      THEN coalesce((SELECT sum(b.n) FROM hourly b WHERE b.server_name = h.server_name
                     AND b.hour BETWEEN h.hour - 168 AND h.hour - 1), 0) / 168.0::DOUBLE END AS usual
  FROM hourly h JOIN firsts f USING (server_name)
)
SELECT server_name, to_timestamp(hour * 3600) AS hour_start, n, usual, n / nullif(usual, 0) AS times_usual FROM compared
"""

EDITING_SESSIONS_SQL = TOPIC_DECODED_CTE + """
, edits AS (
  SELECT d.user_name, d.ts, r.key FROM decoded d JOIN topic_records r USING (partition, "offset")
  WHERE d.type = 'edit' AND d.user_name IS NOT NULL
), opened AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts) <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS opens FROM edits
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM opened
)
SELECT user_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_edits, count(DISTINCT key) AS n_hosts
FROM numbered GROUP BY user_name, session
"""

EDITOR_RETENTION_SQL = TOPIC_DECODED_CTE + """
, weeks AS (
  SELECT DISTINCT user_name, epoch_us(ts) // 604800000000 AS week FROM decoded
  WHERE type = 'edit' AND NOT bot AND user_name IS NOT NULL
), cohorts AS (
  SELECT *, min(week) OVER (PARTITION BY user_name) AS cohort FROM weeks
)
SELECT to_timestamp(cohort * 604800) AS cohort_start, to_timestamp(week * 604800) AS week_start, count(*) AS n_users
FROM cohorts GROUP BY ALL
"""
