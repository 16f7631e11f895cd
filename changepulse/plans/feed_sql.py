"""The feed queries stated in DuckDB SQL, over views named after the raw tables.

Each constant computes the same result as the query of the same name in
:mod:`changepulse.plans.feed`; the tests run both and compare. JSON fields
count only when they hold the declared JSON type, as in the Spark code.
"""

# Valid messages and the typed change table built from them.
FEED_CHANGES_CTE = """
WITH valid AS (
  SELECT seq, received_at, data FROM feed_frames
  WHERE event = 'message' AND coalesce(json_valid(data), false)
), changes AS (
  SELECT seq, received_at AS ts,
    CASE WHEN json_type(data, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(data, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(data, '$.type') = 'VARCHAR' THEN json_extract_string(data, '$.type') END AS type,
    CASE WHEN json_type(data, '$.bot') = 'BOOLEAN' THEN CAST(json_extract(data, '$.bot') AS BOOLEAN) END AS bot,
    CASE WHEN json_type(data, '$.user') = 'VARCHAR' THEN json_extract_string(data, '$.user') END AS user_name,
    CASE WHEN json_type(data, '$.server_name') = 'VARCHAR' THEN json_extract_string(data, '$.server_name') END AS server_name,
    CASE WHEN json_type(data, '$.meta.domain') = 'VARCHAR' THEN json_extract_string(data, '$.meta.domain') END AS domain,
    CASE WHEN json_type(data, '$.meta.dt') = 'VARCHAR' THEN json_extract_string(data, '$.meta.dt') END AS event_dt,
    CASE WHEN json_type(data, '$.namespace') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(data, '$.namespace') AS INTEGER) END AS namespace,
    CASE WHEN json_type(data, '$.title') = 'VARCHAR' THEN json_extract_string(data, '$.title') END AS title,
    CASE WHEN json_type(data, '$.length.old') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(data, '$.length.old') AS BIGINT) END AS old_length,
    CASE WHEN json_type(data, '$.length.new') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(data, '$.length.new') AS BIGINT) END AS new_length
  FROM valid
), edits AS (
  SELECT * FROM changes WHERE type = 'edit'
)
"""

VALID_MESSAGES_SQL = FEED_CHANGES_CTE + "SELECT seq, received_at, data FROM valid"

REJECTED_FRAMES_SQL = """
SELECT seq, event, data,
  CASE WHEN event IS DISTINCT FROM 'message' THEN 'not_message' ELSE 'bad_json' END AS reason
FROM feed_frames
WHERE NOT (event = 'message' AND coalesce(json_valid(data), false)) OR event IS NULL
"""

PUBLISHED_COUNT_SQL = FEED_CHANGES_CTE + "SELECT count(*) AS n FROM valid"

FIRST_N_EVENTS_SQL = FEED_CHANGES_CTE + "SELECT seq, received_at, data FROM valid ORDER BY seq LIMIT 2000"

PUBLISH_KEYED_SQL = FEED_CHANGES_CTE + """
SELECT v.seq, 'recent-changes' AS topic, c.server_name AS key, v.data AS value
FROM valid v JOIN changes c USING (seq)
"""

FLAT_EDITS_SQL = FEED_CHANGES_CTE + """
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
SELECT e.seq, e.id, e.domain, coalesce(l.label, 'unknown') AS namespace, e.title,
  e.event_dt AS timestamp, e.user_name,
  CASE WHEN e.bot THEN 'bot' WHEN NOT e.bot THEN 'human' END AS user_type,
  e.old_length, e.new_length
FROM edits e LEFT JOIN all_labels l ON l.code = e.namespace
"""

ACTION_TOTALS_SQL = FEED_CHANGES_CTE + """
SELECT count(*) FILTER (WHERE type = 'new' AND bot) AS new_bot,
       count(*) FILTER (WHERE type = 'new' AND NOT bot) AS new_human,
       count(*) FILTER (WHERE type = 'edit' AND bot) AS edit_bot,
       count(*) FILTER (WHERE type = 'edit' AND NOT bot) AS edit_human
FROM changes
"""

EDITS_PER_USER_SQL = FEED_CHANGES_CTE + """
SELECT user_name, count(*) AS n_edits, min(seq) AS first_seq
FROM edits WHERE user_name IS NOT NULL GROUP BY user_name
"""

EDITS_PER_WIKI_SQL = FEED_CHANGES_CTE + """
SELECT server_name, count(*) AS n_edits, min(seq) AS first_seq
FROM edits WHERE server_name IS NOT NULL GROUP BY server_name
"""

EDITS_PER_NAMESPACE_SQL = FEED_CHANGES_CTE + """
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
SELECT e.server_name, coalesce(l.label, 'unknown') AS namespace, count(*) AS n_edits
FROM edits e LEFT JOIN all_labels l ON l.code = e.namespace
WHERE e.server_name IS NOT NULL
GROUP BY ALL
"""

TOP_USERS_SQL = FEED_CHANGES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_edits DESC, first_seq) AS INTEGER) AS rank, user_name, n_edits
FROM (SELECT user_name, count(*) AS n_edits, min(seq) AS first_seq
      FROM edits WHERE user_name IS NOT NULL GROUP BY user_name)
ORDER BY n_edits DESC, first_seq LIMIT 5
"""

TOP_WIKIS_SQL = FEED_CHANGES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_edits DESC, first_seq) AS INTEGER) AS rank, server_name, n_edits
FROM (SELECT server_name, count(*) AS n_edits, min(seq) AS first_seq
      FROM edits WHERE server_name IS NOT NULL GROUP BY server_name)
ORDER BY n_edits DESC, first_seq LIMIT 5
"""

TOP_TITLES_SQL = FEED_CHANGES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_edits DESC, first_seq) AS INTEGER) AS rank, server_name, title, n_edits
FROM (SELECT server_name, title, count(*) AS n_edits, min(seq) AS first_seq
      FROM edits WHERE server_name IS NOT NULL AND title IS NOT NULL GROUP BY server_name, title)
ORDER BY n_edits DESC, first_seq LIMIT 5
"""

TOP_USERS_PER_WIKI_SQL = FEED_CHANGES_CTE + """
SELECT server_name, rank, user_name, n_edits FROM (
  SELECT server_name, user_name, n_edits,
    CAST(row_number() OVER (PARTITION BY server_name ORDER BY n_edits DESC, first_seq) AS INTEGER) AS rank
  FROM (SELECT server_name, user_name, count(*) AS n_edits, min(seq) AS first_seq
        FROM edits WHERE server_name IS NOT NULL AND user_name IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

STATISTICS_REPORT_SQL = FEED_CHANGES_CTE + """
, totals AS (
  SELECT count(*) FILTER (WHERE type = 'new' AND bot) AS new_bot,
         count(*) FILTER (WHERE type = 'new' AND NOT bot) AS new_human,
         count(*) FILTER (WHERE type = 'edit' AND bot) AS edit_bot,
         count(*) FILTER (WHERE type = 'edit' AND NOT bot) AS edit_human
  FROM changes
), users AS (
  SELECT user_name, count(*) AS n_edits, min(seq) AS first_seq
  FROM edits WHERE user_name IS NOT NULL GROUP BY user_name
), hosts AS (
  SELECT server_name, count(*) AS n_edits, min(seq) AS first_seq
  FROM edits WHERE server_name IS NOT NULL GROUP BY server_name
)
SELECT 'actions' AS section, 1 AS position, 'new pages by bots' AS label, new_bot AS n FROM totals
UNION ALL SELECT 'actions', 2, 'new pages by human', new_human FROM totals
UNION ALL SELECT 'actions', 3, 'pages edited by bot', edit_bot FROM totals
UNION ALL SELECT 'actions', 4, 'pages edited by human', edit_human FROM totals
UNION ALL SELECT * FROM (
  SELECT 'users', CAST(row_number() OVER (ORDER BY n_edits DESC, first_seq) AS INTEGER), user_name, n_edits
  FROM users ORDER BY n_edits DESC, first_seq LIMIT 5)
UNION ALL SELECT * FROM (
  SELECT 'wikis', CAST(row_number() OVER (ORDER BY n_edits DESC, first_seq) AS INTEGER), server_name, n_edits
  FROM hosts ORDER BY n_edits DESC, first_seq LIMIT 5)
"""

LENGTH_CHANGE_PER_WIKI_SQL = FEED_CHANGES_CTE + """
SELECT to_timestamp((epoch_us(ts) // 86400000000) * 86400) AS window_start, server_name,
  CASE WHEN bot THEN 'bot' ELSE 'human' END AS user_type,
  count(*) AS n_changes,
  sum(greatest(new_length - coalesce(old_length, 0), 0)) AS bytes_added,
  sum(greatest(coalesce(old_length, 0) - new_length, 0)) AS bytes_removed,
  sum(new_length - coalesce(old_length, 0)) AS net_bytes
FROM changes
WHERE type IN ('edit', 'new') AND bot IS NOT NULL AND server_name IS NOT NULL AND new_length IS NOT NULL
GROUP BY ALL
"""

MISSING_FRAMES_SQL = """
WITH entries AS (
  SELECT unnest(json_extract(frame_id, '$[*]')) AS entry FROM feed_frames
  WHERE coalesce(json_valid(frame_id), false)
), delivered AS (
  SELECT DISTINCT json_extract_string(entry, '$.topic') AS topic,
    TRY_CAST(json_extract(entry, '$.partition') AS INTEGER) AS partition,
    TRY_CAST(json_extract(entry, '$.offset') AS BIGINT) AS "offset"
  FROM entries
  WHERE json_type(entry, '$.topic') = 'VARCHAR' AND json_type(entry, '$.partition') IN ('BIGINT', 'UBIGINT')
    AND json_type(entry, '$.offset') IN ('BIGINT', 'UBIGINT')
), steps AS (
  SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS before FROM delivered
)
SELECT topic, partition, before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS n_missing
FROM steps WHERE "offset" > before + 1
"""

COMMENT_WORDS_PER_WIKI_SQL = FEED_CHANGES_CTE + r"""
, comments AS (
  SELECT server_name, json_extract_string(data, '$.comment') AS comment
  FROM edits JOIN valid USING (seq)
  WHERE server_name IS NOT NULL AND json_type(data, '$.comment') = 'VARCHAR'
), words AS (
  SELECT server_name, unnest(regexp_extract_all(lower(comment), '[\p{L}\p{M}\p{Nd}_]+')) AS word FROM comments
)
SELECT server_name, word, count(*) AS n FROM words GROUP BY ALL
"""

INGEST_ONCE_SQL = FEED_CHANGES_CTE + """
SELECT changes.* FROM changes JOIN feed_frames USING (seq)
QUALIFY frame_id IS NULL OR row_number() OVER (PARTITION BY frame_id ORDER BY seq) = 1
"""

FEED_TO_WINDOWS_SQL = FEED_CHANGES_CTE + """
, sizes(window_size, secs) AS (VALUES
  ('1 hour', 3600::BIGINT), ('24 hours', 86400::BIGINT), ('7 days', 604800::BIGINT), ('30 days', 2592000::BIGINT)
)
SELECT window_size, to_timestamp((epoch_us(ts) // (secs * 1000000)) * secs) AS window_start,
  to_timestamp((epoch_us(ts) // (secs * 1000000)) * secs + secs) AS window_end, server_name,
  CASE WHEN strpos(server_name, '.') = 3 THEN substr(server_name, 1, 2) END AS language, type,
  CASE WHEN bot THEN 'bot' ELSE 'human' END AS user_type, count(*) AS n
FROM changes, sizes
WHERE server_name IS NOT NULL AND type IN ('new', 'edit') AND bot IS NOT NULL
GROUP BY ALL
"""

SHARED_EDITORS_SQL = FEED_CHANGES_CTE + """
, known AS (
  SELECT DISTINCT server_name, user_name FROM edits WHERE server_name IS NOT NULL AND user_name IS NOT NULL
), users AS (
  SELECT server_name, count(*) AS n FROM known GROUP BY ALL
)
SELECT a.server_name AS host_a, b.server_name AS host_b, count(*) AS n_shared,
  any_value(x.n) + any_value(y.n) - count(*) AS n_either
FROM known a JOIN known b ON a.user_name = b.user_name AND a.server_name < b.server_name
JOIN users x ON x.server_name = a.server_name JOIN users y ON y.server_name = b.server_name
GROUP BY a.server_name, b.server_name
"""
