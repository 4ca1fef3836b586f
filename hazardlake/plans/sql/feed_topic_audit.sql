-- How often each quake and fire was landed and sent, and when first sent.
WITH polls AS (SELECT unnest(features) AS f FROM quake_snapshots),
lines AS (
  SELECT DISTINCT snapshot, line_no, coalesce(latitude, 'None') || '_' || coalesce(longitude, 'None') || '_' || acq_date || '_' || acq_time AS id
  FROM fire_rows
  WHERE length(acq_time) BETWEEN 1 AND 4 AND regexp_matches(acq_time, '^\d+$') AND regexp_matches(acq_date, '^\d{4}-\d{1,2}-\d{1,2}$')
    AND try_strptime(acq_date || ' ' || lpad(acq_time, 4, '0'), '%Y-%m-%d %H%M') IS NOT NULL
    AND regexp_matches(frp, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
), landed AS (
  SELECT 'earthquake' AS "type", f.id AS id FROM polls WHERE f.id IS NOT NULL AND f.properties.time IS NOT NULL
  UNION ALL SELECT 'fire', id FROM lines
), records AS (
  SELECT 'earthquake' AS "type", decode(value) AS j, "timestamp" AS sent_at FROM quake_messages
  UNION ALL SELECT 'fire', decode(value), "timestamp" FROM fire_messages
), sent AS (
  SELECT "type", CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END AS id, sent_at
  FROM (SELECT "type", sent_at, CASE WHEN json_valid(j) THEN CASE WHEN json_type(j) = 'OBJECT' THEN j END END AS j FROM records) WHERE j IS NOT NULL
), l AS (SELECT "type", id, count(*) AS n FROM landed GROUP BY ALL),
s AS (SELECT "type", id, count(*) AS n, min(sent_at) AS first_sent FROM sent WHERE id IS NOT NULL GROUP BY "type", id)
SELECT coalesce(l."type", s."type") AS "type", coalesce(l.id, s.id) AS id, coalesce(l.n, 0) AS landed, coalesce(s.n, 0) AS sent, s.first_sent,
  CASE WHEN s.n IS NULL THEN 'not_sent' WHEN l.n IS NULL THEN 'not_landed' ELSE 'delivered' END AS status
FROM l FULL JOIN s ON l."type" = s."type" AND l.id = s.id
