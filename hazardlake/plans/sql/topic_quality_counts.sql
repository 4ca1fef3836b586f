-- Records, undecodable payloads, missing ids, distinct ids and repeated sends per topic.
WITH src AS (
  SELECT topic, decode(value) AS j FROM quake_messages
  UNION ALL SELECT topic, decode(value) FROM fire_messages
), flagged AS (
  SELECT topic, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok,
    CASE WHEN CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END THEN
      CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END END AS id
  FROM src
)
SELECT topic, count(*) AS records,
  count(*) FILTER (WHERE NOT ok) AS undecodable,
  count(*) FILTER (WHERE ok AND id IS NULL) AS missing_id,
  count(DISTINCT id) FILTER (WHERE ok) AS distinct_ids,
  count(*) FILTER (WHERE ok AND id IS NOT NULL) - count(DISTINCT id) FILTER (WHERE ok) AS repeated
FROM flagged GROUP BY topic
