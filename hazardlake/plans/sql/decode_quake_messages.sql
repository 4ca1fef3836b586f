-- Every quake record decoded; non-objects give all nulls; text fields take
-- the JSON text of non-string values; magnitude only from JSON numbers.
WITH src AS (
  SELECT "partition", "offset", decode(value) AS j FROM quake_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM src
), dec AS (
  SELECT "partition", "offset",
    CASE WHEN ok THEN CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END END AS id,
    CASE WHEN ok THEN CASE json_type(j, '$.time') WHEN 'VARCHAR' THEN json_extract_string(j, '$.time') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.time')::VARCHAR END END AS "time",
    CASE WHEN ok AND json_type(j, '$.magnitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.magnitude')::DOUBLE END AS magnitude,
    CASE WHEN ok THEN CASE json_type(j, '$.place') WHEN 'VARCHAR' THEN json_extract_string(j, '$.place') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.place')::VARCHAR END END AS place,
    CASE WHEN ok THEN CASE json_type(j, '$.url') WHEN 'VARCHAR' THEN json_extract_string(j, '$.url') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.url')::VARCHAR END END AS url,
    CASE WHEN ok THEN CASE json_type(j, '$.type') WHEN 'VARCHAR' THEN json_extract_string(j, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.type')::VARCHAR END END AS "type",
    CASE WHEN ok THEN CASE json_type(j, '$.status') WHEN 'VARCHAR' THEN json_extract_string(j, '$.status') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.status')::VARCHAR END END AS status,
    CASE WHEN ok THEN CASE json_type(j, '$.magType') WHEN 'VARCHAR' THEN json_extract_string(j, '$.magType') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.magType')::VARCHAR END END AS "magType"
  FROM obj
)
SELECT *,
  CASE WHEN regexp_matches("time", '^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}:\d{1,2}Z?$')
       THEN try_strptime(regexp_replace(regexp_replace("time", 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS event_time
FROM dec
