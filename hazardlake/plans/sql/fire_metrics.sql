-- Per-minute count, mean and max frp of processed fires by severity.
WITH q_src AS (
  SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, decode(value) AS j FROM quake_messages
), q_obj AS (
  SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM q_src
), q_dec AS (
  SELECT topic, "partition", "offset", kafka_timestamp, ok,
    CASE WHEN ok THEN CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END END AS "id",
    CASE WHEN ok THEN CASE json_type(j, '$.time') WHEN 'VARCHAR' THEN json_extract_string(j, '$.time') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.time')::VARCHAR END END AS "time",
    CASE WHEN ok THEN CASE json_type(j, '$.place') WHEN 'VARCHAR' THEN json_extract_string(j, '$.place') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.place')::VARCHAR END END AS "place",
    CASE WHEN ok THEN CASE json_type(j, '$.url') WHEN 'VARCHAR' THEN json_extract_string(j, '$.url') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.url')::VARCHAR END END AS "url",
    CASE WHEN ok THEN CASE json_type(j, '$.status') WHEN 'VARCHAR' THEN json_extract_string(j, '$.status') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.status')::VARCHAR END END AS "status",
    CASE WHEN ok THEN CASE json_type(j, '$.magType') WHEN 'VARCHAR' THEN json_extract_string(j, '$.magType') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.magType')::VARCHAR END END AS "magType",
    CASE WHEN ok AND json_type(j, '$.magnitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.magnitude')::DOUBLE END AS "magnitude",
    CASE WHEN ok AND json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.latitude')::DOUBLE END AS "latitude",
    CASE WHEN ok AND json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.longitude')::DOUBLE END AS "longitude"
  FROM q_obj
), q_pos AS (
  SELECT * EXCLUDE (latitude, longitude),
    CASE WHEN (CASE WHEN regexp_matches(split_part(id, '_', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_matches(split_part(id, '_', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 2)) AS DOUBLE) END) IS NOT NULL THEN CASE WHEN regexp_matches(split_part(id, '_', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 1)) AS DOUBLE) END ELSE latitude END AS latitude,
    CASE WHEN (CASE WHEN regexp_matches(split_part(id, '_', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_matches(split_part(id, '_', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 2)) AS DOUBLE) END) IS NOT NULL THEN CASE WHEN regexp_matches(split_part(id, '_', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 2)) AS DOUBLE) END ELSE longitude END AS longitude,
    CASE WHEN regexp_matches("time", '^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}:\d{1,2}Z?$') THEN try_strptime(regexp_replace(regexp_replace("time", 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM q_dec
),
f_src AS (
  SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, decode(value) AS j FROM fire_messages
), f_obj AS (
  SELECT *, CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END AS ok FROM f_src
), f_dec AS (
  SELECT topic, "partition", "offset", kafka_timestamp, ok,
    CASE WHEN ok THEN CASE json_type(j, '$.id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.id') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.id')::VARCHAR END END AS "id",
    CASE WHEN ok THEN CASE json_type(j, '$.time') WHEN 'VARCHAR' THEN json_extract_string(j, '$.time') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.time')::VARCHAR END END AS "time",
    CASE WHEN ok THEN CASE json_type(j, '$.city') WHEN 'VARCHAR' THEN json_extract_string(j, '$.city') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.city')::VARCHAR END END AS "city",
    CASE WHEN ok THEN CASE json_type(j, '$.country') WHEN 'VARCHAR' THEN json_extract_string(j, '$.country') WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.country')::VARCHAR END END AS "country",
    CASE WHEN ok AND json_type(j, '$.frp') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.frp')::DOUBLE END AS "frp",
    CASE WHEN ok AND json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.latitude')::DOUBLE END AS "latitude",
    CASE WHEN ok AND json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract(j, '$.longitude')::DOUBLE END AS "longitude"
  FROM f_obj
), f_pos AS (
  SELECT * EXCLUDE (latitude, longitude),
    CASE WHEN (CASE WHEN regexp_matches(split_part(id, '_', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_matches(split_part(id, '_', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 2)) AS DOUBLE) END) IS NOT NULL THEN CASE WHEN regexp_matches(split_part(id, '_', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 1)) AS DOUBLE) END ELSE latitude END AS latitude,
    CASE WHEN (CASE WHEN regexp_matches(split_part(id, '_', 1), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 1)) AS DOUBLE) END) IS NOT NULL AND (CASE WHEN regexp_matches(split_part(id, '_', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 2)) AS DOUBLE) END) IS NOT NULL THEN CASE WHEN regexp_matches(split_part(id, '_', 2), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(split_part(id, '_', 2)) AS DOUBLE) END ELSE longitude END AS longitude,
    CASE WHEN regexp_matches("time", '^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}:\d{1,2}Z?$') THEN try_strptime(regexp_replace(regexp_replace("time", 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM f_dec
),
q_first AS (
  SELECT * EXCLUDE (rn), CASE WHEN magnitude < 4 THEN 'Low' WHEN magnitude < 6 THEN 'Moderate' WHEN magnitude < 7 THEN 'High' ELSE 'Extreme' END AS severity FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp, "partition", "offset") AS rn
    FROM q_pos WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude) AND magnitude >= 0 AND magnitude <= 10 AND NOT isnan(magnitude)) WHERE rn = 1
),
f_first AS (
  SELECT * EXCLUDE (rn), CASE WHEN frp < 5 THEN 'Low' WHEN frp < 15 THEN 'Moderate' WHEN frp < 50 THEN 'High' ELSE 'Extreme' END AS severity FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp, "partition", "offset") AS rn
    FROM f_pos WHERE id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude) AND frp >= 0) WHERE rn = 1
)
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
  'fire' AS event_type, severity, count(*) AS "count", NULL::DOUBLE AS avg_magnitude, NULL::DOUBLE AS max_magnitude,
  CASE WHEN bool_or(isnan(frp)) THEN 'NaN'::DOUBLE ELSE avg(frp) END AS avg_frp,
  CASE WHEN bool_or(isnan(frp)) THEN 'NaN'::DOUBLE ELSE max(frp) END AS max_frp
FROM f_first WHERE event_time IS NOT NULL GROUP BY 1, 2, severity
