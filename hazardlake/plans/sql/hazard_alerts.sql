-- Threshold alerts thinned by a 60 s cooldown per hazard and severity, walked in time
-- order by a recursive query; suppressed rows keep the last emitted time.
WITH RECURSIVE q_src AS (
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
),
gaz AS (
  SELECT place_id, latitude AS glat, longitude AS glon,
    coalesce(nullif(city, ''), nullif(town, ''), nullif(village, ''), 'Unknown') AS gcity,
    coalesce(nullif(country, ''), 'Unknown') AS gcountry
  FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND place_id IS NOT NULL
),
q_ev AS (
  SELECT 'earthquake' AS event_type, id, event_time AS "time", magnitude AS value, latitude, longitude,
    CASE WHEN contains(place, ',') THEN trim(split_part(place, ',', 1)) ELSE place END AS city0,
    CASE WHEN contains(place, ',') THEN trim(split_part(place, ',', 2)) ELSE 'Unknown' END AS country0, severity
  FROM q_first
), f_ev AS (
  SELECT 'fire' AS event_type, id, event_time AS "time", frp AS value, latitude, longitude,
    city AS city0, country AS country0, severity
  FROM f_first
), ev AS (SELECT * FROM q_ev UNION ALL SELECT * FROM f_ev),
near_d AS (
  SELECT s.event_type, s.id, g.place_id, g.gcity, g.gcountry,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(g.glat) - radians(s.latitude)) / 2), 2)
      + cos(radians(s.latitude)) * cos(radians(g.glat)) * pow(sin((radians(g.glon) - radians(s.longitude)) / 2), 2)))) AS d
  FROM ev s, gaz g
  WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
), near AS (
  SELECT event_type, id, arg_min((gcity, gcountry), (d, place_id)) AS b FROM near_d WHERE d <= 50.0 GROUP BY event_type, id
),
located AS (
  SELECT e.event_type, e.severity, e.value, e.id, e."time",
    coalesce(nullif(e.city0, 'Unknown'), n.b[1], 'Unknown') AS city,
    coalesce(nullif(e.country0, 'Unknown'), n.b[2], 'Unknown') AS country
  FROM ev e LEFT JOIN near n ON e.event_type = n.event_type AND e.id = n.id
), rules AS (
  SELECT DISTINCT event_type, severity, threshold FROM alert_rules WHERE threshold > 0
), alerts AS (
  SELECT l.event_type, l.severity, l.value, l.city || ', ' || l.country AS location, l.id, l."time"
  FROM located l JOIN rules r ON l.event_type = r.event_type AND l.severity = r.severity
  WHERE l.value >= r.threshold AND NOT isnan(l.value)
),
cand AS (
  SELECT event_type, severity, "time", arg_min((value, location, id), id) AS r
  FROM alerts WHERE "time" IS NOT NULL GROUP BY event_type, severity, "time"
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY event_type, severity ORDER BY "time") AS rn FROM cand
), walk AS (
  SELECT event_type, severity, rn, "time", "time" AS last_emit, true AS emit FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.event_type, o.severity, o.rn, o."time",
    CASE WHEN o."time" >= w.last_emit + INTERVAL 60 SECOND THEN o."time" ELSE w.last_emit END,
    o."time" >= w.last_emit + INTERVAL 60 SECOND
  FROM walk w JOIN ordered o ON o.event_type = w.event_type AND o.severity = w.severity AND o.rn = w.rn + 1
)
SELECT o.event_type, o.severity, o.r[1] AS value, o.r[2] AS location, o.r[3] AS id, o."time"
FROM walk w JOIN ordered o ON o.event_type = w.event_type AND o.severity = w.severity AND o.rn = w.rn
WHERE w.emit
