-- One row per quake id: the feature of the earliest poll (then file name, then array order).
WITH f AS (
  SELECT file_name, fetched_at, unnest(features) AS f, generate_subscripts(features, 1) AS pos FROM quake_snapshots
), usable AS (
  SELECT * FROM f WHERE f.id IS NOT NULL AND f.properties IS NOT NULL AND f.properties.time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY f.id ORDER BY fetched_at, file_name, pos) AS rn FROM usable
)
SELECT f.id AS id,
  strftime(make_timestamp((f.properties.time // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS "time",
  f.properties.mag AS magnitude, f.properties.place AS place, f.properties.url AS url,
  f.properties.type AS "type", f.properties.status AS status, f.properties.magType AS "magType",
  CASE WHEN len(f.geometry.coordinates) >= 2 THEN f.geometry.coordinates[2] END AS latitude,
  CASE WHEN len(f.geometry.coordinates) >= 2 THEN f.geometry.coordinates[1] END AS longitude,
  fetched_at AS first_seen
FROM ranked WHERE rn = 1
