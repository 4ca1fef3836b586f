-- One quake message per usable feature of every poll.
WITH f AS (SELECT unnest(features) AS f FROM quake_snapshots)
SELECT f.id AS id,
  strftime(make_timestamp((f.properties.time // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS "time",
  f.properties.mag AS magnitude, f.properties.place AS place, f.properties.url AS url,
  f.properties.type AS "type", f.properties.status AS status, f.properties.magType AS "magType",
  CASE WHEN len(f.geometry.coordinates) >= 2 THEN f.geometry.coordinates[2] END AS latitude,
  CASE WHEN len(f.geometry.coordinates) >= 2 THEN f.geometry.coordinates[1] END AS longitude
FROM f WHERE f.id IS NOT NULL AND f.properties IS NOT NULL AND f.properties.time IS NOT NULL
