-- Nearest place names for every distinct valid feature position of the feed polls.
WITH f AS (SELECT unnest(features) AS f FROM quake_snapshots),
chosen AS (SELECT DISTINCT f.geometry.coordinates[2] AS lat_num, f.geometry.coordinates[1] AS lon_num FROM f
  WHERE len(f.geometry.coordinates) >= 2 AND f.geometry.coordinates[2] BETWEEN -90 AND 90
    AND f.geometry.coordinates[1] BETWEEN -180 AND 180),
gaz AS (
  SELECT place_id, latitude AS glat, longitude AS glon,
    coalesce(nullif(city, ''), nullif(town, ''), nullif(village, ''), 'Unknown') AS gcity,
    coalesce(nullif(country, ''), 'Unknown') AS gcountry
  FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND place_id IS NOT NULL
),
pos AS (SELECT DISTINCT lat_num, lon_num FROM chosen),
near_d AS (
  SELECT s.lat_num, s.lon_num, g.place_id, g.gcity, g.gcountry,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(g.glat) - radians(s.lat_num)) / 2), 2)
      + cos(radians(s.lat_num)) * cos(radians(g.glat)) * pow(sin((radians(g.glon) - radians(s.lon_num)) / 2), 2)))) AS d
  FROM pos s, gaz g
  WHERE s.lat_num BETWEEN -90 AND 90 AND s.lon_num BETWEEN -180 AND 180
), near AS (
  SELECT lat_num, lon_num, arg_min((gcity, gcountry), (d, place_id)) AS b FROM near_d WHERE d <= 50.0 GROUP BY lat_num, lon_num
)
SELECT c.lat_num AS latitude, c.lon_num AS longitude, coalesce(n.b[1], 'Unknown') AS city,
  coalesce(n.b[2], 'Unknown') AS country
FROM chosen c LEFT JOIN near n ON c.lat_num = n.lat_num AND c.lon_num = n.lon_num
