-- Brute-force nearest gazetteer place (haversine, R = 6371 km) within 50 km
-- of every distinct valid detection position; ties to the smallest place_id.
WITH pos AS (
  SELECT DISTINCT
    CASE WHEN regexp_matches(latitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_matches(longitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(longitude) AS DOUBLE) END AS longitude
  FROM fire_rows
), valid AS (
  SELECT * FROM pos WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), gaz AS (
  SELECT place_id, latitude AS glat, longitude AS glon,
    coalesce(nullif(city, ''), nullif(town, ''), nullif(village, ''), 'Unknown') AS gcity,
    coalesce(nullif(country, ''), 'Unknown') AS gcountry
  FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), dist AS (
  SELECT v.latitude, v.longitude, g.place_id, g.gcity, g.gcountry,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin((radians(g.glat) - radians(v.latitude)) / 2), 2)
      + cos(radians(v.latitude)) * cos(radians(g.glat)) * pow(sin((radians(g.glon) - radians(v.longitude)) / 2), 2)))) AS d
  FROM valid v, gaz g
), best AS (
  SELECT latitude, longitude, arg_min((place_id, d, gcity, gcountry), (d, place_id)) AS b
  FROM dist WHERE d <= 50.0 GROUP BY latitude, longitude
)
SELECT v.latitude, v.longitude, b.b[1] AS place_id, b.b[2] AS distance_km,
       coalesce(b.b[3], 'Unknown') AS city, coalesce(b.b[4], 'Unknown') AS country
FROM valid v LEFT JOIN best b ON v.latitude = b.latitude AND v.longitude = b.longitude
