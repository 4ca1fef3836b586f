-- Located fire messages for lines acquired at or after (latest acquisition - 3 h - 1 min).
WITH lines AS (
  SELECT DISTINCT ON (snapshot, line_no) * FROM fire_rows
), timed AS (
  SELECT *, CASE WHEN acq_date IS NOT NULL AND acq_time IS NOT NULL AND length(acq_time) BETWEEN 1 AND 4
      AND regexp_matches(acq_time, '^\d+$') AND regexp_matches(acq_date, '^\d{4}-\d{1,2}-\d{1,2}$')
      THEN try_strptime(acq_date || ' ' || lpad(acq_time, 4, '0'), '%Y-%m-%d %H%M') END AS acq_ts,
    CASE WHEN regexp_matches(frp, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(frp) AS DOUBLE) END AS frp_num,
    CASE WHEN regexp_matches(latitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(latitude) AS DOUBLE) END AS lat_num,
    CASE WHEN regexp_matches(longitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN try_cast(trim(longitude) AS DOUBLE) END AS lon_num,
    coalesce(latitude, 'None') || '_' || coalesce(longitude, 'None') || '_' || coalesce(acq_date, 'None') || '_'
      || coalesce(acq_time, 'None') AS mid
  FROM lines
), kept AS (SELECT * FROM timed WHERE acq_ts IS NOT NULL AND frp_num IS NOT NULL),
chosen AS (SELECT * FROM kept WHERE acq_ts >= (SELECT max(acq_ts) FROM timed WHERE acq_ts IS NOT NULL) - INTERVAL 3 HOUR - INTERVAL 1 MINUTE),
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
SELECT c.mid AS id, strftime(c.acq_ts, '%Y-%m-%d %H:%M:%S') AS "time", c.latitude, c.longitude,
  coalesce(n.b[2], 'Unknown') AS country, coalesce(n.b[1], 'Unknown') AS city, c.frp_num AS frp, 'fire' AS "type"
FROM chosen c LEFT JOIN near n ON c.lat_num = n.lat_num AND c.lon_num = n.lon_num
