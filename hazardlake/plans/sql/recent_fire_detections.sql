-- Distinct lines acquired at or after (latest acquisition - 3 h - 1 min).
WITH lines AS (
  SELECT DISTINCT ON (snapshot, line_no) snapshot, line_no, latitude, longitude, acq_date, acq_time, frp FROM fire_rows
), timed AS (
  SELECT *, CASE WHEN acq_date IS NOT NULL AND acq_time IS NOT NULL AND length(acq_time) BETWEEN 1 AND 4
      AND regexp_matches(acq_time, '^\d+$') AND regexp_matches(acq_date, '^\d{4}-\d{1,2}-\d{1,2}$')
      THEN try_strptime(acq_date || ' ' || lpad(acq_time, 4, '0'), '%Y-%m-%d %H%M') END AS acq_ts
  FROM lines
)
SELECT snapshot, line_no, latitude, longitude, acq_date, acq_time, frp, acq_ts FROM timed
WHERE acq_ts >= (SELECT max(acq_ts) FROM timed) - INTERVAL 3 HOUR - INTERVAL 1 MINUTE
