-- Per snapshot: distinct lines, and lines whose padded acquisition time and frp parse.
WITH lines AS (
  SELECT DISTINCT ON (snapshot, line_no) snapshot, line_no, acq_date, acq_time, frp FROM fire_rows
), checked_lines AS (
  SELECT snapshot,
    acq_date IS NOT NULL AND acq_time IS NOT NULL AND length(acq_date) > 0 AND length(acq_time) BETWEEN 1 AND 4
      AND regexp_matches(acq_time, '^\d+$') AND regexp_matches(acq_date, '^\d{4}-\d{1,2}-\d{1,2}$')
      AND try_strptime(acq_date || ' ' || lpad(acq_time, 4, '0'), '%Y-%m-%d %H%M') IS NOT NULL
      AND regexp_matches(coalesce(frp, ''), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS kept
  FROM lines
)
SELECT snapshot, count(*) AS rows_read, count(*) FILTER (WHERE kept) AS rows_kept FROM checked_lines GROUP BY snapshot
