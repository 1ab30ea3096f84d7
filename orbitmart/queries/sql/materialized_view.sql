SELECT year, week, count(*) FILTER (NOT is_late) AS stale_rows, count(*) AS fresh_rows
FROM grown_series GROUP BY year, week
