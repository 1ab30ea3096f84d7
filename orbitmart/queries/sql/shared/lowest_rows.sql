SELECT *, count(*) OVER (PARTITION BY year, week) AS sample_count
FROM series
QUALIFY altitude = min(altitude) OVER (PARTITION BY year, week)
