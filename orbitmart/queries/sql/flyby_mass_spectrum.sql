SELECT year, week, mass, count(*) AS readings, sum(counts)::BIGINT AS total_counts,
    max(counts) AS peak_counts, first(altitude ORDER BY counts DESC, altitude) AS peak_altitude,
    sum(counts) / nullif(sum(sum(counts)) OVER (PARTITION BY year, week), 0) AS share
FROM series WHERE mass IS NOT NULL AND counts IS NOT NULL
GROUP BY year, week, mass
