SELECT floor(distance)::INT AS shell, count(*) AS impacts, count(mass) AS weighed,
    avg(mass) AS mean_mass, median(mass) AS median_mass, max(mass) AS max_mass
FROM (
    SELECT as_decimal(spacecraft_saturn_distance, 8, 2) AS distance,
        as_double(particle_mass) AS mass
    FROM cda
)
WHERE distance IS NOT NULL GROUP BY shell
