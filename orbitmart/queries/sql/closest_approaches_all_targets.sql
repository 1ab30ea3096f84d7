WITH lowest AS (
    SELECT *, isoyear(time_stamp)::INT AS iso_year, count(*) OVER one_week AS sample_count
    FROM samples
    WINDOW one_week AS (PARTITION BY target, isoyear(time_stamp), week)
    QUALIFY altitude = min(altitude) OVER one_week
)
SELECT target, iso_year, week,
    row_number() OVER (PARTITION BY target ORDER BY min(time_stamp))::INT - 1 AS flyby_number,
    altitude, mid_range(time_stamp) AS nadir, sample_count, count(*) AS tied_count
FROM lowest GROUP BY target, iso_year, week, altitude, sample_count
