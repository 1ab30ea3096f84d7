WITH gaps AS (
    SELECT *, epoch_us(time_stamp) - epoch_us(earlier_time) AS gap FROM points
), numbered AS (
    SELECT target, time_stamp, if(gap <= 1800000000, gap, 0) AS inner_gap,
        count(*) FILTER (gap IS NULL OR gap > 1800000000)
            OVER (PARTITION BY target ORDER BY time_stamp)::INT AS pass_number
    FROM gaps
)
SELECT target, pass_number, min(time_stamp) AS start_time, max(time_stamp) AS end_time,
    count(*) AS sample_count, min(altitude) AS lowest_altitude,
    first(time_stamp ORDER BY altitude, time_stamp) AS lowest_time,
    max(inner_gap) AS longest_gap_micros
FROM samples JOIN numbered USING (target, time_stamp)
GROUP BY target, pass_number
