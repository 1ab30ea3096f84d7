WITH pieces AS (
    SELECT team, day::DATE AS date, epoch_us(greatest(start_time, day)) AS low,
        epoch_us(least(end_time, day + INTERVAL 1 DAY)) AS high
    FROM activities, unnest(range(date_trunc('day', start_time), end_time,
        INTERVAL 1 DAY)) AS t(day)
    WHERE team IS NOT NULL AND start_time < end_time
), stretches AS (
    SELECT *, lead(moment) OVER (PARTITION BY team, date ORDER BY moment) - moment AS length
    FROM (SELECT DISTINCT team, date, unnest([low, high]) AS moment FROM pieces)
), loaded AS (
    SELECT team, date, length, count(*) AS running
    FROM stretches JOIN pieces USING (team, date)
    WHERE low <= moment AND moment < high
    GROUP BY team, date, moment, length
)
SELECT team, date, sum(length * running)::BIGINT AS booked_micros,
    sum(length)::BIGINT AS busy_micros,
    max(running) AS peak_activities
FROM loaded GROUP BY team, date
