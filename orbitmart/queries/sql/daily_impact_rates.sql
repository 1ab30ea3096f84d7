WITH days AS (
    SELECT unnest(generate_series(min(time_stamp)::DATE, max(time_stamp)::DATE,
        INTERVAL 1 DAY))::DATE
        AS impact_date
    FROM timed_dust
)
SELECT impact_date, count(time_stamp) AS impacts,
    avg(count(time_stamp)) OVER (ORDER BY impact_date ROWS 6 PRECEDING) AS week_mean,
    sum(count(time_stamp)) OVER (ORDER BY impact_date)::BIGINT AS running_total
FROM days LEFT JOIN timed_dust ON time_stamp::DATE = impact_date
GROUP BY impact_date
