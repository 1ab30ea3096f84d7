SELECT date_trunc('month', time_stamp)::DATE AS month,
    rank() OVER (PARTITION BY month ORDER BY amplitude DESC)::INT AS rank,
    event_id, time_stamp, amplitude
FROM (SELECT *, as_double(qi_amplitude) AS amplitude FROM timed_dust)
WHERE amplitude > 0 QUALIFY rank <= 5
