SELECT token, count(*) AS estimate, sum(count(*)) OVER ()::BIGINT AS total
FROM event_tokens GROUP BY token QUALIFY estimate >= 0.0015 * total
