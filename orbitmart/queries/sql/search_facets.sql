SELECT search_id, facet, value, count(*) AS hits
FROM (
    SELECT search_id, unnest(['target', 'team', 'year']) AS facet,
        unnest([target, team, year(time_stamp)::VARCHAR]) AS value
    FROM search_hits JOIN labelled_events USING (id) WHERE match_mode = 'all'
)
GROUP BY search_id, facet, value
