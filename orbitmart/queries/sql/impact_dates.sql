SELECT impact_event_time AS text, as_wall_clock(impact_event_time)::DATE AS value FROM cda
