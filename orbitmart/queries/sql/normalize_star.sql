SELECT * FROM star_events
