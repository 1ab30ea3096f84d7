SELECT sclk AS text, week(as_wall_clock(sclk))::INT AS value FROM inms
