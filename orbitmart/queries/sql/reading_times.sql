SELECT sclk AS text, as_wall_clock(sclk) AS value FROM inms
