SELECT sclk AS text, year(as_wall_clock(sclk))::INT AS value FROM inms
