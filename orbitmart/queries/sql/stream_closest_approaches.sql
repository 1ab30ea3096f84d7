SELECT year, week, altitude, nadir, sample_count, tied_count FROM weekly_lows
