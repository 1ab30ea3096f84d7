SELECT year, week, altitude FROM weekly_lows
