SELECT year, week, time_stamp, altitude, mass_per_charge, c1counts FROM lowest_rows
