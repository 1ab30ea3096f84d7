as_wall_clock($1) - coalesce(try_cast(regexp_extract($1, '(?:\+|(-))\d\d:\d\d *$', 1) || '1' AS INT)
    * try_cast(regexp_extract($1, '[+-](\d\d:\d\d) *$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
