CASE WHEN is_number($1) THEN
    CASE WHEN abs(try_cast(trim($1, ' ') AS DOUBLE)) < 0.4e-$3 THEN 0::DECIMAL($2, $3)
         ELSE try_cast(trim($1, ' ') AS DECIMAL($2, $3)) END
END
