CASE WHEN is_number($1) THEN try_cast(trim($1, ' ') AS DOUBLE) END
