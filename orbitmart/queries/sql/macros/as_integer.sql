CASE WHEN is_integer($1) THEN try_cast(trim($1, ' ') AS $2) END
