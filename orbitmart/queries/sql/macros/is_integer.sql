regexp_full_match($1, ' *[+-]?\d+ *')
