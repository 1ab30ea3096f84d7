regexp_extract_all(lower(concat($1, ' ', $2)), '[\p{L}\p{N}]+')
