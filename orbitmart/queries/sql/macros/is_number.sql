regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([Ee][+-]?\d\d?)? *') AND length(trim($1, ' ')) <= 30
