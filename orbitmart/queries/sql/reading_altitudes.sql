SELECT alt_t AS text, as_decimal(alt_t, 10, 3) AS value FROM inms
