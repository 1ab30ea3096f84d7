SELECT $1 AS relation, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM $2)
UNPIVOT (filled FOR column_name IN (* EXCLUDE (row_count)))
