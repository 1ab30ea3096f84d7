SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY description NULLS LAST) AS id
FROM plan_labels
