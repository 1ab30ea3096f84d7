SELECT request_name AS description, row_number() OVER (ORDER BY request_name NULLS LAST) AS id
FROM master_plan GROUP BY request_name
