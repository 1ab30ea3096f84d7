SELECT DISTINCT request_name AS description FROM master_plan
