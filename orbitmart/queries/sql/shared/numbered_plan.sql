SELECT row_number() OVER () AS id, * FROM master_plan
