SELECT 'event_types' AS dimension, library_definition AS description FROM master_plan
UNION SELECT 'requests', request_name FROM master_plan
UNION SELECT 'spass_types', spass_type FROM master_plan
UNION SELECT 'targets', target FROM master_plan
UNION SELECT 'teams', team FROM master_plan
