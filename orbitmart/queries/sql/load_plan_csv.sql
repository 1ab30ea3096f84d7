SELECT file_id, f[1] AS start_time_utc, f[2] AS duration, f[3] AS date, f[4] AS team,
    f[5] AS spass_type, f[6] AS target, f[7] AS request_name, f[8] AS library_definition,
    f[9] AS title, f[10] AS description
FROM delivered WHERE feed = 'master_plan'
