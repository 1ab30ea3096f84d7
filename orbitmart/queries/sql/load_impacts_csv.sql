SELECT NULL::BIGINT AS file_id, * FROM cda WHERE false
UNION ALL
SELECT file_id, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13],
    f[14], f[15]
FROM delivered WHERE feed = 'cda'
