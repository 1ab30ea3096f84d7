WITH all_rows AS (
    SELECT NULL AS file_id, NULL AS received_at, NULL AS record_number, * FROM cda
    UNION ALL
    SELECT file_id, received_at, record_number, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8],
        f[9], f[10], f[11], f[12], f[13], f[14], f[15]
    FROM delivered WHERE feed = 'cda'
), converted AS (
    SELECT *, nullif(counter_number, '** ') AS counter_text,
        as_integer(event_id, BIGINT) AS id,
        as_wall_clock(impact_event_time) AS time_stamp,
        as_integer(counter_number, INT) AS counter,
        as_decimal(spacecraft_sun_distance, 6, 4) AS sun_distance_au,
        as_decimal(spacecraft_saturn_distance, 8, 2) AS saturn_distance_rads,
        as_decimal(spacecraft_x_velocity, 6, 2) AS x_velocity,
        as_decimal(spacecraft_y_velocity, 6, 2) AS y_velocity,
        as_decimal(spacecraft_z_velocity, 6, 2) AS z_velocity,
        as_decimal(particle_charge, 4, 1) AS charge,
        as_decimal(particle_mass, 4, 1) AS mass
    FROM all_rows
)
SELECT id, time_stamp, time_stamp::DATE AS impact_date, counter, counter AS counter_number,
    sun_distance_au, saturn_distance_rads, x_velocity, y_velocity, z_velocity,
    charge AS particle_charge, mass AS particle_mass,
    file_id, received_at, record_number, as_instant(impact_event_time) AS instant
FROM converted
WHERE [id IS NULL, time_stamp IS NULL, counter IS NULL, sun_distance_au IS NULL,
        saturn_distance_rads IS NULL, x_velocity IS NULL, y_velocity IS NULL, z_velocity IS NULL,
        charge IS NULL, mass IS NULL]
    = [text IS NULL FOR text IN [event_id, impact_event_time, counter_text,
        spacecraft_sun_distance, spacecraft_saturn_distance, spacecraft_x_velocity,
        spacecraft_y_velocity, spacecraft_z_velocity, converted.particle_charge,
        converted.particle_mass]]
