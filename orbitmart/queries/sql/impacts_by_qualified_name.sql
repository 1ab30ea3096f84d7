SELECT row_number() OVER (
        ORDER BY instant, id, time_stamp, counter, sun_distance_au, saturn_distance_rads,
            x_velocity, y_velocity, z_velocity, particle_charge, particle_mass) AS impact_key,
    * EXCLUDE (file_id, received_at, record_number, instant)
FROM typed_dust WHERE file_id IS NULL
