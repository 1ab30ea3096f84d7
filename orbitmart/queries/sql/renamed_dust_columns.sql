SELECT event_id AS id, impact_event_time AS time_stamp, impact_event_time AS impact_date,
    counter_number AS counter, counter_number, spacecraft_sun_distance AS sun_distance_au,
    spacecraft_saturn_distance AS saturn_distance_rads, spacecraft_x_velocity AS x_velocity,
    spacecraft_y_velocity AS y_velocity, spacecraft_z_velocity AS z_velocity, particle_charge,
    particle_mass
FROM cda
