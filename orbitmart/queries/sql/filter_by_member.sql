SELECT row_number() OVER (ORDER BY time_stamp, id) AS position, id, time_stamp, title, description
FROM labelled_events WHERE target = 'Enceladus'
