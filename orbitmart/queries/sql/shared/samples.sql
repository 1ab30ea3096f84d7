SELECT * FROM timed_readings WHERE target IS NOT NULL AND altitude IS NOT NULL
