SELECT sclk, target, alt_t FROM inms WHERE target = 'ENCELADUS' AND alt_t IS NOT NULL
