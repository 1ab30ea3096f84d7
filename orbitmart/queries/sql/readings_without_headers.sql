SELECT * FROM inms WHERE sclk IS NOT NULL AND sclk <> 'sclk'
