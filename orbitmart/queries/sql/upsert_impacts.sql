SELECT * FROM corrected_dust
