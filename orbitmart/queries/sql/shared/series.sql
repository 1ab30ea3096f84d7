SELECT * FROM samples WHERE target = 'ENCELADUS'
