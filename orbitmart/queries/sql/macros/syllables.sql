len(regexp_extract_all($1, '[aeiouy][^aeiouy]'))
