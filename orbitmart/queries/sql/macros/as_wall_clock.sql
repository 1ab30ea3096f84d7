CASE WHEN regexp_full_match($1, ' *(19|20)\d\d-(\d\d-\d\d|\d{3})[T ]([01]\d|2[0-3])(:[0-5]\d){2}'
    || '(\.\d{1,6})?(Z|[+-](0\d|1[0-4]):[0-5]\d)? *')
THEN coalesce(
    try_cast(regexp_extract($1, '\d{4}-\d\d-\d\d') AS DATE),
    list_filter(
        [try_cast(regexp_extract($1, '\d{4}') || '-01-01' AS DATE)
            + (try_cast(regexp_extract($1, '-(\d{3})', 1) AS INT) - 1)],
        lambda found: year(found)::VARCHAR = regexp_extract($1, '\d{4}'))[1]
) + try_cast(regexp_extract($1, '\d\d:\d\d:[\d.]+') AS TIME) END
