-- Each dataset folder with its expected file name.
WITH files AS (
    SELECT *, parts[1] AS root, parts[2] AS source, parts[3] AS dataset, parts[-1] AS file_name,
           CASE WHEN len(parts) = 7 AND NOT list_contains(parts, '') AND parts[4] <> '0000'
                 AND regexp_full_match(array_to_string(parts[4:6], '/'), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN try_cast(array_to_string(parts[4:6], '-') AS DATE) END AS drop_date
    FROM (SELECT *, string_split(path, '/') AS parts FROM landing_files)
),
named AS (
    SELECT root, source, dataset, file_name AS found,
           lower(CASE WHEN contains(dataset, 'Inventory') THEN dataset[:9] || '_' || dataset[10:] ELSE dataset END)
               || CASE source WHEN 'Catalog' THEN '.csv' ELSE '.json' END AS expected
    FROM files WHERE len(parts) >= 4 AND source IN ('Catalog', 'Users')
)
SELECT root, source, dataset, expected AS file_name, count(*) AS n_files,
       count(*) FILTER (found = expected) AS n_named
FROM named GROUP BY ALL
