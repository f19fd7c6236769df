-- The file that a load of 2 January 2025 reads for each dataset, with its size and arrival if it is there.
WITH datasets AS (
    SELECT DISTINCT parts[1] AS root, parts[2] AS source, parts[3] AS dataset
    FROM (SELECT string_split(path, '/') AS parts FROM landing_files)
    WHERE len(parts) >= 4 AND parts[2] IN ('Catalog', 'Users')
),
due AS (
    SELECT concat_ws('/', root, source, dataset, '2025/01/02',
               lower(CASE WHEN contains(dataset, 'Inventory') THEN dataset[:9] || '_' || dataset[10:] ELSE dataset END)
               || CASE source WHEN 'Catalog' THEN '.csv' ELSE '.json' END) AS expected_path, *
    FROM datasets
)
SELECT due.*, size_bytes, modified_at FROM due LEFT JOIN landing_files ON path = expected_path
