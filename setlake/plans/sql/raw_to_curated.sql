-- The rows that each dataset delivered on 2 and on 5 January 2025.
WITH feeds AS (
    SELECT * FROM (VALUES
        ('Catalog', 'Sets', 'sets.csv'),
        ('Catalog', 'Themes', 'themes.csv'),
        ('Catalog', 'Inventories', 'inventories.csv'),
        ('Catalog', 'InventoryParts', 'inventory_parts.csv'),
        ('Catalog', 'InventorySets', 'inventory_sets.csv'),
        ('Users', 'Sets', 'sets.json'),
        ('Users', 'Profile', 'profile.json')
    ) AS feeds(source, dataset, file_name)
),
delivered AS (
    SELECT 'sets.csv' AS file_name, drop_date FROM set_drops
    UNION ALL SELECT 'themes.csv', drop_date FROM theme_drops
    UNION ALL SELECT 'inventories.csv', DATE '2025-01-02' FROM inventories
    UNION ALL SELECT 'inventory_parts.csv', DATE '2025-01-02' FROM inventory_parts
    UNION ALL SELECT 'inventory_sets.csv', DATE '2025-01-02' FROM inventory_sets
    UNION ALL SELECT 'sets.json', drop_date FROM owned_pages
    UNION ALL SELECT 'profile.json', drop_date FROM profile_drops
)
SELECT e.load_date, e.source, e.dataset, e.file_name,
       CASE WHEN count(d.drop_date) > 0 THEN 'loaded' ELSE 'missing' END AS status,
       nullif(count(d.drop_date), 0) AS n_rows
FROM (SELECT *, unnest([DATE '2025-01-02', DATE '2025-01-05']) AS load_date FROM feeds) e
LEFT JOIN delivered d ON d.file_name = e.file_name AND d.drop_date = e.load_date
GROUP BY ALL
