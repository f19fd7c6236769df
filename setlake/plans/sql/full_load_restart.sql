-- The size of every table after one unbroken full load of 2 January 2025.
WITH sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s
    LEFT JOIN (SELECT * FROM theme_drops WHERE drop_date = DATE '2025-01-02') t
        ON t.id = s.theme_id
    WHERE s.drop_date = DATE '2025-01-02'
),
calendar AS (
    SELECT d::DATE AS Date, month(d)::INT AS Month, day(d)::INT AS Day, year(d)::INT AS Year
    FROM (SELECT unnest(generate_series(DATE '2024-12-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d)
),
elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
)
SELECT 'curated' AS layer, 'Catalog/Sets' AS table_name, count(*) AS n_rows
FROM set_drops WHERE drop_date = DATE '2025-01-02'
UNION ALL SELECT 'curated', 'Catalog/Themes', count(*) FROM theme_drops WHERE drop_date = DATE '2025-01-02'
UNION ALL SELECT 'curated', 'Users/Sets', count(*) FROM owned_pages WHERE drop_date = DATE '2025-01-02'
UNION ALL SELECT 'curated', 'Users/Profile', count(*) FROM owner_profile WHERE drop_date = DATE '2025-01-02'
UNION ALL SELECT 'curated', 'Catalog/Inventories', count(*) FROM inventories HAVING count(*) > 0
UNION ALL SELECT 'curated', 'Catalog/InventoryParts', count(*) FROM inventory_parts HAVING count(*) > 0
UNION ALL SELECT 'curated', 'Catalog/InventorySets', count(*) FROM inventory_sets HAVING count(*) > 0
UNION ALL SELECT 'cleansed', 'Sets', count(*) FROM sets
UNION ALL SELECT 'cleansed', 'Profile', count(*) FROM owner_profile WHERE drop_date = DATE '2025-01-02'
UNION ALL SELECT 'cleansed', 'Date', count(*) FROM calendar
UNION ALL SELECT 'cleansed', 'OwnedSets', count(*) FROM elements WHERE drop_date = DATE '2025-01-02'
