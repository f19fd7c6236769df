-- Sets and the fact after 4 January 2025 was loaded from its morning's pages, and then again from all.
WITH sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s LEFT JOIN theme_drops t ON t.id = s.theme_id AND t.drop_date = s.drop_date
    WHERE s.drop_date = DATE '2025-01-04'
),
elements AS (
    SELECT unnest(results).set.set_num AS set_num, drop_date, landed_at FROM owned_pages
    WHERE drop_date = DATE '2025-01-04'
),
after_first AS (
    SELECT set_num, owned_date AS Date, price AS Price FROM owned_facts
    UNION ALL
    SELECT set_num, drop_date, 0::DECIMAL(10, 2) FROM elements ANTI JOIN owned_facts USING (set_num)
    WHERE epoch(landed_at) < epoch(TIMESTAMP '2025-01-04 12:00:00')
),
after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT set_num, drop_date, 0::DECIMAL(10, 2) FROM elements ANTI JOIN after_first USING (set_num)
)
SELECT 'Sets' AS table_name, * FROM sets
UNION ALL BY NAME
SELECT 'OwnedSets' AS table_name, set_num,
       (SELECT user_id FROM owner_profile WHERE drop_date = DATE '2025-01-04') AS Profile_ID, Date, Price
FROM after_second
