-- The star after the one-owner daily load of 3 January 2025.
WITH sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s
    LEFT JOIN (SELECT * FROM theme_drops WHERE drop_date = DATE '2025-01-03') t
        ON t.id = s.theme_id
    WHERE s.drop_date = DATE '2025-01-03'
),
calendar AS (
    SELECT d::DATE AS Date, month(d)::INT AS Month, day(d)::INT AS Day, year(d)::INT AS Year
    FROM (SELECT unnest(generate_series(DATE '2024-12-01', DATE '2025-01-03', INTERVAL 1 DAY)) AS d)
),
elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
fact AS (
    SELECT set_num, profile_id AS Profile_ID, owned_date AS Date, price AS Price FROM owned_facts
),
merged AS (
    SELECT * FROM fact
    UNION ALL
    SELECT set_num, NULL, drop_date, 0::DECIMAL(10, 2) FROM elements e
    WHERE drop_date = DATE '2025-01-03' AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.set_num = e.set_num)
),
credited AS (
    SELECT * REPLACE ((SELECT user_id FROM owner_profile WHERE drop_date = DATE '2025-01-03') AS Profile_ID)
    FROM merged
)
SELECT 'Sets' AS table_name, * FROM sets
UNION ALL BY NAME SELECT 'Profile' AS table_name, user_id FROM owner_profile WHERE drop_date = DATE '2025-01-03'
UNION ALL BY NAME SELECT 'Date' AS table_name, * FROM calendar
UNION ALL BY NAME SELECT 'OwnedSets' AS table_name, * FROM credited
