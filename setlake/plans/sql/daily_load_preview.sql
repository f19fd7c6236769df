-- What the one-owner daily load of 3 January 2025 would change in the star of the day before.
WITH sets AS (
    SELECT s.drop_date, s.set_num, s.name, s.year, s.num_parts, t.name AS theme, s.img_url
    FROM set_drops s LEFT JOIN theme_drops t ON t.id = s.theme_id AND t.drop_date = s.drop_date
),
dimension_rows AS (
    SELECT 'Sets' AS table_name, * FROM sets
    UNION ALL BY NAME SELECT 'Profile' AS table_name, drop_date, user_id FROM owner_profile
    UNION ALL BY NAME
    SELECT 'Date' AS table_name, drop_date, unnest(generate_series(DATE '2024-12-01', drop_date, INTERVAL 1 DAY)) AS day
    FROM (VALUES (DATE '2025-01-02'), (DATE '2025-01-03')) AS loads (drop_date)
),
older AS (SELECT * EXCLUDE (drop_date) FROM dimension_rows WHERE drop_date = DATE '2025-01-02'),
newer AS (SELECT * EXCLUDE (drop_date) FROM dimension_rows WHERE drop_date = DATE '2025-01-03'),
effects AS (
    SELECT table_name, 'unchanged' AS effect FROM (FROM older INTERSECT ALL FROM newer)
    UNION ALL SELECT table_name, 'inserted' FROM (FROM newer EXCEPT ALL FROM older)
    UNION ALL SELECT table_name, 'deleted' FROM (FROM older EXCEPT ALL FROM newer)
    UNION ALL
    SELECT 'OwnedSets',
           CASE WHEN profile_id IS DISTINCT FROM (SELECT user_id FROM owner_profile WHERE drop_date = DATE '2025-01-03')
                THEN 'updated' ELSE 'unchanged' END
    FROM owned_facts
    UNION ALL
    SELECT 'OwnedSets', 'inserted'
    FROM (SELECT unnest(results) AS element FROM owned_pages WHERE drop_date = DATE '2025-01-03')
    WHERE NOT EXISTS (SELECT 1 FROM owned_facts WHERE set_num = element.set.set_num)
    UNION ALL SELECT unnest(['Sets', 'Profile', 'Date', 'OwnedSets']), NULL
)
SELECT table_name,
       count(*) FILTER (effect = 'unchanged') AS n_unchanged, count(*) FILTER (effect = 'inserted') AS n_inserted,
       count(*) FILTER (effect = 'updated') AS n_updated, count(*) FILTER (effect = 'deleted') AS n_deleted
FROM effects GROUP BY table_name
