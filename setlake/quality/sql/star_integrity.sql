-- How many dimension rows each fact's keys find.
WITH sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s
    LEFT JOIN (SELECT * FROM theme_drops WHERE drop_date = (SELECT max(drop_date) FROM theme_drops)) t
        ON t.id = s.theme_id
    WHERE s.drop_date = (SELECT max(drop_date) FROM set_drops)
),
matches AS (
    SELECT 'Sets' AS dimension, set_num AS key, (SELECT count(*) FROM sets WHERE SetNumber = f.set_num) AS n
    FROM owned_facts f
    UNION ALL
    SELECT 'Profile', profile_id::VARCHAR, (
        SELECT count(*) FROM profile_drops
        WHERE user_id = f.profile_id AND drop_date = (SELECT max(drop_date) FROM profile_drops)
    )
    FROM owned_facts f
    UNION ALL
    SELECT 'Date', owned_date::VARCHAR,
           CASE WHEN owned_date BETWEEN DATE '2024-12-01' AND DATE '2025-12-31' THEN 1 ELSE 0 END
    FROM owned_facts
)
SELECT dimension,
       count(n) FILTER (key IS NULL) AS n_null,
       count(key) FILTER (n = 0) AS n_orphan,
       count(*) FILTER (n = 1) AS n_matched,
       count(*) FILTER (n > 1) AS n_ambiguous,
       count(DISTINCT key) FILTER (n = 0) AS n_orphan_keys
FROM (SELECT unnest(['Sets', 'Profile', 'Date']) AS dimension) LEFT JOIN matches USING (dimension)
GROUP BY dimension
