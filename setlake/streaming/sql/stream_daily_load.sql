-- Sets and the fact after a daily load of each day that all four feeds have.
WITH days AS (
    SELECT drop_date FROM set_drops
    INTERSECT SELECT drop_date FROM theme_drops
    INTERSECT SELECT drop_date FROM owner_profile
    INTERSECT SELECT drop_date FROM owned_pages
),
sets AS (
    SELECT s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
           s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
    FROM set_drops s LEFT JOIN theme_drops t ON t.id = s.theme_id AND t.drop_date = s.drop_date
    WHERE s.drop_date = (SELECT max(drop_date) FROM days)
),
elements AS (
    SELECT unnest(results).set.set_num AS set_num, drop_date FROM owned_pages SEMI JOIN days USING (drop_date)
),
fact AS (
    SELECT set_num, profile_id, owned_date AS Date, price AS Price FROM owned_facts
    UNION ALL
    SELECT set_num, NULL, drop_date, 0::DECIMAL(10, 2) FROM elements e ANTI JOIN owned_facts USING (set_num)
    WHERE NOT EXISTS (SELECT 1 FROM elements b WHERE b.set_num = e.set_num AND b.drop_date < e.drop_date)
)
SELECT 'Sets' AS table_name, * FROM sets
UNION ALL BY NAME
SELECT 'OwnedSets' AS table_name, set_num,
       CASE WHEN EXISTS (SELECT 1 FROM days)
            THEN (SELECT user_id FROM owner_profile WHERE drop_date = (SELECT max(drop_date) FROM days))
            ELSE fact.profile_id END AS Profile_ID,
       Date, Price
FROM fact
