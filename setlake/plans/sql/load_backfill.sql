-- The fact after the full load of 2 January 2025 and a daily load of each later day with all inputs.
WITH elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
days AS (
    SELECT drop_date FROM set_drops WHERE drop_date >= DATE '2025-01-02'
    INTERSECT SELECT drop_date FROM theme_drops
    INTERSECT SELECT drop_date FROM owner_profile
    INTERSECT SELECT drop_date FROM owned_pages
),
loaded AS (
    SELECT * FROM elements WHERE drop_date IN (SELECT drop_date FROM days)
)
SELECT set_num,
       (SELECT user_id FROM owner_profile p
        WHERE p.drop_date = (SELECT max(drop_date) FROM days) AND p.drop_date > DATE '2025-01-02') AS Profile_ID,
       CASE WHEN drop_date > DATE '2025-01-02' THEN drop_date END AS Date,
       CASE WHEN drop_date > DATE '2025-01-02' THEN 0::DECIMAL(10, 2) END AS Price
FROM loaded e
WHERE NOT EXISTS (SELECT 1 FROM loaded b WHERE b.set_num = e.set_num AND b.drop_date < e.drop_date)
