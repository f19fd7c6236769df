-- The fact with one new row for each listed owner and set that it lacked.
WITH elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
pairs AS (
    SELECT user_id, set_num, min(drop_date) AS first_seen FROM elements
    WHERE user_id IS NOT NULL AND set_num IS NOT NULL GROUP BY ALL
),
fact AS (
    SELECT set_num, profile_id AS Profile_ID, owned_date AS Date, price AS Price FROM owned_facts
)
SELECT * FROM fact
UNION ALL
SELECT set_num, user_id, first_seen, 0::DECIMAL(10, 2) FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.set_num = p.set_num AND f.Profile_ID = p.user_id)
