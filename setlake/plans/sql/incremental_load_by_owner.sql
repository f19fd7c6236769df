-- The fact after the many-owner daily load of 3 January 2025.
WITH elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
fact AS (
    SELECT set_num, profile_id AS Profile_ID, owned_date AS Date, price AS Price FROM owned_facts
)
SELECT * FROM fact
UNION ALL
SELECT DISTINCT set_num, user_id, drop_date, 0::DECIMAL(10, 2) FROM elements e
WHERE drop_date = DATE '2025-01-03' AND set_num IS NOT NULL AND user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.set_num = e.set_num AND f.Profile_ID = e.user_id)
