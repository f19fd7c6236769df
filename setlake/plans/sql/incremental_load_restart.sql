-- The fact after one unbroken daily load of 4 January 2025.
WITH elements AS (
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
    WHERE drop_date = DATE '2025-01-04' AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.set_num = e.set_num)
),
credited AS (
    SELECT * REPLACE ((SELECT user_id FROM owner_profile WHERE drop_date = DATE '2025-01-04') AS Profile_ID)
    FROM merged
)
SELECT * FROM credited
