-- The fact after the insert-only merges of 2 and 3 January 2025.
WITH elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
fact AS (
    SELECT set_num, profile_id AS Profile_ID, owned_date AS Date, price AS Price FROM owned_facts
),
merged_once AS (
    SELECT * FROM fact
    UNION ALL
    SELECT set_num, NULL, drop_date, 0::DECIMAL(10, 2) FROM elements e
    WHERE drop_date = DATE '2025-01-02' AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.set_num = e.set_num)
),
merged_twice AS (
    SELECT * FROM merged_once
    UNION ALL
    SELECT set_num, NULL, drop_date, 0::DECIMAL(10, 2) FROM elements e
    WHERE drop_date = DATE '2025-01-03' AND NOT EXISTS (SELECT 1 FROM merged_once f WHERE f.set_num = e.set_num)
)
SELECT * FROM merged_twice
