-- The archived facts beside the bare set numbers of 2 January 2025.
WITH elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
fact AS (
    SELECT set_num, profile_id AS Profile_ID, owned_date AS Date, price AS Price FROM owned_facts
)
SELECT * FROM fact
UNION ALL BY NAME SELECT set_num FROM elements WHERE drop_date = DATE '2025-01-02'
