-- The sets that owners listed before the catalog did.
WITH elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
owned AS (
    SELECT set_num, min(drop_date) AS first_owned, count(DISTINCT user_id) AS n_owners,
           min(name) AS placeholder_name
    FROM elements WHERE set_num IS NOT NULL GROUP BY set_num
)
SELECT set_num, CASE WHEN first_listed IS NULL THEN 'unknown' ELSE 'late' END AS status,
       first_owned, first_listed, n_owners, placeholder_name
FROM owned
LEFT JOIN (SELECT set_num, min(drop_date) AS first_listed FROM set_drops GROUP BY set_num) USING (set_num)
WHERE first_listed IS NULL OR first_listed > first_owned
