-- The fact without disposed sets and with newly held ones.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM owned_pages
),
kept AS (
    SELECT * FROM pages WHERE results IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_id, drop_date, page_no ORDER BY page_id DESC) = 1
),
pulls AS (
    SELECT list_id, drop_date,
           lag(drop_date) OVER (PARTITION BY list_id ORDER BY drop_date) AS previous_date,
           drop_date = max(drop_date) OVER (PARTITION BY list_id) AS is_latest
    FROM kept GROUP BY list_id, drop_date HAVING sum(len(results)) = max(total_count)
),
fact AS (
    SELECT set_num, profile_id AS Profile_ID, owned_date AS Date, price AS Price FROM owned_facts
),
pairs AS (
    SELECT user_id, element.set.set_num AS set_num, min(drop_date) AS first_seen, bool_or(is_latest) AS is_held
    FROM (SELECT *, unnest(results) AS element FROM kept JOIN pulls USING (list_id, drop_date))
    WHERE user_id IS NOT NULL AND element.set.set_num IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM fact f WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE NOT is_held AND p.user_id = f.Profile_ID AND p.set_num = f.set_num
)
UNION ALL
SELECT set_num, user_id, first_seen, 0::DECIMAL(10, 2) FROM pairs p
WHERE is_held AND NOT EXISTS (SELECT 1 FROM fact f WHERE p.user_id = f.Profile_ID AND p.set_num = f.set_num)
