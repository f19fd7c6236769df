-- The differences between each list's successive complete pulls.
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
quantities AS (
    SELECT list_id, drop_date, element.set.set_num AS set_num,
           sum(coalesce(element.quantity, 1))::BIGINT AS quantity
    FROM (SELECT *, unnest(results) AS element FROM kept)
    WHERE element.set.set_num IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT p.list_id, p.drop_date, q.set_num, p.previous_date,
           max(quantity) FILTER (q.drop_date = p.previous_date) AS old_quantity,
           max(quantity) FILTER (q.drop_date = p.drop_date) AS new_quantity
    FROM pulls p JOIN quantities q ON q.list_id = p.list_id AND q.drop_date IN (p.drop_date, p.previous_date)
    WHERE p.previous_date IS NOT NULL GROUP BY ALL
)
SELECT list_id, drop_date, set_num, previous_date,
       CASE WHEN old_quantity IS NULL THEN 'added' WHEN new_quantity IS NULL THEN 'removed'
            ELSE 'quantity' END AS change,
       old_quantity, new_quantity
FROM compared WHERE old_quantity IS DISTINCT FROM new_quantity
