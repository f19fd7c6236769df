-- Each owner and set with the newest catalog line dated by its first listing.
WITH elements AS (
    SELECT page_id, drop_date, user_id, element.set.set_num AS set_num, element.set.name AS name
    FROM (SELECT page_id, drop_date, user_id, unnest(results) AS element FROM owned_pages)
),
pairs AS (
    SELECT user_id, set_num, min(drop_date) AS first_seen FROM elements
    WHERE user_id IS NOT NULL AND set_num IS NOT NULL GROUP BY ALL
)
SELECT p.user_id, p.set_num, p.first_seen, s.drop_date AS catalog_date, s.name, s.theme_id, s.num_parts
FROM pairs p LEFT JOIN set_drops s ON s.set_num = p.set_num AND s.drop_date <= p.first_seen
QUALIFY row_number() OVER (PARTITION BY p.user_id, p.set_num ORDER BY s.drop_date DESC, s.row_id DESC) = 1
