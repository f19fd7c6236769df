-- The figures of each theme together with all themes below it.
WITH RECURSIVE themes AS (
    SELECT * FROM theme_drops
    WHERE id IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM theme_drops)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
),
current_sets AS (
    SELECT * FROM set_drops
    WHERE set_num IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM set_drops)
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY row_id DESC) = 1
),
subtrees AS (
    SELECT id AS top_id, id FROM themes
    UNION
    SELECT b.top_id, t.id FROM subtrees b JOIN themes t ON t.parent_id = b.id
)
SELECT b.top_id AS theme_id, count(DISTINCT b.id) AS n_themes, count(DISTINCT s.set_num) AS n_sets,
       count(f.set_num) AS n_rows, count(DISTINCT f.profile_id) AS n_owners,
       coalesce(sum(price) FILTER (price > 0), 0)::DECIMAL(20, 2) AS spent
FROM subtrees b
LEFT JOIN current_sets s ON s.theme_id = b.id
LEFT JOIN owned_facts f ON f.set_num = s.set_num
GROUP BY b.top_id
