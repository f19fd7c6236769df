-- Size, pieces, spending and favorite theme of each owner's collection.
WITH current_sets AS (
    SELECT * FROM set_drops
    WHERE set_num IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM set_drops)
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY row_id DESC) = 1
),
bought AS (
    SELECT f.*, s.theme_id, s.num_parts FROM owned_facts f LEFT JOIN current_sets s USING (set_num)
    WHERE profile_id IS NOT NULL
),
favorites AS (
    SELECT profile_id, theme_id AS top_theme_id FROM bought WHERE theme_id IS NOT NULL
    GROUP BY profile_id, theme_id
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY count(*) DESC, theme_id) = 1
)
SELECT profile_id, count(*) AS n_rows, count(DISTINCT set_num) AS n_sets,
       coalesce(sum(num_parts) FILTER (num_parts > 0), 0)::BIGINT AS n_pieces,
       coalesce(sum(price) FILTER (price > 0), 0)::DECIMAL(20, 2) AS spent,
       min(owned_date) AS first_date, max(owned_date) AS last_date, top_theme_id
FROM bought LEFT JOIN favorites USING (profile_id)
GROUP BY profile_id, top_theme_id
