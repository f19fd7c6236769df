-- The five sets of each theme with the most owners.
WITH current_sets AS (
    SELECT * FROM set_drops
    WHERE set_num IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM set_drops)
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY row_id DESC) = 1
),
owned AS (
    SELECT DISTINCT profile_id, set_num FROM owned_facts WHERE profile_id IS NOT NULL AND set_num IS NOT NULL
)
SELECT theme_id, row_number() OVER (PARTITION BY theme_id ORDER BY count(*) DESC, set_num)::INT AS rank,
       set_num, name, count(*) AS n_owners
FROM current_sets JOIN owned USING (set_num)
WHERE theme_id IS NOT NULL
GROUP BY theme_id, set_num, name
QUALIFY rank <= 5
