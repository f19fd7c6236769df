-- Each owner's share of each theme and the newest set they lack, by brute force.
WITH current_sets AS (
    SELECT * FROM set_drops
    WHERE set_num IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM set_drops)
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY row_id DESC) = 1
),
owned AS (
    SELECT DISTINCT profile_id, set_num FROM owned_facts WHERE profile_id IS NOT NULL AND set_num IS NOT NULL
),
checklist AS (
    SELECT c.profile_id, c.theme_id, s.set_num, s.year, o.set_num IS NOT NULL AS is_owned
    FROM (SELECT DISTINCT profile_id, theme_id FROM owned JOIN current_sets USING (set_num)) c
    JOIN current_sets s ON s.theme_id = c.theme_id
    LEFT JOIN owned o ON o.profile_id = c.profile_id AND o.set_num = s.set_num
)
SELECT profile_id, theme_id, count(*) FILTER (is_owned) AS n_owned, count(*) AS n_in_theme,
       n_owned / n_in_theme AS share,
       first(set_num ORDER BY year DESC NULLS LAST, set_num) FILTER (NOT is_owned) AS next_set_num
FROM checklist GROUP BY profile_id, theme_id
