-- Each fact with its set, theme, owner and calendar fields.
WITH current_sets AS (
    SELECT * FROM set_drops
    WHERE set_num IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM set_drops)
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY row_id DESC) = 1
),
themes AS (
    SELECT * FROM theme_drops
    WHERE id IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM theme_drops)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
),
profiles AS (
    SELECT * FROM profile_drops
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY drop_date DESC, fetched_at DESC, fetch_id DESC) = 1
)
SELECT f.set_num, f.profile_id AS Profile_ID, f.owned_date AS Date, f.price AS Price,
       s.name AS SetName, s.year AS CreationYear, s.num_parts AS NumberOfParts, t.name AS Theme,
       p.username, p.home_region, year(f.owned_date)::INT AS Year, month(f.owned_date)::INT AS Month
FROM owned_facts f
LEFT JOIN current_sets s ON s.set_num = f.set_num
LEFT JOIN themes t ON t.id = s.theme_id
LEFT JOIN profiles p ON p.user_id = f.profile_id
