-- The facts with the numbers of their sets and owners in order of first appearance, or -1.
WITH sets AS (
    SELECT set_num, row_number() OVER (ORDER BY min(drop_date), set_num) AS number
    FROM set_drops WHERE set_num IS NOT NULL GROUP BY set_num
),
accounts AS (
    SELECT user_id, row_number() OVER (ORDER BY min(drop_date), user_id) AS number
    FROM profile_drops WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(s.number, -1) AS SetKey, coalesce(a.number, -1) AS ProfileKey,
       coalesce(strftime(owned_date, '%Y%m%d')::INT, -1) AS DateKey, f.*
FROM owned_facts f LEFT JOIN sets s ON s.set_num = f.set_num LEFT JOIN accounts a ON a.user_id = f.profile_id
