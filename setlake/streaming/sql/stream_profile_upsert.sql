-- Each account's most recent profile.
WITH profiles AS (
    SELECT *, min(drop_date) OVER (PARTITION BY user_id) AS first_seen FROM profile_drops
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY drop_date DESC, fetched_at DESC, fetch_id DESC) = 1
)
SELECT user_id, username, home_region, fetched_at, first_seen, drop_date AS last_seen FROM profiles
