-- Each run of an account's fetches with equal username and region.
WITH fetches AS (
    SELECT * FROM profile_drops WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, fetched_at ORDER BY fetch_id DESC) = 1
),
starts AS (
    SELECT * FROM fetches
    WINDOW in_time AS (PARTITION BY user_id ORDER BY fetched_at)
    QUALIFY row_number() OVER in_time = 1
         OR username IS DISTINCT FROM lag(username) OVER in_time
         OR home_region IS DISTINCT FROM lag(home_region) OVER in_time
)
SELECT user_id, fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current, username, home_region
FROM starts
WINDOW in_time AS (PARTITION BY user_id ORDER BY fetched_at)
