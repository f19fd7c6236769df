-- Each owner's additions and running totals for every month since their first.
WITH bought AS (
    SELECT profile_id, date_trunc('month', owned_date)::DATE AS month_start, price FROM owned_facts
    WHERE profile_id IS NOT NULL AND owned_date IS NOT NULL
),
months AS (
    SELECT profile_id, unnest(
        generate_series(min(month_start), (SELECT max(month_start) FROM bought), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM bought GROUP BY profile_id
),
monthly AS (
    SELECT profile_id, month_start, count(bought.profile_id) AS n_added,
           coalesce(sum(price) FILTER (price > 0), 0)::DECIMAL(20, 2) AS spent
    FROM months LEFT JOIN bought USING (profile_id, month_start) GROUP BY ALL
)
SELECT *, sum(n_added) OVER so_far::BIGINT AS n_total, sum(spent) OVER so_far::DECIMAL(20, 2) AS spent_total
FROM monthly
WINDOW so_far AS (PARTITION BY profile_id ORDER BY month_start)
