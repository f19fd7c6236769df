-- Purchases and spending by theme, year and month, with subtotals.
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
bought AS (
    SELECT t.name AS theme, year(owned_date)::INT AS year, month(owned_date)::INT AS month, profile_id, price
    FROM owned_facts LEFT JOIN current_sets s USING (set_num) LEFT JOIN themes t ON t.id = s.theme_id
)
SELECT CASE grouping(theme, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'theme'
            ELSE 'total' END AS level,
       theme, year, month, count(*) AS n_rows, count(DISTINCT profile_id) AS n_owners,
       count(*) FILTER (price > 0) AS n_priced,
       coalesce(sum(price) FILTER (price > 0), 0)::DECIMAL(20, 2) AS spent
FROM bought GROUP BY ROLLUP (theme, year, month)
