-- The facts whose price is twenty times above or below the lower median of their set's prices.
SELECT set_num, profile_id, owned_date, price,
       quantile_disc(price, 0.5) OVER (PARTITION BY set_num) AS median_price,
       count(*) OVER (PARTITION BY set_num) AS n_prices
FROM owned_facts
WHERE set_num IS NOT NULL AND price > 0
QUALIFY n_prices >= 3 AND (price >= 20 * median_price OR 20 * price <= median_price)
