-- The calendar, widened to every fact date.
WITH bounds AS (
    SELECT least(DATE '2024-12-01', min(owned_date)) AS first_day,
           greatest(DATE '2025-12-31', max(owned_date)) AS last_day
    FROM owned_facts
)
SELECT d::DATE AS Date, month(d)::INT AS Month, day(d)::INT AS Day, year(d)::INT AS Year
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM bounds)
