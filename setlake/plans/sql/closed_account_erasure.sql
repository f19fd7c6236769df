-- Each table's rows per account, before and after erasing the accounts that the last three drops lack.
WITH recent AS (
    SELECT DISTINCT drop_date FROM profile_drops ORDER BY drop_date DESC LIMIT 3
),
closed AS (
    SELECT user_id FROM profile_drops WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM profile_drops SEMI JOIN recent USING (drop_date)
),
personal AS (
    SELECT 'profile_drops' AS table_name, user_id FROM profile_drops
    UNION ALL SELECT 'owned_pages', user_id FROM owned_pages
    UNION ALL SELECT 'price_entries', user_id FROM price_entries
    UNION ALL SELECT 'owned_facts', profile_id FROM owned_facts
)
SELECT table_name, p.user_id, count(*) AS n_before, count(*) FILTER (c.user_id IS NULL) AS n_after
FROM personal p LEFT JOIN closed c ON c.user_id = p.user_id
GROUP BY table_name, p.user_id
