-- The fact after each owner's last valid entry for each set is applied.
WITH winners AS (
    SELECT * FROM price_entries
    WHERE user_id IS NOT NULL AND set_num IS NOT NULL AND (price IS NULL OR price >= 0)
    QUALIFY row_number() OVER (PARTITION BY user_id, set_num ORDER BY entered_at DESC, entry_id DESC) = 1
)
SELECT coalesce(f.set_num, w.set_num) AS set_num, coalesce(f.profile_id, w.user_id) AS Profile_ID,
       coalesce(w.purchase_date, f.owned_date) AS Date, coalesce(w.price, f.price) AS Price
FROM owned_facts f FULL JOIN winners w ON w.user_id = f.profile_id AND w.set_num = f.set_num
