-- Each set's declared and counted pieces.
WITH current_sets AS (
    SELECT * FROM set_drops
    WHERE set_num IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM set_drops)
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY row_id DESC) = 1
),
current_inventories AS (
    SELECT * FROM inventories
    WHERE set_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY version_no DESC NULLS LAST, id DESC) = 1
),
compared AS (
    SELECT s.set_num, i.id AS inventory_id, s.num_parts AS declared,
           CASE WHEN i.id IS NOT NULL THEN (
               SELECT coalesce(sum(quantity), 0)::BIGINT FROM inventory_parts p
               WHERE p.inventory_id = i.id AND is_spare IS NOT TRUE
           ) END AS counted
    FROM current_sets s LEFT JOIN current_inventories i USING (set_num)
)
SELECT *, CASE WHEN inventory_id IS NULL THEN 'no_inventory' WHEN declared IS NULL THEN 'undeclared'
               WHEN declared = counted THEN 'match' ELSE 'mismatch' END AS status
FROM compared
