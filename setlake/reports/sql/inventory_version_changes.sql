-- The items whose quantity differs between successive inventories of a set.
WITH successions AS (
    SELECT set_num, id, lag(id) OVER (PARTITION BY set_num ORDER BY version_no NULLS FIRST, id) AS previous_id
    FROM inventories WHERE set_num IS NOT NULL QUALIFY previous_id IS NOT NULL
),
items AS (
    SELECT inventory_id, CASE WHEN is_spare THEN 'spare' ELSE 'part' END AS kind, part_num AS item_num, color_id,
           coalesce(quantity, 0) AS quantity
    FROM inventory_parts
    UNION ALL SELECT inventory_id, 'set', set_num, NULL, coalesce(quantity, 1) FROM inventory_sets
),
sides AS (
    SELECT *, quantity AS old, 0 AS new FROM successions JOIN items ON inventory_id = previous_id
    UNION ALL SELECT *, 0, quantity FROM successions JOIN items ON inventory_id = id
)
SELECT set_num, id AS inventory_id, previous_id, kind, item_num, color_id,
       sum(old)::BIGINT AS old_quantity, sum(new)::BIGINT AS new_quantity
FROM sides WHERE item_num IS NOT NULL
GROUP BY set_num, id, previous_id, kind, item_num, color_id
HAVING sum(old) <> sum(new)
