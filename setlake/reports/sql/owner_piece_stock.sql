-- The pieces that each owner's sets hold.
WITH current_inventories AS (
    SELECT * FROM inventories
    WHERE set_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY version_no DESC NULLS LAST, id DESC) = 1
),
pieces AS (
    SELECT f.profile_id, p.part_num, p.color_id, p.quantity
    FROM owned_facts f JOIN current_inventories i USING (set_num) JOIN inventory_parts p ON p.inventory_id = i.id
    WHERE f.profile_id IS NOT NULL AND p.part_num IS NOT NULL AND p.quantity > 0
),
commonest AS (
    SELECT profile_id, part_num AS top_part_num, sum(quantity)::BIGINT AS top_quantity
    FROM pieces GROUP BY profile_id, part_num
    QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY sum(quantity) DESC, part_num) = 1
)
SELECT profile_id, sum(quantity)::BIGINT AS n_pieces, count(DISTINCT (part_num, color_id)) AS n_kinds,
       top_part_num, top_quantity
FROM pieces JOIN commonest USING (profile_id) GROUP BY ALL
