-- The sets that each owner lacks but has all pieces for, found by trying every piece that the two share.
WITH pieces AS (
    SELECT set_num, part_num, quantity, is_spare
    FROM (
        SELECT * FROM inventories WHERE set_num IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY version_no DESC NULLS LAST, id DESC) = 1
    ) JOIN inventory_parts ON inventory_id = id
    WHERE part_num IS NOT NULL AND quantity > 0
),
stock AS (
    SELECT profile_id, part_num, sum(quantity) AS held FROM owned_facts JOIN pieces USING (set_num)
    WHERE profile_id IS NOT NULL GROUP BY ALL
),
needs AS (
    SELECT set_num, part_num, sum(quantity) AS needed, sum(sum(quantity)) OVER (PARTITION BY set_num) AS n_pieces
    FROM pieces WHERE is_spare IS NOT TRUE GROUP BY set_num, part_num
),
covered AS (
    SELECT profile_id, set_num, n_pieces FROM stock JOIN needs USING (part_num) WHERE held >= needed
    GROUP BY ALL HAVING sum(needed) = n_pieces
)
SELECT profile_id, count(*) AS n_buildable, first(set_num ORDER BY n_pieces DESC, set_num) AS best_set_num,
       max(n_pieces)::BIGINT AS best_pieces
FROM covered ANTI JOIN owned_facts USING (profile_id, set_num)
GROUP BY profile_id
