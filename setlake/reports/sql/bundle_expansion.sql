-- Every set inside every bundle, by listing each path up to its first repeated set.
WITH RECURSIVE current_inventories AS (
    SELECT * FROM inventories
    WHERE set_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY version_no DESC NULLS LAST, id DESC) = 1
),
links AS (
    SELECT i.set_num AS outer_set, s.set_num AS inner_set, coalesce(s.quantity, 1)::HUGEINT AS quantity
    FROM current_inventories i JOIN inventory_sets s ON s.inventory_id = i.id WHERE s.set_num IS NOT NULL
),
paths AS (
    SELECT outer_set AS bundle_num, inner_set AS set_num, [outer_set] AS passed, quantity AS copies FROM links
    UNION ALL
    SELECT p.bundle_num, l.inner_set, list_append(p.passed, p.set_num), p.copies * l.quantity
    FROM paths p JOIN links l ON l.outer_set = p.set_num WHERE NOT list_contains(p.passed, p.set_num)
),
bundles AS (
    SELECT bundle_num, bool_or(list_contains(passed, set_num)) AS has_loop FROM paths GROUP BY bundle_num
)
SELECT bundle_num, set_num, min(len(passed))::INT AS depth,
       sum(copies) FILTER (NOT has_loop)::BIGINT AS copies, has_loop
FROM paths JOIN bundles USING (bundle_num) GROUP BY bundle_num, set_num, has_loop
