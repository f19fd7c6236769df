-- Each theme's place, found by walking down from top themes and orphans.
WITH RECURSIVE themes AS (
    SELECT * FROM theme_drops
    WHERE id IS NOT NULL AND drop_date = (SELECT max(drop_date) FROM theme_drops)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
),
placed AS (
    SELECT id, parent_id IS NULL AS is_ok, id AS root_id, 0 AS depth, coalesce(name, '?') AS path
    FROM themes WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM themes)
    UNION ALL
    SELECT t.id, p.is_ok, p.root_id, p.depth + 1, p.path || ' > ' || coalesce(t.name, '?')
    FROM placed p JOIN themes t ON t.parent_id = p.id
)
SELECT id AS theme_id, CASE WHEN is_ok THEN 'ok' WHEN NOT is_ok THEN 'orphan' ELSE 'loop' END AS status,
       CASE WHEN is_ok THEN root_id END AS root_id, CASE WHEN is_ok THEN depth END AS depth,
       CASE WHEN is_ok THEN path END AS path
FROM themes LEFT JOIN placed USING (id)
