-- The differences between successive catalog drops.
WITH lines AS (
    SELECT * FROM set_drops WHERE set_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY drop_date, set_num ORDER BY row_id DESC) = 1
),
drops AS (
    SELECT drop_date, row_number() OVER in_order AS place,
           lag(drop_date) OVER in_order AS previous_date, lead(drop_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT drop_date FROM set_drops)
    WINDOW in_order AS (ORDER BY drop_date)
),
newer AS (
    SELECT * FROM lines JOIN drops USING (drop_date) WHERE previous_date IS NOT NULL
),
older AS (
    SELECT * FROM lines JOIN drops USING (drop_date) WHERE next_date IS NOT NULL
),
compared AS (
    SELECT coalesce(n.drop_date, o.next_date) AS drop_date, coalesce(n.set_num, o.set_num) AS set_num,
           CASE WHEN o.set_num IS NULL THEN 'added' WHEN n.set_num IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
               CASE WHEN n.year IS DISTINCT FROM o.year THEN 'year' END,
               CASE WHEN n.theme_id IS DISTINCT FROM o.theme_id THEN 'theme_id' END,
               CASE WHEN n.num_parts IS DISTINCT FROM o.num_parts THEN 'num_parts' END,
               CASE WHEN n.img_url IS DISTINCT FROM o.img_url THEN 'img_url' END
           ) AS differing
    FROM newer n FULL JOIN older o ON o.set_num = n.set_num AND o.next_date = n.drop_date
)
SELECT drop_date, set_num, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared WHERE change <> 'changed' OR differing <> ''
