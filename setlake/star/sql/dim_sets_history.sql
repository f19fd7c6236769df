-- Each run of successive drops that hold a set with equal values.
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
runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY set_num, name, year, theme_id, num_parts, img_url ORDER BY place
    ) AS run
    FROM lines JOIN drops USING (drop_date)
)
SELECT set_num, min(drop_date) AS valid_from, last(next_date ORDER BY place) AS valid_to,
       valid_to IS NULL AS is_current, name, year, theme_id, num_parts, img_url
FROM runs GROUP BY set_num, name, year, theme_id, num_parts, img_url, run
