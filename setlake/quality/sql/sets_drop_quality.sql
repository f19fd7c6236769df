-- The faults of each catalog drop.
WITH checked AS (
    SELECT *, count(*) OVER same_key AS n_lines,
           count(DISTINCT (name, year, theme_id, num_parts, img_url)) OVER same_key AS n_variants,
           (SELECT count(*) FROM theme_drops t WHERE t.drop_date = s.drop_date AND t.id = s.theme_id) AS n_themes
    FROM set_drops s
    WINDOW same_key AS (PARTITION BY drop_date, set_num)
)
SELECT drop_date, count(*) AS n_rows,
       count(*) FILTER (set_num IS NULL) AS n_null_keys,
       count(DISTINCT set_num) FILTER (n_lines > 1) AS n_repeated_keys,
       count(DISTINCT set_num) FILTER (n_variants > 1) AS n_conflicting_keys,
       count(*) FILTER (theme_id IS NULL) AS n_no_theme,
       count(*) FILTER (theme_id IS NOT NULL AND n_themes = 0) AS n_unknown_theme,
       count(*) FILTER (n_themes > 1) AS n_fan_out,
       count(*) FILTER (year < 1 OR num_parts < 0) AS n_bad_numbers
FROM checked GROUP BY drop_date
