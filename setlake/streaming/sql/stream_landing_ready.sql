-- The inputs that each root's days have and lack.
WITH files AS (
    SELECT *, parts[1] AS root, parts[2] AS source, parts[3] AS dataset, parts[-1] AS file_name,
           CASE WHEN len(parts) = 7 AND NOT list_contains(parts, '') AND parts[4] <> '0000'
                 AND regexp_full_match(array_to_string(parts[4:6], '/'), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN try_cast(array_to_string(parts[4:6], '-') AS DATE) END AS drop_date
    FROM (SELECT *, string_split(path, '/') AS parts FROM landing_files)
),
inputs AS (
    SELECT *, source || '/' || dataset AS input FROM files
    WHERE drop_date IS NOT NULL AND source || '/' || dataset || '/' || file_name IN (
        'Catalog/Sets/sets.csv', 'Catalog/Themes/themes.csv', 'Users/Profile/profile.json', 'Users/Sets/sets.json'
    )
)
SELECT root, drop_date, count(*)::INT AS n_inputs,
       concat_ws(',',
           CASE WHEN NOT bool_or(input = 'Catalog/Sets') THEN 'Catalog/Sets' END,
           CASE WHEN NOT bool_or(input = 'Catalog/Themes') THEN 'Catalog/Themes' END,
           CASE WHEN NOT bool_or(input = 'Users/Profile') THEN 'Users/Profile' END,
           CASE WHEN NOT bool_or(input = 'Users/Sets') THEN 'Users/Sets' END
       ) AS missing,
       CASE WHEN count(*) = 4 THEN make_timestamp(epoch_us(max(modified_at))) END AS ready_at
FROM inputs GROUP BY root, drop_date
