-- The CSV files whose header differs from their predecessor's.
WITH files AS (
    SELECT *, parts[1] AS root, parts[2] AS source, parts[3] AS dataset, parts[-1] AS file_name,
           CASE WHEN len(parts) = 7 AND NOT list_contains(parts, '') AND parts[4] <> '0000'
                 AND regexp_full_match(array_to_string(parts[4:6], '/'), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN try_cast(array_to_string(parts[4:6], '-') AS DATE) END AS drop_date
    FROM (SELECT *, string_split(path, '/') AS parts FROM landing_files)
),
headers AS (
    SELECT *, string_split(list_filter(
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda line: line <> ''
    )[1], ',') AS names
    FROM files WHERE drop_date IS NOT NULL AND path LIKE '%.csv'
),
compared AS (
    SELECT path, names, lag(names) OVER series AS earlier, lag(drop_date) OVER series AS previous_date
    FROM headers WHERE names IS NOT NULL
    WINDOW series AS (PARTITION BY root, source, dataset, file_name ORDER BY drop_date)
)
SELECT path, previous_date,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN earlier])), ','), '')
           AS added,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN earlier IF n NOT IN names])), ','), '')
           AS removed,
       list_filter(names, lambda n, i: n IN earlier AND list_position(names, n) = i)
           <> list_filter(earlier, lambda n, i: n IN names AND list_position(earlier, n) = i) AS reordered
FROM compared WHERE earlier IS NOT NULL AND names <> earlier
