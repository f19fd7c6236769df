-- Whether each file's whole text equals its predecessor's.
WITH files AS (
    SELECT *, parts[1] AS root, parts[2] AS source, parts[3] AS dataset, parts[-1] AS file_name,
           CASE WHEN len(parts) = 7 AND NOT list_contains(parts, '') AND parts[4] <> '0000'
                 AND regexp_full_match(array_to_string(parts[4:6], '/'), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN try_cast(array_to_string(parts[4:6], '-') AS DATE) END AS drop_date
    FROM (SELECT *, string_split(path, '/') AS parts FROM landing_files)
),
compared AS (
    SELECT *, lag(drop_date) OVER series AS previous_date,
           coalesce(content = lag(content) OVER series, false) AS unchanged
    FROM files WHERE drop_date IS NOT NULL AND (path LIKE '%.csv' OR path LIKE '%.json')
    WINDOW series AS (PARTITION BY root, source, dataset, file_name ORDER BY drop_date)
)
SELECT path, previous_date, unchanged, max(drop_date) FILTER (NOT unchanged) OVER series AS same_since
FROM compared
WINDOW series AS (PARTITION BY root, source, dataset, file_name ORDER BY drop_date)
