-- The fact of every root after a load of each of its loadable days.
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
),
lines AS (
    SELECT path, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_good
    FROM (SELECT path, unnest(string_split(content, chr(10))) AS line FROM landing_files WHERE path LIKE '%.json')
    WHERE regexp_matches(line, '\S')
),
documents AS (
    SELECT path, try_cast(line AS JSON) AS document FROM lines WHERE is_good
),
profiles AS (
    SELECT root, drop_date, count(*) AS n_profiles, max(try_cast(document ->> 'user_id' AS BIGINT)) AS user_id
    FROM inputs JOIN documents USING (path) WHERE input = 'Users/Profile' GROUP BY ALL
),
days AS (
    SELECT root, drop_date, user_id,
           row_number() OVER (PARTITION BY root ORDER BY drop_date) > 1 AS is_daily,
           row_number() OVER (PARTITION BY root ORDER BY drop_date DESC) = 1 AS is_last
    FROM (SELECT root, drop_date FROM inputs GROUP BY ALL HAVING count(*) = 4)
    LEFT JOIN profiles USING (root, drop_date)
    WHERE coalesce(n_profiles, 0) <= 1
),
elements AS (
    SELECT root, drop_date, is_daily, unnest(document -> '$.results[*]') ->> '$.set.set_num' AS set_num
    FROM inputs JOIN documents USING (path) JOIN days USING (root, drop_date)
    WHERE input = 'Users/Sets'
)
SELECT root, set_num,
       (SELECT user_id FROM days d WHERE d.root = e.root AND d.is_last AND d.is_daily) AS Profile_ID,
       CASE WHEN is_daily THEN drop_date END AS Date,
       CASE WHEN is_daily THEN 0::DECIMAL(10, 2) END AS Price
FROM elements e
WHERE NOT EXISTS (
    SELECT 1 FROM elements b WHERE b.root = e.root AND b.set_num = e.set_num AND b.drop_date < e.drop_date
)
