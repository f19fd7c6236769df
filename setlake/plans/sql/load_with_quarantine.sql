-- Each root's star from its earliest day with all four inputs, and the paths of its malformed records.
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
chosen AS (
    SELECT * FROM (SELECT * FROM inputs QUALIFY count(*) OVER (PARTITION BY root, drop_date) = 4)
    QUALIFY drop_date = min(drop_date) OVER (PARTITION BY root)
),
split_files AS (
    SELECT path, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*(?:\n|$)'
    ) AS texts
    FROM chosen WHERE path LIKE '%.csv'
),
texts AS (
    SELECT path, generate_subscripts(texts, 1) AS place, regexp_replace(unnest(texts), '\r?\n$', '') AS text
    FROM split_files
),
parsed AS (
    SELECT path, place, list_transform(
        regexp_extract_all(text || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM texts WHERE text <> ''
),
headers AS (
    SELECT path, arg_min(fields, place) AS header FROM parsed GROUP BY path
),
records AS (
    SELECT path, header, fields, len(fields) = len(header) AS is_good
    FROM parsed JOIN headers USING (path) WHERE fields <> header
),
named AS (
    SELECT root, input,
           nullif(fields[list_position(header, 'set_num')], '') AS set_num,
           nullif(fields[list_position(header, 'name')], '') AS name,
           nullif(fields[list_position(header, 'img_url')], '') AS img_url,
           try_cast(regexp_extract(fields[list_position(header, 'year')], '^-?[0-9]+$') AS INT) AS year,
           try_cast(regexp_extract(fields[list_position(header, 'num_parts')], '^-?[0-9]+$') AS INT) AS num_parts,
           try_cast(regexp_extract(fields[list_position(header, 'theme_id')], '^-?[0-9]+$') AS BIGINT) AS theme_id,
           try_cast(regexp_extract(fields[list_position(header, 'id')], '^-?[0-9]+$') AS BIGINT) AS id
    FROM records JOIN chosen USING (path) WHERE is_good
),
lines AS (
    SELECT root, input, path, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT' THEN line END AS document
    FROM (
        SELECT root, input, path, unnest(string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10))) AS line
        FROM chosen WHERE path LIKE '%.json'
    )
    WHERE regexp_matches(line, '\S')
)
SELECT s.root, 'Sets' AS table_name, s.set_num AS SetNumber, s.name AS SetName, s.year AS CreationYear,
       s.num_parts AS NumberOfParts, t.name AS Theme, s.img_url AS ImageURL
FROM named s LEFT JOIN (FROM named WHERE input = 'Catalog/Themes') t ON t.root = s.root AND t.id = s.theme_id
WHERE s.input = 'Catalog/Sets'
UNION ALL BY NAME
SELECT root, 'Profile' AS table_name, try_cast(document ->> 'user_id' AS BIGINT) AS user_id
FROM lines WHERE input = 'Users/Profile' AND document IS NOT NULL
UNION ALL BY NAME
SELECT root, 'OwnedSets' AS table_name, unnest(document -> '$.results[*]') ->> '$.set.set_num' AS set_num
FROM lines WHERE input = 'Users/Sets'
UNION ALL BY NAME
SELECT root, 'Quarantine' AS table_name, path FROM records JOIN chosen USING (path) WHERE NOT is_good
UNION ALL BY NAME
SELECT root, 'Quarantine' AS table_name, path FROM lines WHERE document IS NULL
