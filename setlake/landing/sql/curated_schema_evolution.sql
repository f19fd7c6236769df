-- The columns of each CSV dataset over all its files, with their narrowest types.
WITH files AS (
    SELECT *, parts[1] AS root, parts[2] AS source, parts[3] AS dataset, parts[-1] AS file_name,
           CASE WHEN len(parts) = 7 AND NOT list_contains(parts, '') AND parts[4] <> '0000'
                 AND regexp_full_match(array_to_string(parts[4:6], '/'), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN try_cast(array_to_string(parts[4:6], '-') AS DATE) END AS drop_date
    FROM (SELECT *, string_split(path, '/') AS parts FROM landing_files)
),
chosen AS (
    SELECT * FROM files WHERE drop_date IS NOT NULL AND source = 'Catalog'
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
names AS (
    SELECT dataset, column_name, min(drop_date) AS first_date
    FROM (SELECT dataset, drop_date, unnest(header) AS column_name FROM headers JOIN chosen USING (path))
    GROUP BY ALL
),
cells AS (
    SELECT names.*, is_good, nullif(fields[list_position(header, column_name)], '') AS text
    FROM names
    LEFT JOIN (SELECT dataset, records.* FROM records JOIN chosen USING (path) WHERE is_good) USING (dataset)
)
SELECT dataset, column_name,
       CASE WHEN bool_and(regexp_full_match(text, '-?[0-9]+')
                          AND try_cast(text AS INT) IS NOT NULL) FILTER (text IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+')
                          AND try_cast(text AS BIGINT) IS NOT NULL) FILTER (text IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_cast(text AS DATE) IS NOT NULL) THEN 'date'
            ELSE 'string' END AS column_type,
       first_date, count(is_good) AS n_rows, count(text) AS n_values
FROM cells GROUP BY dataset, column_name, first_date
