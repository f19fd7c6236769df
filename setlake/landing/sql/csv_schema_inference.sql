-- The first type that fits all values of each CSV column.
WITH split_files AS (
    SELECT path, regexp_extract_all(
        regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])*(?:\n|$)'
    ) AS texts
    FROM landing_files WHERE path LIKE '%.csv'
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
header_names AS (
    SELECT path, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name FROM headers
),
cells AS (
    SELECT path, generate_subscripts(fields, 1) AS position, nullif(unnest(fields), '') AS text
    FROM records WHERE is_good
)
SELECT c.path, c.position, column_name,
       CASE WHEN bool_and(regexp_full_match(text, '-?[0-9]+')
                          AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+')
                          AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_cast(text AS DATE) IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(text) AS n_values
FROM header_names c LEFT JOIN cells v ON v.path = c.path AND v.position = c.position AND v.text IS NOT NULL
GROUP BY c.path, c.position, column_name
