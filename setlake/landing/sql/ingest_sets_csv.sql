-- The well-formed records of every set catalog file, typed by header name.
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
named AS (
    SELECT path,
           nullif(fields[list_position(header, 'set_num')], '') AS set_num,
           nullif(fields[list_position(header, 'name')], '') AS name,
           nullif(fields[list_position(header, 'year')], '') AS year,
           nullif(fields[list_position(header, 'theme_id')], '') AS theme_id,
           nullif(fields[list_position(header, 'num_parts')], '') AS num_parts,
           nullif(fields[list_position(header, 'img_url')], '') AS img_url
    FROM records
    WHERE is_good AND regexp_full_match(path, '[^/]*/Catalog/Sets/[^/]*/[^/]*/[^/]*/sets\.csv')
)
SELECT path, set_num, name,
       try_cast(regexp_extract(year, '^-?[0-9]+$') AS INT) AS year,
       try_cast(regexp_extract(theme_id, '^-?[0-9]+$') AS BIGINT) AS theme_id,
       try_cast(regexp_extract(num_parts, '^-?[0-9]+$') AS INT) AS num_parts,
       img_url
FROM named
