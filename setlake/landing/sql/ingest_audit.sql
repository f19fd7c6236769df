-- Good and rejected records of every CSV and JSON file.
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
lines AS (
    SELECT path, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_good
    FROM (SELECT path, unnest(string_split(content, chr(10))) AS line FROM landing_files WHERE path LIKE '%.json')
    WHERE regexp_matches(line, '\S')
),
verdicts AS (
    SELECT path, is_good FROM records UNION ALL SELECT path, is_good FROM lines
)
SELECT path, count(*) FILTER (is_good) AS n_good, count(*) FILTER (NOT is_good) AS n_rejected,
       CASE WHEN bool_or(content IS NULL) THEN 'unreadable'
            WHEN n_good + n_rejected = 0 THEN 'empty'
            WHEN n_rejected = 0 THEN 'ok'
            WHEN n_good = 0 THEN 'rejected'
            ELSE 'partial' END AS status
FROM landing_files LEFT JOIN verdicts USING (path)
WHERE path LIKE '%.csv' OR path LIKE '%.json'
GROUP BY path
