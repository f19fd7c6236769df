-- Every file with the parts of its path, if that is well formed.
WITH files AS (
    SELECT *, parts[1] AS root, parts[2] AS source, parts[3] AS dataset, parts[-1] AS file_name,
           CASE WHEN len(parts) = 7 AND NOT list_contains(parts, '') AND parts[4] <> '0000'
                 AND regexp_full_match(array_to_string(parts[4:6], '/'), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
                THEN try_cast(array_to_string(parts[4:6], '-') AS DATE) END AS drop_date
    FROM (SELECT *, string_split(path, '/') AS parts FROM landing_files)
)
SELECT l.path, f.path IS NOT NULL AS is_valid, root, source, dataset, drop_date, file_name,
       CASE WHEN f.path IS NOT NULL
            THEN greatest(make_timestamp(epoch_us(f.modified_at))::DATE - drop_date, 0)::INT END AS days_late,
       l.size_bytes
FROM landing_files l LEFT JOIN files f ON f.path = l.path AND f.drop_date IS NOT NULL
