-- Calls, pages and elements of each day's fetch of each list.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM owned_pages
),
kept AS (
    SELECT * FROM pages WHERE results IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_id, drop_date, page_no ORDER BY page_id DESC) = 1
)
SELECT p.list_id, p.drop_date, count(*) AS n_calls, count(*) FILTER (p.results IS NULL) AS n_failed,
       count(k.page_id) AS n_pages, coalesce(sum(len(k.results)), 0)::BIGINT AS n_elements,
       max(k.total_count) AS expected, coalesce(n_elements = expected, false) AS is_complete
FROM pages p LEFT JOIN kept k ON k.page_id = p.page_id
GROUP BY p.list_id, p.drop_date
