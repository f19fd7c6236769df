-- The daily volume of distinct pages.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM owned_pages
)
SELECT drop_date, count(*) AS n_pages, count(*) FILTER (results IS NULL) AS n_failed,
       coalesce(sum(len(results)), 0)::BIGINT AS n_elements, count(DISTINCT user_id) AS n_owners
FROM pages GROUP BY drop_date
