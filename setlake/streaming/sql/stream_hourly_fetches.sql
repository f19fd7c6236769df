-- The volume of distinct pages by UTC hour.
WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM owned_pages
)
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
       count(*) AS n_pages, count(*) FILTER (results IS NULL) AS n_failed,
       coalesce(sum(len(results)), 0)::BIGINT AS n_elements,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS n_late
FROM pages GROUP BY hour_start
