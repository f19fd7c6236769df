-- Each distinct page with each distinct profile of its owner and day.
SELECT DISTINCT page_id, fetch_id, user_id, drop_date, username, len(results)::INT AS n_elements
FROM owned_pages JOIN profile_drops USING (user_id, drop_date)
