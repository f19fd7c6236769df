-- The Profile dimension of the latest drop.
SELECT user_id FROM profile_drops WHERE drop_date = (SELECT max(drop_date) FROM profile_drops)
