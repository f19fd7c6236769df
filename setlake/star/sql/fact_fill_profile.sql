-- Every fact credited to the latest owner.
SELECT set_num,
       (SELECT user_id FROM owner_profile ORDER BY drop_date DESC LIMIT 1) AS Profile_ID,
       owned_date AS Date, price AS Price
FROM owned_facts
