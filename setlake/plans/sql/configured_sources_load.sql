-- The rows of three feeds, each with the source, dataset and file that it was landed as.
SELECT 'Stock' AS source, 'InventoryParts' AS dataset, 'inventory_parts.csv' AS file_name, * FROM inventory_parts
UNION ALL BY NAME
SELECT 'Stock' AS source, 'BundleContents' AS dataset, 'bundles.csv' AS file_name, * FROM inventory_sets
UNION ALL BY NAME
SELECT 'Accounts' AS source, 'Profile' AS dataset, 'profile.json' AS file_name,
       fetch_id, user_id, username, home_region
FROM profile_drops WHERE drop_date = DATE '2025-01-02'
