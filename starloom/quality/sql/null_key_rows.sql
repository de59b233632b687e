SELECT 'businesses' AS table_name, count(*) AS null_key_rows FROM businesses WHERE business_id IS NULL
UNION ALL SELECT 'reviews' AS table_name, count(*) AS null_key_rows FROM reviews WHERE review_id IS NULL
UNION ALL SELECT 'reviewers' AS table_name, count(*) AS null_key_rows FROM reviewers WHERE user_id IS NULL
UNION ALL SELECT 'tips' AS table_name, count(*) AS null_key_rows FROM tips WHERE user_id IS NULL OR business_id IS NULL
UNION ALL SELECT 'checkins' AS table_name, count(*) AS null_key_rows FROM checkins WHERE business_id IS NULL
