WITH size AS (
    SELECT 'business' AS table_name, count(*) AS n, count(*) FILTER (keyed) AS n_keyed,
           count(DISTINCT (business_id)) FILTER (keyed) AS n_keys
    FROM (SELECT *, business_id IS NOT NULL AS keyed FROM businesses)
    UNION ALL
    SELECT 'review' AS table_name, count(*) AS n, count(*) FILTER (keyed) AS n_keyed,
           count(DISTINCT (review_id)) FILTER (keyed) AS n_keys
    FROM (SELECT *, review_id IS NOT NULL AS keyed FROM reviews)
    UNION ALL
    SELECT 'user' AS table_name, count(*) AS n, count(*) FILTER (keyed) AS n_keyed,
           count(DISTINCT (user_id)) FILTER (keyed) AS n_keys
    FROM (SELECT *, user_id IS NOT NULL AS keyed FROM reviewers)
    UNION ALL
    SELECT 'tip' AS table_name, count(*) AS n, count(*) FILTER (keyed) AS n_keyed,
           count(DISTINCT (user_id, business_id)) FILTER (keyed) AS n_keys
    FROM (SELECT *, user_id IS NOT NULL AND business_id IS NOT NULL AS keyed FROM tips)
    UNION ALL
    SELECT 'checkin' AS table_name, count(*) AS n, count(*) FILTER (keyed) AS n_keyed,
           count(DISTINCT (business_id)) FILTER (keyed) AS n_keys
    FROM (SELECT *, business_id IS NOT NULL AS keyed FROM checkins)
)
SELECT 'file' AS storage, table_name, n AS n_rows, n_keys FROM size
UNION ALL SELECT 'table', table_name, CASE WHEN table_name = 'checkin' THEN n_keyed ELSE n_keys END, n_keys FROM size
