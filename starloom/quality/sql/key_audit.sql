WITH record AS (
    SELECT 'businesses' AS table_name, [business_id] AS key, count(*) AS n, count(DISTINCT t) AS variants
    FROM (SELECT * EXCLUDE (line_no) FROM businesses) t GROUP BY key
    UNION ALL SELECT 'reviews' AS table_name, [review_id] AS key, count(*) AS n, count(DISTINCT t) AS variants
    FROM (SELECT * EXCLUDE (line_no) FROM reviews) t GROUP BY key
    UNION ALL SELECT 'reviewers' AS table_name, [user_id] AS key, count(*) AS n, count(DISTINCT t) AS variants
    FROM (SELECT * EXCLUDE (line_no) FROM reviewers) t GROUP BY key
    UNION ALL SELECT 'tips' AS table_name, [user_id, business_id] AS key, count(*) AS n, count(DISTINCT t) AS variants
    FROM (SELECT * EXCLUDE (line_no) FROM tips) t GROUP BY key
    UNION ALL SELECT 'checkins' AS table_name, [business_id] AS key, count(*) AS n, count(DISTINCT t) AS variants
    FROM (SELECT * FROM checkins) t GROUP BY key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (keyed) AS n_keys, count(*) FILTER (keyed AND n > 1) AS repeated_keys,
       count(*) FILTER (keyed AND variants > 1) AS conflicting_keys, coalesce(max(n) FILTER (keyed), 0) AS max_rows_per_key
FROM (SELECT unnest(['businesses', 'reviews', 'reviewers', 'tips', 'checkins']) AS table_name)
LEFT JOIN (SELECT *, list_count(key) = len(key) AS keyed FROM record) USING (table_name) GROUP BY table_name
