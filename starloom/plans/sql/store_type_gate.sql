WITH mapped AS (
    SELECT table_name, column_name, ordinal_position::INT AS position, len(string_split(data_type, '[]')) - 1 AS depth,
           repeat('set<', depth)
               || MAP {'VARCHAR': 'varchar', 'INTEGER': 'int', 'BIGINT': 'bigint', 'DOUBLE': 'double'}[rtrim(data_type, '[]')]
               || repeat('>', depth) AS store_type
    FROM information_schema.columns
    WHERE table_name IN ('businesses', 'reviews', 'reviewers', 'tips', 'checkins', 'businesses_next', 'review_feed')
)
SELECT * EXCLUDE (depth), bool_and(store_type IS NOT NULL) OVER (PARTITION BY table_name) AS table_accepted FROM mapped
