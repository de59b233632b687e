WITH measured AS (
    SELECT 'businesses' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                count(CASE WHEN len(COLUMNS(*)) = 0 THEN 1 END), max(len(COLUMNS(*)))]
        FROM (SELECT * EXCLUDE (line_no, latitude, longitude, stars, review_count, is_open) FROM businesses)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'businesses', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), 0, NULL]
        FROM (SELECT latitude, longitude, stars, review_count, is_open FROM businesses)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'reviews' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                count(CASE WHEN len(COLUMNS(*)) = 0 THEN 1 END), max(len(COLUMNS(*)))]
        FROM (SELECT * EXCLUDE (line_no, stars, useful, funny, cool) FROM reviews)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'reviews', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), 0, NULL]
        FROM (SELECT stars, useful, funny, cool FROM reviews)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'reviewers' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                count(CASE WHEN len(COLUMNS(*)) = 0 THEN 1 END), max(len(COLUMNS(*)))]
        FROM (SELECT * EXCLUDE (line_no, review_count, average_stars, fans) FROM reviewers)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'reviewers', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), 0, NULL]
        FROM (SELECT review_count, average_stars, fans FROM reviewers)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'tips' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                count(CASE WHEN len(COLUMNS(*)) = 0 THEN 1 END), max(len(COLUMNS(*)))]
        FROM (SELECT * EXCLUDE (line_no, likes) FROM tips)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'tips', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)), 0, NULL]
        FROM (SELECT likes FROM tips)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'checkins' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                count(CASE WHEN len(COLUMNS(*)) = 0 THEN 1 END), max(len(COLUMNS(*)))]
        FROM (SELECT * FROM checkins)
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS n_rows, value[1] - value[2] AS n_null, value[3] AS n_distinct,
       value[4] AS n_empty, value[5] AS max_length
FROM measured
