WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS record
    FROM staged_lines
), typed AS (
    SELECT *, CASE WHEN json_type(record, 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN try_cast(record ->> 'stars' AS DOUBLE) END AS stars,
           CASE WHEN json_type(record, 'useful') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> 'useful' AS BIGINT) END AS useful
    FROM parsed WHERE file_name = 'review.json' AND NOT regexp_full_match(line, '[ \t]*')
)
SELECT line_no,
       CASE WHEN record IS NULL THEN 'corrupt'
            WHEN stars IS NULL AND (record ->> 'stars') IS NOT NULL THEN 'mistyped'
            WHEN useful IS NULL AND (record ->> 'useful') IS NOT NULL THEN 'mistyped'
            ELSE 'ok' END AS status,
       record ->> 'review_id' AS review_id, record ->> 'user_id' AS user_id, record ->> 'business_id' AS business_id,
       record ->> 'date' AS date, record ->> 'text' AS text, stars, useful,
       CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM typed
