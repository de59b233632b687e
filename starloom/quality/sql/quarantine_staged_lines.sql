WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS record
    FROM staged_lines
), keyed AS (
    SELECT *, list_transform(key_columns, lambda c: CASE WHEN json_type(record, c) = 'VARCHAR' THEN record ->> c END) AS key
    FROM parsed LEFT JOIN (
        VALUES ('business', ['business_id']), ('checkin', ['business_id']), ('review', ['review_id']),
               ('tip', ['user_id', 'business_id']), ('user', ['user_id'])
    ) AS known (table_name, key_columns) ON file_name = table_name || '.json'
), judged AS (
    SELECT *, max(line_no) OVER (PARTITION BY file_name, key) AS last_line_no,
           CASE WHEN table_name IS NULL THEN 'unknown_file'
                WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN record IS NULL THEN 'corrupt'
                WHEN list_count(key) < len(key) THEN 'null_key'
                WHEN table_name <> 'checkin' AND line_no < last_line_no THEN 'superseded' END AS reason
    FROM keyed
)
SELECT line_no, file_name, reason, CASE WHEN reason = 'superseded' THEN last_line_no END AS kept_line_no, line
FROM judged WHERE reason IS NOT NULL
