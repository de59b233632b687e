WITH change AS (
    SELECT *, lead(event_ts) OVER (PARTITION BY review_id ORDER BY event_ts, change_id) AS valid_to
    FROM (SELECT DISTINCT * FROM review_feed WHERE review_id IS NOT NULL AND event_ts IS NOT NULL)
)
SELECT change_id, review_id, row_number() OVER (PARTITION BY review_id ORDER BY event_ts, change_id)::INT AS version,
       business_id, stars, event_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM change WHERE op <> 'delete'
