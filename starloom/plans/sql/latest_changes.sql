WITH deciding AS (
    SELECT * FROM review_feed WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY event_ts DESC NULLS LAST, change_id DESC) = 1
)
SELECT * FROM deciding
