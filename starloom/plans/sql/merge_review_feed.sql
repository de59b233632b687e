WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), deciding AS (
    SELECT * FROM review_feed WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY event_ts DESC NULLS LAST, change_id DESC) = 1
)
SELECT review_id, user_id, business_id, stars, text, 'kept' AS origin FROM review ANTI JOIN deciding USING (review_id)
UNION ALL
SELECT review_id, user_id, business_id, stars, text,
       CASE WHEN review_id IN (SELECT review_id FROM review) THEN 'updated' ELSE 'inserted' END
FROM deciding WHERE op <> 'delete'
