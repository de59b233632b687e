WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY useful DESC, review_id)::INT AS rank,
       review_id, user_id, stars, useful, text
FROM review WHERE business_id IS NOT NULL AND useful > 0 QUALIFY rank <= 3
