WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), visit AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS audience
    FROM (SELECT DISTINCT business_id, user_id FROM review WHERE business_id IS NOT NULL AND user_id IS NOT NULL)
), pair AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS n_shared,
           count(*) / (any_value(a.audience + b.audience) - count(*)) AS similarity
    FROM visit a JOIN visit b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL
)
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, n_shared DESC, other_id)::INT AS rank,
       other_id, n_shared, similarity
FROM pair WHERE n_shared >= 2 QUALIFY rank <= 5
