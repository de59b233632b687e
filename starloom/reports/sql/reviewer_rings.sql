WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), visit AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT business_id, user_id FROM review WHERE business_id IS NOT NULL AND user_id IS NOT NULL)
    QUALIFY size > 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
       count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM visit a JOIN visit b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY ALL HAVING 8 * count(*) >= 3 * any_value(a.size + b.size)
