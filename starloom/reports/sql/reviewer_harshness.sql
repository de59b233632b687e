WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), compared AS (
    SELECT user_id, stars,
           (sum(stars) OVER place - sum(stars) OVER own) / nullif(count(*) OVER place - count(*) OVER own, 0) AS peer_mean
    FROM review WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    WINDOW place AS (PARTITION BY business_id), own AS (PARTITION BY business_id, user_id)
)
SELECT user_id, count(*) AS count_ratings, avg(stars) AS avg_rating, avg(peer_mean) AS peer_avg
FROM compared WHERE peer_mean IS NOT NULL GROUP BY user_id HAVING count(*) > 5
