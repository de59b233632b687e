WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), daily AS (
    SELECT business_id, try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day,
           count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, avg(stars) AS avg_rating
    FROM review WHERE business_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT d.business_id, d.day, d.n_reviews, coalesce(sum(e.n_reviews), 0)::BIGINT AS prior_reviews, d.n_users, d.avg_rating
FROM daily d LEFT JOIN daily e ON e.business_id = d.business_id AND e.day BETWEEN d.day - 30 AND d.day - 1
WHERE d.n_reviews > 5 GROUP BY ALL HAVING 6 * any_value(d.n_reviews) > prior_reviews
