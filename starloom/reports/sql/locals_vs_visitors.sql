WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), kept AS (
    SELECT user_id, city, r.stars FROM review r JOIN business USING (business_id)
    WHERE user_id IS NOT NULL AND r.stars IS NOT NULL AND city IS NOT NULL
), resident AS (
    SELECT user_id, city AS home FROM kept GROUP BY user_id, city
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city) = 1
)
SELECT city, count(*) FILTER (city = home) AS local_ratings, avg(stars) FILTER (city = home) AS local_avg,
       count(*) FILTER (city <> home) AS visitor_ratings, avg(stars) FILTER (city <> home) AS visitor_avg,
       count(DISTINCT user_id) FILTER (city <> home) AS n_visitors
FROM kept JOIN resident USING (user_id) GROUP BY city
