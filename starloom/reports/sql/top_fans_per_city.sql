WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), author AS (
    SELECT * FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
), rating AS (
    SELECT b.city, r.user_id, a.name, avg(r.stars) AS avg_rating, count(r.stars) AS count_ratings
    FROM review r JOIN business b USING (business_id) JOIN author a USING (user_id)
    WHERE b.city IS NOT NULL GROUP BY ALL
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY avg_rating DESC, count_ratings DESC, user_id)::INT AS rank,
       user_id, name, avg_rating, count_ratings
FROM rating WHERE count_ratings > 5 QUALIFY rank <= 10
