WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
)
SELECT business_id, count(r.stars) AS count_ratings, avg(r.stars) AS avg_rating, median(r.stars) AS median_rating,
       count(*) FILTER (r.stars = 1) AS stars_1,
       count(*) FILTER (r.stars = 2) AS stars_2,
       count(*) FILTER (r.stars = 3) AS stars_3,
       count(*) FILTER (r.stars = 4) AS stars_4,
       count(*) FILTER (r.stars = 5) AS stars_5,
       count(*) FILTER (r.stars NOT BETWEEN 1 AND 5) AS stars_other
FROM business LEFT JOIN review r USING (business_id) GROUP BY business_id
