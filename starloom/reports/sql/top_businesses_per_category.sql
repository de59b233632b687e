WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), rating AS (
    SELECT business_id, avg(stars) AS avg_rating, count(stars) AS count_ratings FROM review GROUP BY business_id
)
SELECT city, category,
       row_number() OVER (PARTITION BY city, category ORDER BY avg_rating DESC, count_ratings DESC, business_id)::INT AS rank,
       business_id, name, avg_rating, count_ratings
FROM (SELECT *, unnest(list_distinct(categories)) AS category FROM business) JOIN rating USING (business_id)
WHERE city IS NOT NULL AND count_ratings > 5 QUALIFY rank <= 10
