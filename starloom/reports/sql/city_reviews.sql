WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), city_size AS (
    SELECT city, count(business_id) AS nr_businesses,
           row_number() OVER (ORDER BY count(business_id) DESC, city NULLS LAST)::INT AS rank
    FROM business GROUP BY city
)
SELECT review_id, city, business_id, user_id, r.stars FROM review r JOIN business USING (business_id)
WHERE city = (SELECT city FROM city_size WHERE rank = 1)
