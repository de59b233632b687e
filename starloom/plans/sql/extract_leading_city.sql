WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), author AS (
    SELECT * FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
), tip AS (
    SELECT * FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
), city_size AS (
    SELECT city, count(business_id) AS nr_businesses,
           row_number() OVER (ORDER BY count(business_id) DESC, city NULLS LAST)::INT AS rank
    FROM business GROUP BY city
), chosen AS (
    SELECT business_id FROM business WHERE city = (SELECT city FROM city_size WHERE rank = 1)
), written AS (
    SELECT 'reviews' AS table_name, business_id, user_id FROM review JOIN chosen USING (business_id)
    UNION ALL SELECT 'tips', business_id, user_id FROM tip JOIN chosen USING (business_id)
), cut AS (
    SELECT * FROM written
    UNION ALL SELECT 'businesses', business_id, NULL FROM chosen
    UNION ALL SELECT 'checkins', business_id, NULL FROM checkins JOIN chosen USING (business_id)
    UNION ALL SELECT 'reviewers', NULL, user_id FROM author SEMI JOIN written USING (user_id)
)
SELECT table_name, count(cut.table_name) AS n_rows, count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT user_id) AS n_users
FROM (SELECT unnest(['businesses', 'reviews', 'reviewers', 'tips', 'checkins']) AS table_name)
LEFT JOIN cut USING (table_name) GROUP BY table_name
