WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
)
SELECT ['city', 'state', 'all'][1 + grouping(state) + grouping(city)] AS level, state, city,
       count(DISTINCT b.business_id) AS nr_businesses, count(review_id) AS n_reviews,
       count(DISTINCT user_id) AS n_reviewers, avg(r.stars) AS avg_rating
FROM business b LEFT JOIN review r USING (business_id) GROUP BY ROLLUP (state, city)
