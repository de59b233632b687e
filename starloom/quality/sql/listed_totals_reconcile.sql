WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
)
SELECT business_id, review_count AS listed_count, count(review_id) AS found_count, review_count - found_count AS count_gap,
       b.stars AS listed_stars, floor(avg(r.stars) * 2 + 0.5) / 2 AS found_stars, b.stars = found_stars AS stars_agree
FROM business b LEFT JOIN review r USING (business_id) GROUP BY business_id, review_count, b.stars
