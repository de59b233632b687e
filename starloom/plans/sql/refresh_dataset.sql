WITH business AS (
    SELECT * FROM (
        SELECT false AS is_new, line_no, business_id, city FROM businesses
        UNION ALL
        SELECT true, line_no, business_id, city FROM businesses_next
    ) WHERE business_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY is_new, business_id)
), stored AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), deciding AS (
    SELECT * FROM review_feed WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY event_ts DESC NULLS LAST, change_id DESC) = 1
), review AS (
    SELECT false AS is_new, user_id, business_id, stars FROM stored
    UNION ALL
    SELECT true, user_id, business_id, stars FROM stored ANTI JOIN deciding USING (review_id)
    UNION ALL
    SELECT true, user_id, business_id, stars FROM deciding WHERE op <> 'delete'
), leader AS (
    SELECT is_new, city FROM business GROUP BY is_new, city
    QUALIFY row_number() OVER (PARTITION BY is_new ORDER BY count(*) DESC, city NULLS LAST) = 1
), fans AS (
    SELECT is_new, city, user_id, avg(stars) AS mean,
           row_number() OVER (PARTITION BY is_new ORDER BY avg(stars) DESC, count(stars) DESC, user_id)::INT AS place
    FROM leader JOIN business USING (is_new, city) JOIN review USING (is_new, business_id)
    WHERE user_id IN (SELECT user_id FROM reviewers)
    GROUP BY is_new, city, user_id HAVING count(stars) > 5
)
SELECT city, user_id,
       max(place) FILTER (NOT is_new) AS old_rank, max(mean) FILTER (NOT is_new) AS old_avg,
       max(place) FILTER (is_new) AS new_rank, max(mean) FILTER (is_new) AS new_avg
FROM fans GROUP BY city, user_id
