WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), pair AS (
    SELECT DISTINCT business_id, trim(split_part(text, ':', 1), ' ') AS attribute,
           CASE WHEN contains(text, ':') THEN trim(text[strpos(text, ':') + 1:], ' ') END AS value
    FROM (SELECT business_id, unnest(attributes) AS text FROM business) WHERE text IS NOT NULL
)
SELECT attribute, value, count(DISTINCT pair.business_id) AS nr_businesses, count(stars) AS count_ratings,
       avg(stars) AS avg_rating
FROM pair LEFT JOIN review USING (business_id) GROUP BY ALL
