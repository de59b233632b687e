WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), opinion AS (
    SELECT unnest(list_distinct(categories)) AS category, r.stars < 3 AS is_low, text
    FROM review r JOIN business USING (business_id) WHERE r.stars IN (1, 2, 4, 5)
), total AS (
    SELECT category, count(*) FILTER (is_low) AS all_low, count(*) FILTER (NOT is_low) AS all_high
    FROM opinion GROUP BY category
), used AS (
    SELECT category, word, count(*) FILTER (is_low) AS n_low, count(*) FILTER (NOT is_low) AS n_high
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '\pL+'))) AS word FROM opinion)
    GROUP BY ALL HAVING count(*) > 5
)
SELECT used.*, ((n_low + 1) / (all_low + 2)) / ((n_high + 1) / (all_high + 2)) AS complaint_ratio
FROM used JOIN total USING (category)
