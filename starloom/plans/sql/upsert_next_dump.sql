WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), next_business AS (
    SELECT * FROM businesses_next WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
)
SELECT business_id, name, city, is_open, review_count, is_claimed, services.delivery, services.min_order,
       CASE WHEN business_id IN (SELECT business_id FROM business) THEN 'replaced' ELSE 'inserted' END AS action
FROM next_business
UNION ALL
SELECT business_id, name, city, is_open, review_count, NULL, NULL, NULL, 'kept'
FROM business ANTI JOIN next_business USING (business_id)
