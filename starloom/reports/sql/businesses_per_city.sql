WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
)
SELECT raw.city, count(raw.business_id) AS nr_businesses, count(business.business_id) AS nr_stored
FROM businesses raw LEFT JOIN business USING (line_no) GROUP BY raw.city
