WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), next_business AS (
    SELECT * FROM businesses_next WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), compared AS (
    SELECT business_id,
           CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
           concat_ws(',',
               CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END,
               CASE WHEN list_sort(list_distinct(coalesce(o.attributes, [])))
                   <> list_sort(list_distinct(coalesce(n.attributes, []))) THEN 'attributes' END,
               CASE WHEN list_sort(list_distinct(coalesce(o.categories, [])))
                   <> list_sort(list_distinct(coalesce(n.categories, []))) THEN 'categories' END,
               CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
               CASE WHEN list_sort(list_distinct(coalesce(o.hours, [])))
                   <> list_sort(list_distinct(coalesce(n.hours, []))) THEN 'hours' END,
               CASE WHEN o.is_open IS DISTINCT FROM n.is_open THEN 'is_open' END,
               CASE WHEN o.latitude IS DISTINCT FROM n.latitude THEN 'latitude' END,
               CASE WHEN o.longitude IS DISTINCT FROM n.longitude THEN 'longitude' END,
               CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
               CASE WHEN o.neighborhood IS DISTINCT FROM n.neighborhood THEN 'neighborhood' END,
               CASE WHEN o.postal_code IS DISTINCT FROM n.postal_code THEN 'postal_code' END,
               CASE WHEN o.review_count IS DISTINCT FROM n.review_count THEN 'review_count' END,
               CASE WHEN o.stars IS DISTINCT FROM n.stars THEN 'stars' END,
               CASE WHEN o.state IS DISTINCT FROM n.state THEN 'state' END
           ) AS differing
    FROM business o FULL JOIN next_business n USING (business_id)
)
SELECT business_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared WHERE change <> 'changed' OR differing <> ''
