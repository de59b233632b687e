WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
)
SELECT business_id, name, city,
       CASE WHEN attributes IS NOT NULL
            THEN coalesce(array_to_string(list_sort(list_distinct(attributes)), '|'), '') END AS attributes,
       CASE WHEN categories IS NOT NULL
            THEN coalesce(array_to_string(list_sort(list_distinct(categories)), '|'), '') END AS categories,
       CASE WHEN hours IS NOT NULL
            THEN coalesce(array_to_string(list_sort(list_distinct(hours)), '|'), '') END AS hours
FROM business
