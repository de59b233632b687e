WITH friend AS (
    SELECT * FROM (SELECT unnest(friends) AS id FROM reviewers) WHERE id IS DISTINCT FROM 'None'
)
SELECT 'reviews.business_id' AS reference, count(*) AS n_refs, count(*) - count(business_id) AS null_refs,
       count(business_id) FILTER (known IS NULL) AS orphan_refs,
       count(DISTINCT business_id) FILTER (known IS NULL) AS orphan_ids
FROM reviews LEFT JOIN (SELECT DISTINCT business_id AS known FROM businesses) ON known = business_id
UNION ALL
SELECT 'tips.business_id' AS reference, count(*) AS n_refs, count(*) - count(business_id) AS null_refs,
       count(business_id) FILTER (known IS NULL) AS orphan_refs,
       count(DISTINCT business_id) FILTER (known IS NULL) AS orphan_ids
FROM tips LEFT JOIN (SELECT DISTINCT business_id AS known FROM businesses) ON known = business_id
UNION ALL
SELECT 'checkins.business_id' AS reference, count(*) AS n_refs, count(*) - count(business_id) AS null_refs,
       count(business_id) FILTER (known IS NULL) AS orphan_refs,
       count(DISTINCT business_id) FILTER (known IS NULL) AS orphan_ids
FROM checkins LEFT JOIN (SELECT DISTINCT business_id AS known FROM businesses) ON known = business_id
UNION ALL
SELECT 'reviews.user_id' AS reference, count(*) AS n_refs, count(*) - count(user_id) AS null_refs,
       count(user_id) FILTER (known IS NULL) AS orphan_refs,
       count(DISTINCT user_id) FILTER (known IS NULL) AS orphan_ids
FROM reviews LEFT JOIN (SELECT DISTINCT user_id AS known FROM reviewers) ON known = user_id
UNION ALL
SELECT 'tips.user_id' AS reference, count(*) AS n_refs, count(*) - count(user_id) AS null_refs,
       count(user_id) FILTER (known IS NULL) AS orphan_refs,
       count(DISTINCT user_id) FILTER (known IS NULL) AS orphan_ids
FROM tips LEFT JOIN (SELECT DISTINCT user_id AS known FROM reviewers) ON known = user_id
UNION ALL
SELECT 'reviewers.friends' AS reference, count(*) AS n_refs, count(*) - count(id) AS null_refs,
       count(id) FILTER (known IS NULL) AS orphan_refs,
       count(DISTINCT id) FILTER (known IS NULL) AS orphan_ids
FROM friend LEFT JOIN (SELECT DISTINCT user_id AS known FROM reviewers) ON known = id
