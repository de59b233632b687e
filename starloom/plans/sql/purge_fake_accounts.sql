WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), verdict AS (
    SELECT * FROM review_verdicts QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), banned AS (
    SELECT coalesce(list(user_id), []) AS ids FROM (
        SELECT user_id FROM review JOIN verdict USING (review_id)
        WHERE verdict = 'fake' AND user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
    )
), stored AS (
    SELECT 'reviews' AS table_name, line_no, user_id, NULL::VARCHAR[] AS friends FROM review
    UNION ALL
    SELECT 'tips', line_no, user_id, NULL FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
    UNION ALL
    SELECT 'reviewers', line_no, user_id, list_sort(list_distinct(friends)) FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
)
SELECT table_name, line_no, user_id,
       CASE WHEN list_contains(ids, user_id) THEN 'removed' WHEN list_has_any(ids, friends) THEN 'changed'
            ELSE 'kept' END AS action,
       CASE WHEN action <> 'removed' AND friends IS NOT NULL
            THEN coalesce(array_to_string(list_filter(friends, lambda id: NOT list_contains(ids, id)), '|'), '')
       END AS friends
FROM stored, banned
