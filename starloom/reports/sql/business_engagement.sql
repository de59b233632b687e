WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), tip AS (
    SELECT * FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
), entry AS (
    SELECT business_id, list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], text[:3]) AS weekday,
           regexp_extract(text, '-(.*):', 1)::INT AS hour, split_part(text, ':', 2)::BIGINT AS n
    FROM (SELECT business_id, unnest(list_distinct(time)) AS text FROM checkins)
    WHERE regexp_full_match(text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([01]?[0-9]|2[0-3]):[0-9]{1,9}')
), written AS (
    SELECT business_id, count(*) FILTER (is_review) AS n_reviews, count(*) FILTER (NOT is_review) AS n_tips,
           count(DISTINCT user_id) AS n_people,
           max(try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) AS last_activity
    FROM (SELECT business_id, user_id, date, true AS is_review FROM review
          UNION ALL SELECT business_id, user_id, date, false FROM tip)
    GROUP BY business_id
), visited AS (
    SELECT business_id, sum(n)::BIGINT AS n_checkins FROM entry GROUP BY business_id
)
SELECT business_id, city, coalesce(n_reviews, 0) AS n_reviews, coalesce(n_tips, 0) AS n_tips,
       coalesce(n_checkins, 0) AS n_checkins, coalesce(n_people, 0) AS n_people, last_activity
FROM business LEFT JOIN written USING (business_id) LEFT JOIN visited USING (business_id)
