WITH author AS (
    SELECT * FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), listed AS (
    SELECT * FROM (SELECT user_id, unnest(friends) AS friend_id FROM author)
    WHERE friend_id NOT IN (user_id, 'None') AND friend_id IN (SELECT user_id FROM author)
), friend AS (
    SELECT user_id, friend_id FROM listed UNION SELECT friend_id, user_id FROM listed
), arrival AS (
    SELECT business_id, user_id, min(try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) AS day
    FROM review SEMI JOIN author USING (user_id) WHERE business_id IS NOT NULL GROUP BY ALL HAVING day IS NOT NULL
), led AS (
    SELECT DISTINCT a.business_id, a.user_id, true AS is_led
    FROM arrival a JOIN friend f USING (user_id)
    JOIN arrival b ON b.user_id = f.friend_id AND b.business_id = a.business_id AND a.day - b.day BETWEEN 1 AND 30
)
SELECT business_id, count(*) AS n_reviewers, count(is_led) AS n_led, count(is_led) / count(*) AS led_share
FROM arrival LEFT JOIN led USING (business_id, user_id) GROUP BY business_id
