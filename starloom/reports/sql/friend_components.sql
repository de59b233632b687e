-- Only a user whose friends all have greater ids can be the least of a component.
WITH RECURSIVE author AS (
    SELECT * FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
), listed AS (
    SELECT * FROM (SELECT user_id, unnest(friends) AS friend_id FROM author)
    WHERE friend_id NOT IN (user_id, 'None') AND friend_id IN (SELECT user_id FROM author)
), friend AS (
    SELECT user_id, friend_id FROM listed UNION SELECT friend_id, user_id FROM listed
), reach AS (
    SELECT user_id, user_id AS origin FROM author
    WHERE user_id NOT IN (SELECT user_id FROM friend WHERE friend_id < user_id)
    UNION SELECT friend_id, origin FROM reach JOIN friend USING (user_id) WHERE origin < friend_id
)
SELECT user_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY user_id
