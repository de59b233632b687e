WITH author AS (
    SELECT * FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
), listed AS (
    SELECT * FROM (SELECT user_id, unnest(friends) AS friend_id FROM author)
    WHERE friend_id NOT IN (user_id, 'None') AND friend_id IN (SELECT user_id FROM author)
), friend AS (
    SELECT user_id, friend_id FROM listed UNION SELECT friend_id, user_id FROM listed
), candidate AS (
    SELECT a.user_id, b.user_id AS friend_id, count(*) AS n_common
    FROM friend a JOIN friend b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY n_common DESC, friend_id)::INT AS rank,
       friend_id AS suggested_id, n_common
FROM candidate ANTI JOIN friend USING (user_id, friend_id) WHERE n_common >= 2 QUALIFY rank <= 5
