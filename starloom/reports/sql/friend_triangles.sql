WITH author AS (
    SELECT * FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
), listed AS (
    SELECT * FROM (SELECT user_id, unnest(friends) AS friend_id FROM author)
    WHERE friend_id NOT IN (user_id, 'None') AND friend_id IN (SELECT user_id FROM author)
), friend AS (
    SELECT user_id, friend_id FROM listed UNION SELECT friend_id, user_id FROM listed
), circle AS (
    SELECT user_id, count(friend_id) AS n_friends FROM author LEFT JOIN friend USING (user_id) GROUP BY user_id
), triangle AS (
    SELECT a.user_id, count(*) AS n FROM friend a JOIN friend b ON a.user_id = b.user_id AND a.friend_id < b.friend_id
    JOIN friend c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id GROUP BY ALL
)
SELECT user_id, n_friends, coalesce(n, 0) AS n_triangles,
       n_triangles / nullif(n_friends * (n_friends - 1) / 2, 0) AS clustering
FROM circle LEFT JOIN triangle USING (user_id)
