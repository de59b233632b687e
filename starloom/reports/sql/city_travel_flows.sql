WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), visit AS (
    SELECT user_id, review_id, city, try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day
    FROM review JOIN business USING (business_id) WHERE user_id IS NOT NULL AND city IS NOT NULL AND day IS NOT NULL
), step AS (
    SELECT user_id, lag(city) OVER journey AS from_city, city AS to_city, day - lag(day) OVER journey AS gap
    FROM visit WINDOW journey AS (PARTITION BY user_id ORDER BY day, review_id)
)
SELECT from_city, to_city, count(*) AS n_moves, count(DISTINCT user_id) AS n_users, avg(gap) AS avg_gap_days
FROM step WHERE from_city <> to_city GROUP BY ALL
