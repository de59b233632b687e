WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), monthly AS (
    SELECT business_id, date_trunc('month', try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE))::DATE AS month,
           count(*) AS n, sum(stars) AS total
    FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
SELECT m.business_id, m.month, m.n AS count_ratings, m.total / m.n AS avg_rating,
       sum(e.total) FILTER (e.month > m.month - INTERVAL 1 YEAR)
           / sum(e.n) FILTER (e.month > m.month - INTERVAL 1 YEAR) AS trailing_avg,
       sum(e.total) / sum(e.n) AS running_avg
FROM monthly m JOIN monthly e ON e.business_id = m.business_id AND e.month <= m.month GROUP BY ALL
