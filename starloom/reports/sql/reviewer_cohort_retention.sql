WITH author AS (
    SELECT * FROM reviewers WHERE user_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id)
), review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), tip AS (
    SELECT * FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
), cohort AS (
    SELECT user_id, year(try_cast(regexp_extract(member_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) AS cohort_year,
           count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM author
), active AS (
    SELECT DISTINCT user_id, year(try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) AS year
    FROM (SELECT user_id, date FROM review UNION ALL SELECT user_id, date FROM tip)
)
SELECT cohort_year::INT AS cohort_year, (year - cohort_year)::INT AS years_since, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM cohort JOIN active USING (user_id) WHERE year >= cohort_year GROUP BY cohort_year, year, cohort_size
