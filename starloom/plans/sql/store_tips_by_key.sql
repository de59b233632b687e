WITH tip AS (
    SELECT * FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY user_id, business_id)
)
SELECT user_id, business_id, line_no, date, text, likes FROM tip
