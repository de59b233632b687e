SELECT user_id, business_id, date, text, likes FROM tips WHERE user_id IS NOT NULL AND business_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, business_id
    ORDER BY try_cast(regexp_extract(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) DESC NULLS LAST,
             likes DESC NULLS LAST, text DESC NULLS LAST, date DESC NULLS LAST
)
