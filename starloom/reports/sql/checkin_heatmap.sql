WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), entry AS (
    SELECT business_id, list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], text[:3]) AS weekday,
           regexp_extract(text, '-(.*):', 1)::INT AS hour, split_part(text, ':', 2)::BIGINT AS n
    FROM (SELECT business_id, unnest(list_distinct(time)) AS text FROM checkins)
    WHERE regexp_full_match(text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([01]?[0-9]|2[0-3]):[0-9]{1,9}')
)
SELECT city, weekday, hour, sum(n)::BIGINT AS n_checkins, sum(n) / sum(sum(n)) OVER (PARTITION BY city) AS share
FROM entry JOIN business USING (business_id) GROUP BY city, weekday, hour HAVING sum(n) > 0
