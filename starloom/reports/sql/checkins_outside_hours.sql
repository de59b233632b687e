WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), entry AS (
    SELECT business_id, list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], text[:3]) AS weekday,
           regexp_extract(text, '-(.*):', 1)::INT AS hour, split_part(text, ':', 2)::BIGINT AS n
    FROM (SELECT business_id, unnest(list_distinct(time)) AS text FROM checkins)
    WHERE regexp_full_match(text, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun)-([01]?[0-9]|2[0-3]):[0-9]{1,9}')
), part AS (
    SELECT business_id, regexp_split_to_array(text, '[ :-]') AS parts
    FROM (SELECT business_id, unnest(hours) AS text FROM business)
    WHERE regexp_full_match(text, '(Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day '
        || '([01]?[0-9]|2[0-3]):[0-5]?[0-9]-([01]?[0-9]|2[0-3]):[0-5]?[0-9]')
), period AS (
    SELECT business_id,
           1440 * list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], parts[1][:3]) + shift AS midnight,
           midnight + parts[2]::INT * 60 + parts[3]::INT AS opens,
           midnight + parts[4]::INT * 60 + parts[5]::INT AS same_day_end,
           same_day_end + CASE WHEN same_day_end > opens THEN 0 ELSE 1440 END AS closes
    FROM part, (VALUES (0), (-10080)) AS week (shift)
)
SELECT business_id, sum(n)::BIGINT AS n_checkins,
       sum(CASE WHEN EXISTS (
           SELECT 1 FROM period p WHERE p.business_id = e.business_id
           AND p.opens < e.weekday * 1440 + e.hour * 60 + 60 AND p.closes > e.weekday * 1440 + e.hour * 60
       ) THEN 0 ELSE n END)::BIGINT AS n_outside
FROM entry e WHERE business_id IN (SELECT business_id FROM period) GROUP BY business_id
