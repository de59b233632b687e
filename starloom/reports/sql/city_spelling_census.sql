-- Compatibility forms such as ligatures are not folded here; a test of its own covers them.
WITH business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), city_size AS (
    SELECT city, count(business_id) AS nr_businesses,
           row_number() OVER (ORDER BY count(business_id) DESC, city NULLS LAST)::INT AS rank
    FROM business GROUP BY city
)
SELECT nullif(trim(regexp_replace(lower(strip_accents(city)), '[^\pL\p{Nd}]+', ' ', 'g')), '') AS city_key,
       arg_min(city, rank) AS main_spelling, count(city) AS n_spellings, sum(nr_businesses)::BIGINT AS nr_businesses
FROM city_size GROUP BY city_key
