WITH RECURSIVE business AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY business_id)
), located AS (
    SELECT *, radians(latitude) AS north, radians(longitude) AS east FROM business
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), gap AS (
    SELECT a.business_id AS id, b.business_id AS other_id, a, b,
           2 * 6371000 * asin(least(1, sqrt(pow(sin((a.north - b.north) / 2), 2)
               + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) AS metres
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
    WHERE a.business_id <> b.business_id
), alike AS (
    SELECT id, other_id FROM gap
    WHERE metres <= 100 AND nullif(regexp_replace(lower(a.name), '[^\pL\p{Nd}]', '', 'g'), '')
        = regexp_replace(lower(b.name), '[^\pL\p{Nd}]', '', 'g')
), reach AS (
    SELECT business_id AS id, business_id AS origin FROM business
    UNION SELECT other_id, origin FROM reach JOIN alike USING (id)
)
SELECT id AS business_id, min(origin) AS place_id, count(*) AS n_listings FROM reach GROUP BY id
