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
), neighbour AS (
    SELECT id, other_id FROM gap WHERE metres <= 150
), core AS (
    SELECT id FROM neighbour GROUP BY id HAVING count(*) >= 5
), reach AS (
    SELECT id, id AS origin FROM core
    UNION SELECT other_id, origin FROM reach JOIN neighbour USING (id) WHERE other_id IN (SELECT id FROM core)
), hotspot AS (
    SELECT id, min(origin) AS hotspot_id FROM reach GROUP BY id
), beside AS (
    SELECT other_id AS id, min(hotspot_id) AS hotspot_id FROM hotspot JOIN neighbour USING (id) GROUP BY other_id
)
SELECT business_id, CASE WHEN h.id IS NOT NULL THEN 'core' WHEN b.id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
       coalesce(h.hotspot_id, b.hotspot_id) AS hotspot_id
FROM located LEFT JOIN hotspot h ON h.id = business_id LEFT JOIN beside b ON b.id = business_id
