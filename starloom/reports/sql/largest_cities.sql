SELECT city, count(business_id) AS nr_businesses FROM businesses GROUP BY city
ORDER BY nr_businesses DESC, city NULLS LAST LIMIT 10
