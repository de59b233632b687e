SELECT count(*) AS n_cities FROM (SELECT DISTINCT city FROM businesses)
