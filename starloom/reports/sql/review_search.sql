WITH review AS (
    SELECT * FROM reviews WHERE review_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY review_id)
), worded AS (
    SELECT review_id, business_id, words, len(words) AS length, count(*) OVER () AS n_texts,
           avg(len(words)) OVER () AS mean_length
    FROM (SELECT *, regexp_extract_all(lower(text), '\pL+') AS words FROM review) WHERE len(words) > 0
), term AS (
    SELECT search, unnest(string_split(search, ' ')) AS word
    FROM (VALUES ('rude staff'), ('lovely coffee'), ('overpriced brakes')) AS searches (search)
), hit AS (
    SELECT *, len(list_filter(words, lambda w: w = word)) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM worded JOIN term ON list_contains(words, word)
), scored AS (
    SELECT search, review_id, business_id,
           sum(ln(1 + (n_texts - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM hit GROUP BY ALL
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, review_id)::INT AS rank,
       review_id, business_id, score
FROM scored QUALIFY rank <= 10
