SELECT responsavel_id, count(*) AS n_closed, count(rating) AS n_rated,
       count(*) FILTER (avaliacaonota IS NOT NULL AND rating IS NULL) AS n_invalid,
       avg(rating) AS mean_rating, count(*) FILTER (rating >= 4) / nullif(count(rating), 0) AS satisfied_share
FROM (SELECT *, CASE WHEN regexp_full_match(avaliacaonota, '[1-5](\.0)?') THEN avaliacaonota[1]::INT END AS rating
      FROM bronze_tickets WHERE situacao = 2)
GROUP BY responsavel_id
