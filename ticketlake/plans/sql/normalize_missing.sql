SELECT * REPLACE (CASE WHEN NOT isnan(avaliacaonota) THEN avaliacaonota END AS avaliacaonota) FROM ticket_patches
