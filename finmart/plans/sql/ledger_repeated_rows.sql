-- (arquivo, linha) pairs delivered more than once and whether the copies are identical.
WITH g AS (
  SELECT arquivo, linha, count(*) AS copies,
         count(DISTINCT (data, conta, cidade_apos_rateio, documento, historico, total_re)) AS variants,
         min(total_re) AS amount
  FROM lancamentos GROUP BY arquivo, linha HAVING count(*) > 1)
SELECT arquivo, linha, CAST(copies AS BIGINT) AS copies, variants = 1 AS identical,
       CASE WHEN variants = 1 THEN amount END AS amount
FROM g
