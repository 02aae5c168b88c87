-- People/company split of each city's monthly billing, over the loadable rows of every month.
WITH ex AS (
  SELECT r.id AS id_regional_imanager, c.id AS id_cidade_imanager,
         CAST(date_trunc('month', d.d_datafaturamento) AS DATE) AS faturamento,
         CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
              THEN 'CPF' ELSE 'CNPJ' END AS tipo_documento,
         count(DISTINCT d.id) AS qtd_docs, sum(d.valordocumento) AS valor_total
  FROM docreceber d
  JOIN clientes cl ON cl.cidade = d.codigodacidade AND cl.codigocliente = d.cliente
  JOIN cidade c ON c.codigodacidade = d.codigodacidade
  JOIN regional r ON r.codigo = c.codigo_regional
  WHERE d.d_datafaturamento IS NOT NULL
    AND (d.boletoequipamento IS NULL OR d.boletoequipamento = 0)
    AND (d.reparcelamento IS NULL OR d.reparcelamento = 0)
  GROUP BY 1, 2, 3, 4),
f AS (
  SELECT CASE WHEN ex.faturamento BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
              THEN CAST(strftime(ex.faturamento, '%Y%m%d') AS INTEGER) END AS id_tempo,
         dr.id_regional, dc.id_cidade, ex.tipo_documento,
         CAST(coalesce(ex.qtd_docs, 0) AS BIGINT) AS qtd_docs,
         CAST(coalesce(ex.valor_total, 0) AS DECIMAL(24,2)) AS valor_total
  FROM ex
  LEFT JOIN dim_regionais dr ON dr.id_regional_imanager = ex.id_regional_imanager
  LEFT JOIN dim_cidades dc ON dc.id_cidade_imanager = ex.id_cidade_imanager)
SELECT *,
  CASE WHEN sum(valor_total) OVER w <> 0
       THEN CAST(valor_total AS DOUBLE) / CAST(sum(valor_total) OVER w AS DOUBLE) END AS share_valor,
  CASE WHEN sum(qtd_docs) OVER w <> 0
       THEN CAST(qtd_docs AS DOUBLE) / CAST(sum(qtd_docs) OVER w AS DOUBLE) END AS share_docs
FROM f
WHERE id_tempo IS NOT NULL AND id_regional IS NOT NULL AND id_cidade IS NOT NULL
WINDOW w AS (PARTITION BY id_tempo, id_regional, id_cidade)
