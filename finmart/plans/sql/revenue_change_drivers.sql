-- Change of billed revenue against the same month a year earlier, per region, by driver.
WITH carga AS (
SELECT * FROM (
WITH ex AS (
  SELECT r.id AS id_regional_imanager, c.id AS id_cidade_imanager,
         CAST(date_trunc('month', d.d_datafaturamento) AS DATE) AS faturamento,
         CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
              THEN 'CPF' ELSE 'CNPJ' END AS t_doc,
         count(DISTINCT d.id) AS qtd_docs, sum(d.valordocumento) AS valor_total
  FROM docreceber d
  JOIN clientes cl ON cl.cidade = d.codigodacidade AND cl.codigocliente = d.cliente
  JOIN cidade c ON c.codigodacidade = d.codigodacidade
  JOIN regional r ON r.codigo = c.codigo_regional
  WHERE d.d_datafaturamento IS NOT NULL
    AND (d.boletoequipamento IS NULL OR d.boletoequipamento = 0)
    AND (d.reparcelamento IS NULL OR d.reparcelamento = 0)
  GROUP BY 1, 2, 3, 4)
SELECT CASE WHEN ex.faturamento BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            THEN CAST(strftime(ex.faturamento, '%Y%m%d') AS INTEGER) END AS id_tempo,
       dr.id_regional, dc.id_cidade,
       CASE WHEN upper(trim(ex.t_doc)) IN ('CPF', 'CNPJ') THEN upper(trim(ex.t_doc)) ELSE 'CPF' END
         AS tipo_documento,
       CAST(coalesce(ex.qtd_docs, 0) AS BIGINT) AS qtd_docs,
       CAST(coalesce(ex.valor_total, 0) AS DECIMAL(24,2)) AS valor_total
FROM ex
LEFT JOIN dim_regionais dr ON dr.id_regional_imanager = ex.id_regional_imanager
LEFT JOIN dim_cidades dc ON dc.id_cidade_imanager = ex.id_cidade_imanager
WHERE ex.faturamento IS NOT NULL
) f
WHERE id_tempo IS NOT NULL AND id_regional IS NOT NULL AND id_cidade IS NOT NULL
  AND qtd_docs IS NOT NULL AND valor_total IS NOT NULL),
seg AS (
  SELECT id_tempo, id_regional, id_cidade, tipo_documento, sum(valor_total) AS v, sum(qtd_docs) AS q FROM carga GROUP BY ALL),
pares AS (
  SELECT coalesce(n.id_tempo, a.id_tempo + 10000) AS id_tempo, coalesce(n.id_regional, a.id_regional) AS id_regional,
         n.v AS v1, n.q AS q1, a.v AS v0, a.q AS q0
  FROM seg n FULL JOIN seg a ON n.id_tempo = a.id_tempo + 10000 AND n.id_regional = a.id_regional
       AND n.id_cidade = a.id_cidade AND n.tipo_documento = a.tipo_documento)
SELECT id_tempo, id_regional, coalesce(sum(v1), 0) AS faturado, coalesce(sum(v0), 0) AS faturado_anterior,
       round(coalesce(sum(CAST(q1 - q0 AS DOUBLE) * v0 / q0), 0), 6) AS efeito_volume,
       round(coalesce(sum(CAST(v1 AS DOUBLE) - CAST(q1 AS DOUBLE) * v0 / q0), 0), 6) AS efeito_preco,
       coalesce(sum(v1) FILTER (q0 IS NULL), 0) AS entradas, coalesce(sum(v0) FILTER (q1 IS NULL), 0) AS saidas
FROM pares
WHERE id_tempo IN (SELECT id_tempo FROM seg) AND id_tempo - 10000 IN (SELECT id_tempo FROM seg)
GROUP BY 1, 2
