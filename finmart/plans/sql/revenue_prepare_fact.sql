-- The March 2024 extract mapped to warehouse region, city and calendar keys.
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
  WHERE d.d_datafaturamento >= DATE '2024-03-01' AND d.d_datafaturamento < DATE '2024-04-01'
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
