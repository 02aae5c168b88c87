-- Most frequent CRM cities, regions and months of March 2024 revenue rows with no key.
WITH ex AS (
  SELECT r.descricao AS regional, r.id AS id_regional_imanager, c.nomedacidade AS cidade,
         c.id AS id_cidade_imanager,
         CAST(date_trunc('month', d.d_datafaturamento) AS DATE) AS faturamento,
         CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
              THEN 'CPF' ELSE 'CNPJ' END AS t_doc
  FROM docreceber d
  JOIN clientes cl ON cl.cidade = d.codigodacidade AND cl.codigocliente = d.cliente
  JOIN cidade c ON c.codigodacidade = d.codigodacidade
  JOIN regional r ON r.codigo = c.codigo_regional
  WHERE d.d_datafaturamento >= DATE '2024-03-01' AND d.d_datafaturamento < DATE '2024-04-01'
    AND (d.boletoequipamento IS NULL OR d.boletoequipamento = 0)
    AND (d.reparcelamento IS NULL OR d.reparcelamento = 0)
  GROUP BY 1, 2, 3, 4, 5, 6),
p AS (
  SELECT ex.*, dr.id_regional, dc.id_cidade,
         CASE WHEN ex.faturamento BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
              THEN 1 END AS id_tempo
  FROM ex
  LEFT JOIN dim_regionais dr ON dr.id_regional_imanager = ex.id_regional_imanager
  LEFT JOIN dim_cidades dc ON dc.id_cidade_imanager = ex.id_cidade_imanager),
m AS (
  SELECT 'cidade' AS lookup, id_cidade_imanager AS id_imanager, cidade AS nome,
         CAST(NULL AS DATE) AS data FROM p WHERE id_cidade IS NULL
  UNION ALL
  SELECT 'regional', id_regional_imanager, regional, NULL FROM p WHERE id_regional IS NULL
  UNION ALL
  SELECT 'tempo', NULL, NULL, faturamento FROM p WHERE id_tempo IS NULL),
g AS (SELECT lookup, id_imanager, nome, data, count(*) AS registros FROM m GROUP BY 1, 2, 3, 4)
SELECT lookup, posicao, id_imanager, nome, data, registros FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY lookup ORDER BY registros DESC,
      id_imanager ASC NULLS FIRST, nome ASC NULLS FIRST, data ASC NULLS FIRST) AS INTEGER)
      AS posicao FROM g)
WHERE posicao <= 50
