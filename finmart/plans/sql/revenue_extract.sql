-- Bills of March 2024 without equipment or renegotiation flags, inner-joined to customer,
-- city and region; distinct bills and billed value per region, city, month, taxpayer type.
SELECT r.descricao AS regional, r.id AS id_regional_imanager, c.nomedacidade AS cidade,
       c.id AS id_cidade_imanager, CAST(date_trunc('month', d.d_datafaturamento) AS DATE) AS faturamento,
       CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
            THEN 'CPF' ELSE 'CNPJ' END AS t_doc,
       CAST(count(DISTINCT d.id) AS BIGINT) AS qtd_docs,
       CAST(sum(d.valordocumento) AS DECIMAL(24,2)) AS valor_total
FROM docreceber d
JOIN clientes cl ON cl.cidade = d.codigodacidade AND cl.codigocliente = d.cliente
JOIN cidade c ON c.codigodacidade = d.codigodacidade
JOIN regional r ON r.codigo = c.codigo_regional
WHERE d.d_datafaturamento >= DATE '2024-03-01' AND d.d_datafaturamento < DATE '2024-04-01'
  AND (d.boletoequipamento IS NULL OR d.boletoequipamento = 0)
  AND (d.reparcelamento IS NULL OR d.reparcelamento = 0)
GROUP BY 1, 2, 3, 4, 5, 6
