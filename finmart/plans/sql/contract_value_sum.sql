-- Package value per day, region, city, contract, taxpayer type and status, every day.
SELECT p.dataposicao, r.id AS id_regional_imanager, r.descricao AS regional,
       c.id AS id_cidade_imanager, c.nomedacidade AS cidade, ct.id AS id_contrato,
       CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
            THEN 'CPF' ELSE 'CNPJ' END AS tipo_documento,
       p.descricaosituacaocontrato,
       CAST(sum(p.valorpacotedesconto) AS DECIMAL(24,2)) AS valor
FROM pacotesdiarios p
LEFT JOIN contratos ct ON ct.id = p.idcontrato
LEFT JOIN cidade c ON c.codigodacidade = ct.cidade
LEFT JOIN regional r ON r.codigo = c.codigo_regional
LEFT JOIN clientes cl ON cl.cidade = ct.cidade AND cl.codigocliente = ct.codigodocliente
WHERE coalesce(cl.nome, '') NOT ILIKE '%MASTER%' AND coalesce(cl.nome, '') NOT ILIKE '%RBC%'
  AND coalesce(c.nomedacidade, '') NOT ILIKE '%TESTE%'
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
