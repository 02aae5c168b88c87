-- Package value in arrears on the last snapshot day, with the share of such value cancelled 30 days later.
WITH pacotes AS (
  SELECT DISTINCT p.*, r.id AS id_regional_imanager, r.descricao AS regional
  FROM (SELECT DISTINCT * FROM pacotesdiarios) p
  JOIN contratos ct ON ct.id = p.idcontrato
  JOIN cidade c ON c.codigodacidade = ct.cidade
  JOIN regional r ON r.codigo = c.codigo_regional
  LEFT JOIN clientes cl ON cl.cidade = ct.cidade AND cl.codigocliente = ct.codigodocliente
  WHERE coalesce(cl.nome, '') NOT ILIKE '%MASTER%' AND coalesce(cl.nome, '') NOT ILIKE '%RBC%'
    AND c.nomedacidade NOT ILIKE '%TESTE%' AND p.descricaosituacaocontrato IS NOT NULL
    AND r.descricao NOT IN ('ALUGUEIS', 'AXIS', 'INATIVO')
    AND c.nomedacidade NOT IN ('ALUGUEIS', 'AXIS TELECOM', 'SAO TOME DAS LETRAS')),
atraso AS (
  SELECT *, coalesce(valorpacotedesconto, 0) AS v FROM pacotes
  WHERE descricaosituacaocontrato IN ('Conectado/Inadimplente Parcial', 'Conectado/Inadimplente Total', 'Inadimplente')),
taxas AS (
  SELECT a.descricaosituacaocontrato AS s,
         CAST(coalesce(sum(v) FILTER (p.descricaosituacaocontrato = 'Cancelado'), 0) AS DOUBLE) / nullif(sum(v), 0) AS taxa
  FROM atraso a JOIN pacotes p ON p.idpacote = a.idpacote AND p.dataposicao = a.dataposicao + 30
  GROUP BY 1)
SELECT id_regional_imanager, regional, descricaosituacaocontrato, count(*) AS pacotes, sum(v) AS exposicao,
       any_value(taxa) AS taxa, CAST(sum(v) AS DOUBLE) * any_value(taxa) AS provisao
FROM atraso LEFT JOIN taxas ON s = descricaosituacaocontrato
WHERE dataposicao = (SELECT max(dataposicao) FROM pacotesdiarios)
GROUP BY 1, 2, 3
