-- Per month with snapshots: customers with active packages on its last snapshot day but no bill,
-- and billed customers without an active package.
WITH closing AS (
  SELECT CAST(date_trunc('month', dataposicao) AS DATE) AS mes, max(dataposicao) AS dia
  FROM pacotesdiarios WHERE dataposicao IS NOT NULL GROUP BY 1
), held AS (
  SELECT c.mes, k.cidade, k.codigodocliente AS codigocliente,
         sum(coalesce(p.valorpacotedesconto, 0)) AS valor
  FROM (SELECT DISTINCT * FROM pacotesdiarios) p
  JOIN closing c ON p.dataposicao = c.dia
  JOIN contratos k ON k.id = p.idcontrato
  WHERE p.descricaosituacaocontrato IN ('Conectado/Ativo', 'Conectado/Inadimplente Parcial',
                                        'Conectado/Inadimplente Total', 'Inadimplente')
  GROUP BY 1, 2, 3
), billed AS (
  SELECT c.mes, b.codigodacidade AS cidade, b.cliente AS codigocliente,
         sum(coalesce(b.valordocumento, 0)) AS valor
  FROM docreceber b
  JOIN closing c ON CAST(date_trunc('month', b.d_datafaturamento) AS DATE) = c.mes
  WHERE coalesce(b.boletoequipamento, 0) = 0 AND coalesce(b.reparcelamento, 0) = 0
  GROUP BY 1, 2, 3
), gaps AS (
  SELECT mes, cidade, codigocliente, 'sem_fatura' AS situacao,
         valor AS valor_pacotes, 0 AS valor_faturado
  FROM held ANTI JOIN billed USING (mes, cidade, codigocliente)
  UNION ALL
  SELECT mes, cidade, codigocliente, 'sem_contrato_ativo', 0, valor
  FROM billed ANTI JOIN held USING (mes, cidade, codigocliente)
)
SELECT * FROM gaps g
WHERE NOT EXISTS (SELECT 1 FROM clientes c
                  WHERE c.cidade = g.cidade AND c.codigocliente = g.codigocliente
                    AND (c.nome ILIKE '%MASTER%' OR c.nome ILIKE '%RBC%'))
  AND NOT EXISTS (SELECT 1 FROM cidade c
                  WHERE c.codigodacidade = g.cidade AND c.nomedacidade ILIKE '%TESTE%')
