-- Movement of active package value between month-end closings, per region.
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
dias AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS anterior
  FROM (SELECT max(dataposicao) AS d FROM pacotesdiarios GROUP BY date_trunc('month', dataposicao))),
valores AS (
  SELECT dataposicao, id_regional_imanager, regional, idcontrato, sum(coalesce(valorpacotedesconto, 0)) AS v
  FROM pacotes
  WHERE descricaosituacaocontrato IN ('Conectado/Ativo', 'Conectado/Inadimplente Parcial', 'Conectado/Inadimplente Total', 'Inadimplente')
  GROUP BY ALL),
pares AS (
  SELECT dias.d AS fechamento, id_regional_imanager, regional, idcontrato,
         max(v) FILTER (dataposicao = dias.anterior) AS a, max(v) FILTER (dataposicao = dias.d) AS b
  FROM valores JOIN dias ON dataposicao IN (dias.d, dias.anterior) WHERE dias.anterior IS NOT NULL
  GROUP BY ALL),
soma AS (
  SELECT fechamento, id_regional_imanager, regional, coalesce(sum(a), 0) AS inicial,
         coalesce(sum(b) FILTER (a IS NULL), 0) AS novo, coalesce(sum(b - a) FILTER (b > a), 0) AS expansao,
         coalesce(sum(a - b) FILTER (b < a), 0) AS retracao, coalesce(sum(a) FILTER (b IS NULL), 0) AS perdido,
         coalesce(sum(b), 0) AS final
  FROM pares GROUP BY ALL)
SELECT *, CASE WHEN inicial <> 0 THEN CAST(inicial + expansao - retracao - perdido AS DOUBLE) / inicial END AS retencao FROM soma
