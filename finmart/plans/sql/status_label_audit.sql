-- Unknown or null status labels per snapshot day.
SELECT dataposicao, descricaosituacaocontrato AS label, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT idcontrato) AS BIGINT) AS contracts
FROM pacotesdiarios
WHERE descricaosituacaocontrato IS NULL OR descricaosituacaocontrato NOT IN (
  'Aguardando Conexão', 'Cancelado', 'Conectado/Ativo', 'Conectado/Inadimplente Parcial',
  'Conectado/Inadimplente Total', 'Inadimplente', 'Pausado')
GROUP BY 1, 2
