-- Loaded rows of the customer-base fact for every snapshot day.
SELECT * FROM (
WITH ex AS (
  SELECT p.dataposicao AS data, r.id AS id_regional_imanager, r.descricao AS regional,
         c.id AS id_cidade_imanager, c.nomedacidade AS cidade, p.descricaosituacaocontrato AS s,
         CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
              THEN 'CPF' ELSE 'CNPJ' END AS tipo_documento,
         count(DISTINCT ct.id) AS n
  FROM pacotesdiarios p
  LEFT JOIN contratos ct ON ct.id = p.idcontrato
  LEFT JOIN cidade c ON c.codigodacidade = ct.cidade
  LEFT JOIN regional r ON r.codigo = c.codigo_regional
  LEFT JOIN clientes cl ON cl.cidade = ct.cidade AND cl.codigocliente = ct.codigodocliente
  WHERE coalesce(cl.nome, '') NOT ILIKE '%MASTER%' AND coalesce(cl.nome, '') NOT ILIKE '%RBC%'
    AND coalesce(c.nomedacidade, '') NOT ILIKE '%TESTE%'
  GROUP BY 1, 2, 3, 4, 5, 6, 7),
pv AS (
  SELECT data, id_regional_imanager, regional, id_cidade_imanager, cidade, tipo_documento,
         sum(CASE WHEN s = 'Aguardando Conexão' THEN n ELSE 0 END) AS aguardando_conexao,
         sum(CASE WHEN s = 'Cancelado' THEN n ELSE 0 END) AS cancelado,
         sum(CASE WHEN s = 'Conectado/Ativo' THEN n ELSE 0 END) AS conectado_ativo,
         sum(CASE WHEN s = 'Conectado/Inadimplente Parcial' THEN n ELSE 0 END)
           AS conectado_inadimplente_parcial,
         sum(CASE WHEN s = 'Conectado/Inadimplente Total' THEN n ELSE 0 END)
           AS conectado_inadimplente_total,
         sum(CASE WHEN s = 'Inadimplente' THEN n ELSE 0 END) AS inadimplente,
         sum(CASE WHEN s = 'Pausado' THEN n ELSE 0 END) AS pausado
  FROM ex
  WHERE data IS NOT NULL AND id_regional_imanager IS NOT NULL AND regional IS NOT NULL
    AND id_cidade_imanager IS NOT NULL AND cidade IS NOT NULL AND tipo_documento IS NOT NULL
    AND s IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT CASE WHEN pv.data BETWEEN DATE '2020-01-01' AND DATE '2026-12-31'
            THEN CAST(strftime(pv.data, '%Y%m%d') AS INTEGER) END AS id_tempo,
       dr.id_regional, dc.id_cidade, upper(trim(pv.tipo_documento)) AS tipo_documento,
       CAST(aguardando_conexao + cancelado + conectado_ativo + conectado_inadimplente_parcial
            + conectado_inadimplente_total + inadimplente + pausado AS BIGINT) AS qtde_contratos,
       CAST(aguardando_conexao AS BIGINT) AS aguardando_conexao,
       CAST(cancelado AS BIGINT) AS cancelado, CAST(conectado_ativo AS BIGINT) AS conectado_ativo,
       CAST(conectado_inadimplente_parcial AS BIGINT) AS conectado_inadimplente_parcial,
       CAST(conectado_inadimplente_total AS BIGINT) AS conectado_inadimplente_total,
       CAST(inadimplente AS BIGINT) AS inadimplente, CAST(pausado AS BIGINT) AS pausado,
       CAST(conectado_ativo + conectado_inadimplente_parcial + conectado_inadimplente_total
            + inadimplente AS BIGINT) AS total_clientes_ativos
FROM pv
LEFT JOIN dim_regionais dr ON dr.id_regional_imanager = pv.id_regional_imanager
LEFT JOIN dim_cidades dc ON dc.id_cidade_imanager = pv.id_cidade_imanager
WHERE pv.regional NOT IN ('ALUGUEIS', 'AXIS', 'INATIVO')
  AND pv.cidade NOT IN ('ALUGUEIS', 'AXIS TELECOM', 'SAO TOME DAS LETRAS')
) f
WHERE id_tempo IS NOT NULL AND id_regional IS NOT NULL AND id_cidade IS NOT NULL
