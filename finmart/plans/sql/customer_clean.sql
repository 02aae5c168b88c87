-- The 2025-01-15 extract pivoted into status columns, pseudo entries dropped, totals added.
WITH ex AS (
  SELECT DISTINCT p.dataposicao AS data, r.id AS id_regional_imanager, r.descricao AS regional,
         c.id AS id_cidade_imanager, c.nomedacidade AS cidade, p.descricaosituacaocontrato AS s,
         CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
              THEN 'CPF' ELSE 'CNPJ' END AS tipo_documento,
         count(DISTINCT ct.id) OVER (PARTITION BY p.dataposicao, r.id, r.descricao, c.id,
             c.nomedacidade, p.descricaosituacaocontrato,
             CASE WHEN length(regexp_replace(coalesce(cl.cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
                  THEN 'CPF' ELSE 'CNPJ' END) AS n
  FROM pacotesdiarios p
  LEFT JOIN contratos ct ON ct.id = p.idcontrato
  LEFT JOIN cidade c ON c.codigodacidade = ct.cidade
  LEFT JOIN regional r ON r.codigo = c.codigo_regional
  LEFT JOIN clientes cl ON cl.cidade = ct.cidade AND cl.codigocliente = ct.codigodocliente
  WHERE p.dataposicao = DATE '2025-01-15'
    AND coalesce(cl.nome, '') NOT ILIKE '%MASTER%' AND coalesce(cl.nome, '') NOT ILIKE '%RBC%'
    AND coalesce(c.nomedacidade, '') NOT ILIKE '%TESTE%'),
pv AS (
  SELECT data, id_regional_imanager, regional, id_cidade_imanager, cidade, tipo_documento,
         CAST(sum(CASE WHEN s = 'Aguardando Conexão' THEN n ELSE 0 END) AS BIGINT) AS aguardando_conexao,
         CAST(sum(CASE WHEN s = 'Cancelado' THEN n ELSE 0 END) AS BIGINT) AS cancelado,
         CAST(sum(CASE WHEN s = 'Conectado/Ativo' THEN n ELSE 0 END) AS BIGINT) AS conectado_ativo,
         CAST(sum(CASE WHEN s = 'Conectado/Inadimplente Parcial' THEN n ELSE 0 END) AS BIGINT)
           AS conectado_inadimplente_parcial,
         CAST(sum(CASE WHEN s = 'Conectado/Inadimplente Total' THEN n ELSE 0 END) AS BIGINT)
           AS conectado_inadimplente_total,
         CAST(sum(CASE WHEN s = 'Inadimplente' THEN n ELSE 0 END) AS BIGINT) AS inadimplente,
         CAST(sum(CASE WHEN s = 'Pausado' THEN n ELSE 0 END) AS BIGINT) AS pausado
  FROM ex
  WHERE data IS NOT NULL AND id_regional_imanager IS NOT NULL AND regional IS NOT NULL
    AND id_cidade_imanager IS NOT NULL AND cidade IS NOT NULL AND tipo_documento IS NOT NULL
    AND s IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT *, CAST(aguardando_conexao + cancelado + conectado_ativo + conectado_inadimplente_parcial
               + conectado_inadimplente_total + inadimplente + pausado AS BIGINT) AS qtde_contratos,
       CAST(conectado_ativo + conectado_inadimplente_parcial + conectado_inadimplente_total
            + inadimplente AS BIGINT) AS total_clientes_ativos
FROM pv
WHERE regional NOT IN ('ALUGUEIS', 'AXIS', 'INATIVO')
  AND cidade NOT IN ('ALUGUEIS', 'AXIS TELECOM', 'SAO TOME DAS LETRAS')
