-- Contracts going from an active status to Cancelado between consecutive snapshot days, per
-- day and CRM region, with the contracts active the day before and the churn rate.
WITH keyed AS (
  SELECT idcontrato, dataposicao,
         upper(trim(regexp_replace(descricaosituacaocontrato, '\s+', ' ', 'g'))) AS k
  FROM pacotesdiarios WHERE idcontrato IS NOT NULL AND dataposicao IS NOT NULL),
state AS (
  SELECT idcontrato, dataposicao,
         bool_or(coalesce(k IN ('CONECTADO/ATIVO', 'CONECTADO/INADIMPLENTE PARCIAL',
                                'CONECTADO/INADIMPLENTE TOTAL', 'INADIMPLENTE'), false))
           AS active,
         bool_or(coalesce(k = 'CANCELADO', false)) AS cancelled
  FROM keyed GROUP BY 1, 2),
days AS (
  SELECT dataposicao, lead(dataposicao) OVER (ORDER BY dataposicao) AS next_day
  FROM (SELECT DISTINCT dataposicao FROM pacotesdiarios WHERE dataposicao IS NOT NULL)),
steps AS (
  SELECT s.*, d.next_day,
         s.lead_day = d.next_day AND s.lead_cancelled AND NOT s.lead_active AS churned
  FROM (SELECT *, lead(dataposicao) OVER w AS lead_day, lead(active) OVER w AS lead_active,
               lead(cancelled) OVER w AS lead_cancelled
        FROM state WINDOW w AS (PARTITION BY idcontrato ORDER BY dataposicao)) s
  JOIN days d USING (dataposicao)
  WHERE s.active AND d.next_day IS NOT NULL),
regions AS (
  SELECT ct.id AS id_contrato, r.id AS id_regional_imanager, r.descricao AS regional,
         coalesce(cl.nome, '') ILIKE '%MASTER%' OR coalesce(cl.nome, '') ILIKE '%RBC%'
           OR coalesce(c.nomedacidade, '') ILIKE '%TESTE%' AS excluded
  FROM contratos ct
  LEFT JOIN cidade c ON c.codigodacidade = ct.cidade
  LEFT JOIN regional r ON r.codigo = c.codigo_regional
  LEFT JOIN clientes cl ON cl.cidade = ct.cidade AND cl.codigocliente = ct.codigodocliente),
per_contract AS (
  SELECT st.next_day AS dataposicao, st.dataposicao AS dia_anterior, rg.id_regional_imanager,
         rg.regional, st.idcontrato, bool_or(st.churned) AS churned
  FROM steps st LEFT JOIN regions rg ON rg.id_contrato = st.idcontrato
  WHERE NOT coalesce(rg.excluded, false)
  GROUP BY 1, 2, 3, 4, 5)
SELECT dataposicao, dia_anterior, id_regional_imanager, regional,
       count(*) AS ativos_dia_anterior,
       count(*) FILTER (WHERE churned) AS cancelados,
       round(count(*) FILTER (WHERE churned) / count(*), 6) AS taxa_cancelamento
FROM per_contract GROUP BY 1, 2, 3, 4
