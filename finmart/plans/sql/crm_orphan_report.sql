-- Child rows per CRM relation and those whose parent is missing.
SELECT 'package_contract' AS relation, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM contratos c WHERE c.id = p.idcontrato))
            AS BIGINT) AS orphans FROM pacotesdiarios p
UNION ALL
SELECT 'contract_customer', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM clientes cl WHERE cl.cidade = c.cidade AND cl.codigocliente = c.codigodocliente))
FROM contratos c
UNION ALL
SELECT 'contract_city', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM cidade ci WHERE ci.codigodacidade = c.cidade)) FROM contratos c
UNION ALL
SELECT 'city_region', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM regional r WHERE r.codigo = ci.codigo_regional)) FROM cidade ci
UNION ALL
SELECT 'bill_customer', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM clientes cl WHERE cl.cidade = d.codigodacidade AND cl.codigocliente = d.cliente))
FROM docreceber d
UNION ALL
SELECT 'bill_city', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM cidade ci WHERE ci.codigodacidade = d.codigodacidade)) FROM docreceber d
