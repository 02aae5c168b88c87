-- Bills per billing month through the flag filters and the customer, city, region joins.
WITH b AS (
  SELECT d.id, CAST(date_trunc('month', d.d_datafaturamento) AS DATE) AS mes,
         (coalesce(d.boletoequipamento, 0) = 0 AND coalesce(d.reparcelamento, 0) = 0) AS flags,
         EXISTS (SELECT 1 FROM clientes cl WHERE cl.cidade = d.codigodacidade
                 AND cl.codigocliente = d.cliente) AS has_customer,
         EXISTS (SELECT 1 FROM cidade c WHERE c.codigodacidade = d.codigodacidade) AS has_city,
         EXISTS (SELECT 1 FROM cidade c JOIN regional r ON r.codigo = c.codigo_regional
                 WHERE c.codigodacidade = d.codigodacidade) AS has_region
  FROM docreceber d WHERE d.d_datafaturamento IS NOT NULL)
SELECT mes, CAST(count(DISTINCT id) AS BIGINT) AS bills,
       CAST(count(DISTINCT CASE WHEN flags THEN id END) AS BIGINT) AS flags_ok,
       CAST(count(DISTINCT CASE WHEN flags AND has_customer THEN id END) AS BIGINT) AS customer_ok,
       CAST(count(DISTINCT CASE WHEN flags AND has_customer AND has_city THEN id END) AS BIGINT)
         AS city_ok,
       CAST(count(DISTINCT CASE WHEN flags AND has_customer AND has_region THEN id END) AS BIGINT)
         AS region_ok
FROM b GROUP BY mes
