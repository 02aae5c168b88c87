-- Every customer classified by the digits of its tax id.
SELECT cidade, codigocliente,
       regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g') AS digits,
       CASE WHEN length(regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g')) <= 11
            THEN 'CPF' ELSE 'CNPJ' END AS tipo_documento,
       length(regexp_replace(coalesce(cpf_cnpj, ''), '[^0-9]', '', 'g')) IN (11, 14) AS valid_length
FROM clientes
