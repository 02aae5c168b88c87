-- Every day of the snapshot span with rows, contracts, repeated rows and a missing flag.
WITH span AS (SELECT min(dataposicao) AS lo, max(dataposicao) AS hi FROM pacotesdiarios),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dataposicao
         FROM span),
per AS (SELECT dataposicao, count(*) AS rows, count(DISTINCT idcontrato) AS contracts,
               count(*) - count(DISTINCT (dataposicao, idcontrato, idpacote,
                                          descricaosituacaocontrato, valorpacotedesconto))
                 AS repeats
        FROM pacotesdiarios GROUP BY 1)
SELECT d.dataposicao, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(p.contracts, 0) AS BIGINT) AS contracts,
       CAST(coalesce(p.repeats, 0) AS BIGINT) AS repeats, coalesce(p.rows, 0) = 0 AS missing
FROM days d LEFT JOIN per p USING (dataposicao)
