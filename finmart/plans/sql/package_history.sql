-- One row per package and unbroken run of snapshot days with the same contract, status and price.
WITH dias AS (
    SELECT dataposicao, row_number() OVER (ORDER BY dataposicao) AS n, lead(dataposicao) OVER (ORDER BY dataposicao) AS seguinte
    FROM (SELECT DISTINCT dataposicao FROM pacotesdiarios)
), linhas AS (
    SELECT DISTINCT idpacote, idcontrato, descricaosituacaocontrato, valorpacotedesconto, dataposicao FROM pacotesdiarios
), grupos AS (
    SELECT l.*, n, seguinte, n - row_number() OVER (
        PARTITION BY idpacote, idcontrato, descricaosituacaocontrato, valorpacotedesconto ORDER BY n) AS grupo
    FROM linhas l JOIN dias USING (dataposicao)
)
SELECT idpacote, idcontrato, descricaosituacaocontrato, valorpacotedesconto, min(dataposicao) AS vigente_de,
       arg_max(struct_pack(d := seguinte), n).d AS vigente_ate, arg_max(struct_pack(d := seguinte), n).d IS NULL AS flag_atual,
       count(*) AS dias
FROM grupos GROUP BY idpacote, idcontrato, descricaosituacaocontrato, valorpacotedesconto, grupo
