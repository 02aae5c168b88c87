"""Declared schemas of every source table and fact. Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B, _F = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                          T.BooleanType(), T.DoubleType())
MONEY = T.DecimalType(14, 2)
MONEY_SUM = T.DecimalType(24, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Month columns of a budget sheet, January first.
BUDGET_MONTHS: tuple[str, ...] = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set",
                                  "out", "nov", "dez")

SOURCES: dict[str, T.StructType] = {
    "lancamentos": _struct(("arquivo", _S), ("linha", _L), ("data", _S), ("conta", _S),
                           ("cidade_apos_rateio", _S), ("documento", _S), ("historico", _S),
                           ("total_re", _F)),
    "plano_contas": _struct(("linha", _L), ("conta", _S), ("item", _S), ("detalhe", _S),
                            ("natureza", _S)),
    "regional": _struct(("id", _L), ("codigo", _L), ("descricao", _S)),
    "cidade": _struct(("id", _L), ("codigodacidade", _L), ("nomedacidade", _S),
                      ("codigo_regional", _L)),
    "clientes": _struct(("cidade", _L), ("codigocliente", _L), ("nome", _S), ("cpf_cnpj", _S),
                        ("data_cadastro", _D)),
    "contratos": _struct(("id", _L), ("cidade", _L), ("codigodocliente", _L),
                         ("data_ativacao", _D), ("plano", _S)),
    "pacotesdiarios": _struct(("dataposicao", _D), ("idcontrato", _L), ("idpacote", _L),
                              ("descricaosituacaocontrato", _S), ("valorpacotedesconto", MONEY)),
    "docreceber": _struct(("id", _L), ("codigodacidade", _L), ("cliente", _L),
                          ("d_datafaturamento", _D), ("d_datavencimento", _D),
                          ("valordocumento", MONEY), ("boletoequipamento", _I),
                          ("reparcelamento", _I)),
    "dim_cidades": _struct(("id_cidade", _L), ("nome_cidade", _S), ("codigo_ibge", _S),
                           ("uf", _S), ("id_cidade_imanager", _L), ("id_cidade_protheus", _L),
                           ("status", _S)),
    "dim_regionais": _struct(("id_regional", _L), ("nome_regional", _S),
                             ("id_regional_imanager", _L), ("id_regional_protheus", _L),
                             ("status", _S)),
    "dim_regional_cidade": _struct(("id_regcid", _L), ("id_cidade", _L), ("id_regional", _L),
                                   ("id_tempo", _I), ("vigente_de", _D), ("vigente_ate", _D),
                                   ("flag_atual", _B)),
    "dim_contabil": _struct(("dimensao", _S), ("id_membro", _L), ("nome", _S)),
    "orcamento": _struct(("id", _L), ("ano", _I), ("unidade", _S), ("versao", _I), ("conta", _S),
                         ("cidade", _S), *[(m, MONEY) for m in BUDGET_MONTHS]),
}

# Columns each stage reads, by exact name.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "lancamentos": ("conta", "cidade_apos_rateio", "data", "total_re"),
    "plano_contas": ("conta", "item", "detalhe", "natureza"),
    "pacotesdiarios": ("dataposicao", "idcontrato", "descricaosituacaocontrato",
                       "valorpacotedesconto"),
    "contratos": ("id", "cidade", "codigodocliente"),
    "clientes": ("cidade", "codigocliente", "nome", "cpf_cnpj"),
    "cidade": ("id", "codigodacidade", "nomedacidade", "codigo_regional"),
    "regional": ("id", "codigo", "descricao"),
    "docreceber": ("id", "codigodacidade", "cliente", "d_datafaturamento", "valordocumento",
                   "boletoequipamento", "reparcelamento"),
    "dim_cidades": ("id_cidade", "nome_cidade", "id_cidade_imanager"),
    "dim_regionais": ("id_regional", "id_regional_imanager"),
    "dim_regional_cidade": ("id_regcid", "id_cidade", "id_regional", "vigente_de", "vigente_ate"),
    "dim_contabil": ("dimensao", "id_membro", "nome"),
}

LEDGER_FACT_COLUMNS: tuple[str, ...] = (
    "id_tempo", "id_item", "id_natureza", "id_detalhe", "id_conta", "id_regcid", "valor")
LEDGER_FACT_KEYS: tuple[str, ...] = LEDGER_FACT_COLUMNS[:-1]

CUSTOMER_FACT_COLUMNS: tuple[str, ...] = (
    "id_tempo", "id_regional", "id_cidade", "tipo_documento", "qtde_contratos",
    "aguardando_conexao", "cancelado", "conectado_ativo", "conectado_inadimplente_parcial",
    "conectado_inadimplente_total", "inadimplente", "pausado", "total_clientes_ativos")
CUSTOMER_FACT_KEYS: tuple[str, ...] = ("id_tempo", "id_regional", "id_cidade", "tipo_documento")

REVENUE_FACT_COLUMNS: tuple[str, ...] = (
    "id_tempo", "id_regional", "id_cidade", "tipo_documento", "qtd_docs", "valor_total")
REVENUE_FACT_KEYS: tuple[str, ...] = ("id_tempo", "id_regional", "id_cidade", "tipo_documento")
