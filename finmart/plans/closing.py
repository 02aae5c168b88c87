"""Month-end reports that set the warehouse facts against each other.

* the ledger's totals per accounting period, to sign off the month;
* billed value against the revenue booked in the ledger;
* customers with active packages but no bill, and the reverse;
* revenue, cost and margin per active customer and sales region.

Facts are summed per month first; everything after that works on rows bounded by the calendar,
the regions and the chart of accounts. Only the billing gaps are a report on customers, and they
are grouped by customer throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.functions import contains_any_ci, key_month, key_year, month_start
from finmart.operators import lookups
from finmart.plans import customers, ledger, revenue, warehouse
from finmart.rules import ACTIVE_STATUS_COLUMNS, REVENUE_NATURES, CustomerRules
from finmart.schemas import MONEY_SUM
from finmart.sources.tables import Tables


def _money(c: Column) -> Column:
    """An amount as money, 0 when there is nothing to sum."""
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def month_close(entries: DataFrame, natures: lookups.Dimension) -> DataFrame:
    """Entries and total of every nature per accounting period, with the change since the
    previous close.

    ``entries`` holds the loaded ledger rows with the ``competencia`` of their workbook. A nature
    without entries in a period shows zeros. Entries whose workbook names no period are listed
    under a null period that has no previous close."""
    sums = (entries.groupBy("competencia", "id_natureza")
            .agg(F.count(F.lit(1)).alias("lancamentos"), _money(F.sum("valor")).alias("total")))
    # one row per period, so that the natures of all periods can be listed in each of them
    periods = sums.groupBy("competencia").agg(F.map_from_entries(F.collect_list(F.struct(
        "id_natureza", F.struct("lancamentos", "total")))).alias("por_natureza"))
    everywhere = F.array_distinct(F.flatten(
        F.collect_list(F.map_keys("por_natureza")).over(Window.partitionBy(F.lit(1)))))
    grid = periods.select("competencia", "por_natureza", everywhere.alias("naturezas")).select(
        "competencia", "por_natureza", F.explode("naturezas").alias("id_natureza"))
    found = F.try_element_at("por_natureza", F.col("id_natureza"))
    rows = grid.select("competencia", "id_natureza",
                       F.coalesce(found["lancamentos"], F.lit(0)).cast("long").alias("lancamentos"),
                       _money(found["total"]).alias("total"))
    earlier = Window.partitionBy("id_natureza").orderBy(F.col("competencia").asc_nulls_last())
    rows = rows.withColumn("total_anterior", F.when(F.col("competencia").isNotNull(),
                                                    F.lag("total").over(earlier)))
    rows = lookups.lookup(rows, natures, [(F.col("id_natureza"), "id_natureza")],
                          [F.col("natureza")])
    return rows.select("competencia", "id_natureza", "natureza", "lancamentos", "total",
                       "total_anterior",
                       (F.col("total") - F.col("total_anterior")).cast(MONEY_SUM)
                       .alias("variacao"))


def billed_against_booked(billed: DataFrame, fact: DataFrame,
                          natures: lookups.Dimension) -> DataFrame:
    """Billed value and ledger revenue per calendar month, with their difference.

    ``billed`` is the loaded revenue fact, ``fact`` the loaded ledger fact. An entry counts in
    the month of its own date. A side without rows in a month counts as 0."""
    month = [key_year(F.col("id_tempo")).alias("ano"), key_month(F.col("id_tempo")).alias("mes")]
    booked = fact.groupBy(*month, "id_natureza").agg(F.sum("valor").alias("contabil"))
    booked = lookups.lookup(booked, natures, [(F.col("id_natureza"), "id_natureza")],
                            [F.col("natureza")])
    booked = booked.where(F.upper("natureza").isin(*REVENUE_NATURES)).select("ano", "mes",
                                                                             "contabil")
    bills = billed.groupBy(*month).agg(F.sum("valor_total").alias("faturado"))
    both = (bills.unionByName(booked, allowMissingColumns=True).groupBy("ano", "mes")
            .agg(_money(F.sum("faturado")).alias("faturado"),
                 _money(F.sum("contabil")).alias("contabil"))
            .withColumn("diferenca", (F.col("faturado") - F.col("contabil")).cast(MONEY_SUM)))
    return both.withColumn("pct", _ratio(F.col("diferenca"), F.abs("contabil")))


def billing_gaps(t: Tables, rules: CustomerRules = customers.DEFAULT_RULES) -> DataFrame:
    """Customers with active packages on a month's closing day or with bills of that month, but
    not with both.

    The closing day is the month's last snapshot day; months without one are left out, as are
    house accounts and test cities. Packages delivered twice count once."""
    active_labels = [label for label, col in rules.status_columns if col in ACTIVE_STATUS_COLUMNS]
    packages = t.pacotesdiarios
    # one row per calendar month of the snapshots
    closing = (packages.where(F.col("dataposicao").isNotNull())
               .groupBy(month_start(F.col("dataposicao")).alias("mes"))
               .agg(F.max("dataposicao").alias("dia")))
    active = (packages.where(F.col("descricaosituacaocontrato").isin(*active_labels))
              .join(F.broadcast(closing), F.col("dataposicao") == F.col("dia"))
              .select("mes", "idcontrato", "idpacote", "descricaosituacaocontrato",
                      "valorpacotedesconto").distinct())
    contracts = t.contratos.select("id", "cidade", F.col("codigodocliente").alias("codigocliente"))
    held = (active.join(contracts, F.col("idcontrato") == F.col("id"))
            .select("mes", "cidade", "codigocliente", F.lit(True).alias("ativo"),
                    F.col("valorpacotedesconto").alias("valor_pacotes")))
    billed = (revenue.filtered_bills(t, None)
              .withColumn("mes", month_start(F.col("d_datafaturamento")))
              .join(F.broadcast(closing.select("mes")), "mes", "left_semi")
              .select("mes", F.col("codigodacidade").alias("cidade"),
                      F.col("cliente").alias("codigocliente"), F.lit(True).alias("cobrado"),
                      F.col("valordocumento").alias("valor_faturado")))
    both = (held.unionByName(billed, allowMissingColumns=True)
            .groupBy("mes", "cidade", "codigocliente")
            .agg(F.count("ativo").alias("pacotes"), F.count("cobrado").alias("contas"),
                 _money(F.sum("valor_pacotes")).alias("valor_pacotes"),
                 _money(F.sum("valor_faturado")).alias("valor_faturado")))
    house = (t.clientes.where(contains_any_ci(F.col("nome"), rules.excluded_name_patterns))
             .select("cidade", "codigocliente"))
    tests = (t.cidade.where(contains_any_ci(F.col("nomedacidade"), rules.excluded_city_patterns))
             .select(F.col("codigodacidade").alias("cidade")))
    return (both.where((F.col("pacotes") == 0) | (F.col("contas") == 0))
            .join(house, ["cidade", "codigocliente"], "left_anti")
            .join(tests, "cidade", "left_anti")
            .select("mes", "cidade", "codigocliente",
                    F.when(F.col("contas") == 0, "sem_fatura").otherwise("sem_contrato_ativo")
                    .alias("situacao"), "valor_pacotes", "valor_faturado"))


def unit_economics(base: DataFrame, billed: DataFrame, region_costs: DataFrame) -> DataFrame:
    """Billed revenue, ledger cost and margin per active customer, by month and sales region.

    ``base`` is the month-end customer base and decides which months and regions appear;
    ``billed`` is the loaded revenue fact, ``region_costs`` the monthly revenue and cost view."""
    keys = ["mes", "id_regional"]
    active = base.groupBy(*keys).agg(F.coalesce(F.sum("total_clientes_ativos"), F.lit(0))
                                     .cast("long").alias("clientes_ativos"))
    bills = (billed.groupBy(F.floor(F.col("id_tempo") / 100).cast("int").alias("mes"),
                            "id_regional").agg(F.sum("valor_total").alias("faturado")))
    costs = region_costs.select((F.col("ano") * 100 + F.col("mes")).alias("mes"), "id_regional",
                                (-F.col("custo")).alias("custo"))
    rows = (active.join(bills, keys, "left").join(costs, keys, "left")
            .select(*keys, "clientes_ativos", _money(F.col("faturado")).alias("faturado"),
                    _money(F.col("custo")).alias("custo"))
            .withColumn("margem", (F.col("faturado") - F.col("custo")).cast(MONEY_SUM)))
    each = {"receita_por_cliente": "faturado", "custo_por_cliente": "custo",
            "margem_por_cliente": "margem"}
    return rows.select("*", *[_ratio(F.col(c), F.col("clientes_ativos")).alias(name)
                              for name, c in each.items()])


# ---- jobs: (spark, source_dir) entry points ----

def _natures(t: Tables) -> lookups.Dimension:
    [natures] = lookups.validate([warehouse.member_names(t, "natureza", "id_natureza",
                                                         "natureza")])
    return natures


def ledger_month_close_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of the loaded ledger entries per accounting period and nature."""
    t = Tables(spark, source_dir)
    loaded = ledger.ledger_trace(t).where(~F.col("excluded") & F.col("loadable"))
    entries = loaded.select(ledger.competencia(F.col("arquivo")).alias("competencia"),
                            "id_natureza", "valor")
    return month_close(entries, _natures(t))


def revenue_vs_ledger_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly billed value from the CRM against the revenue booked in the ledger."""
    t = Tables(spark, source_dir)
    return billed_against_booked(revenue.loadable_revenue(t),
                                 ledger.fact_view(ledger.ledger_trace(t)), _natures(t))


def billing_gap_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers without a bill and billed customers without an active package."""
    return billing_gaps(Tables(spark, source_dir))


def region_unit_economics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin per active customer, by month and sales region."""
    t = Tables(spark, source_dir)
    costs = warehouse.region_revenue_cost(ledger.fact_view(ledger.ledger_trace(t)), t)
    base = customers.customer_base_month_end(customers.loadable_customers(t))
    return unit_economics(base, revenue.loadable_revenue(t), costs)
