"""Maintenance of the whole warehouse: the scheduled refresh, and a retry of refused ledger rows.

A refresh writes all of its tables into a release folder of its own. Only when every check has
passed and every table is written does one more row in the table ``_releases`` make that release
the current one. A refresh that stops half-way therefore leaves the published tables as they were.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.errors import GateError
from finmart.functions import key_year, parse_day
from finmart.operators.bridge import history_update
from finmart.plans import audits, customers, ledger, revenue, warehouse
from finmart.schemas import LEDGER_FACT_COLUMNS, MONEY_SUM, SOURCES
from finmart.sources import sinks
from finmart.sources.tables import Tables

log = logging.getLogger("finmart.load")

FACT_PARTITIONS = {"fato_dre": ["ano"], "fato_clientes": ["ano", "id_tempo"],
                   "fato_receita_doc": ["ano", "id_tempo"]}
_RELEASES = "pasta string, publicado timestamp"


def current_release(spark: SparkSession, root: str) -> str | None:
    """Folder of the published tables below ``root``; None before the first refresh."""
    if sinks.partition_layout(spark, f"{root}/_releases") is None:
        return None
    newest = (spark.read.schema(_RELEASES).parquet(f"{root}/_releases")
              .agg(F.max_by("pasta", "publicado")).first())
    return newest[0]


def refresh(spark: SparkSession, source_dir: str, root: str, release: str,
            bridge_day: str = "2025-01-01") -> DataFrame:
    """Rebuild the seven warehouse tables in the new folder ``release`` and publish them together.

    Refuses before any write when a required column is missing or a published fact has another
    partitioning; refuses to publish when a lookup key repeats or a taxpayer type is unknown.
    Returns one row per table: its rows, what its load refused, and its total amount."""
    missing = audits.required_columns_check(spark, source_dir).collect()
    if missing:
        raise GateError(f"missing columns: {[tuple(r) for r in missing]}", missing)
    published = current_release(spark, root)
    for fact, partitions in FACT_PARTITIONS.items() if published else ():
        sinks.require_layout(spark, f"{published}/{fact}", partitions)

    t = Tables(spark, source_dir)
    rows: dict[str, tuple] = {}

    def stored(name: str, df: DataFrame) -> DataFrame:
        rows[name] = (sinks.write_counted(df, f"{release}/{name}"), None, None)
        return sinks.read_back(spark, f"{release}/{name}", df.schema)

    accounts = stored("dim_contabil", audits.dimension_member_upsert(t))
    bridge = stored("dim_regional_cidade", history_update(
        t.dim_regional_cidade, audits.crm_regions_now(t), parse_day(bridge_day)))
    t = t.replacing("dim_contabil", accounts).replacing("dim_regional_cidade", bridge)

    def loaded(name: str, load, amount: str | None) -> DataFrame:
        load.release()
        fact = sinks.read_back(spark, f"{release}/{name}", load.loaded.schema)
        total = fact.agg(F.sum(amount)).first()[0] or 0 if amount else None
        rows[name] = (load.rows_loaded, load.rows_quarantined, total)
        return fact

    def paths(name: str) -> dict[str, str]:
        return {"fact_path": f"{release}/{name}",
                "quarantine_path": f"{release}/{name}_quarentena"}

    entries = loaded("fato_dre", ledger.load_ledger(spark, ledger.ledger_trace(t),
                                                    **paths("fato_dre")), "valor")
    loaded("fato_clientes", customers.load_customers(spark, t, None, **paths("fato_clientes")),
           None)
    loaded("fato_receita_doc", revenue.load_revenue(spark, t, None, **paths("fato_receita_doc")),
           "valor_total")
    stored("income_statement_view", warehouse.income_statement(entries, t))
    stored("region_revenue_cost_view", warehouse.region_revenue_cost(entries, t))

    (spark.range(1).select(F.lit(release).alias("pasta"), F.current_timestamp().alias("publicado"))
     .coalesce(1).write.mode("append").parquet(f"{root}/_releases"))
    log.info("published %s", release)
    summary = spark.createDataFrame(
        [(name, n, refused, None if total is None else str(total))
         for name, (n, refused, total) in rows.items()],
        "tabela string, linhas bigint, quarentena bigint, valor string")
    return summary.withColumn("valor", F.col("valor").cast(MONEY_SUM))


_ATTEMPTS = "tentativa int, pasta string"


def refused_rows(spark: SparkSession, pending_path: str) -> tuple[int, DataFrame]:
    """Number of the last finished attempt below ``pending_path``, and the source rows it refused."""
    last = (spark.read.schema(_ATTEMPTS).parquet(f"{pending_path}/_tentativas")
            .agg(F.max(F.struct("tentativa", "pasta"))).first()[0])
    return last["tentativa"], sinks.read_back(spark, last["pasta"], SOURCES["lancamentos"])


def load_keeping_sources(spark: SparkSession, t: Tables, dims: ledger.LedgerDimensions,
                         rows: DataFrame, attempt: int, fact_path: str,
                         pending_path: str) -> DataFrame:
    """Load source rows of the ledger, and keep those refused as they came, for a later retry.

    Every attempt writes its refused rows to a folder of its own below ``pending_path``; a row in
    ``_tentativas``, written last, makes them the current ones. An attempt that stops before that
    leaves the rows refused earlier in place. Its repetition has the same number, and as the fact
    is partitioned by ``ano`` and ``lote``, the attempt, it replaces its own rows and loads none
    twice. Returns every row that was not excluded, with its keys and the names of those missing."""
    source = F.struct(*SOURCES["lancamentos"].fieldNames())
    # the trace cleans the source columns, so the row as it came travels in one it passes on
    tr = ledger.trace(rows.withColumn("origem", source), dims, carry=("origem",))
    outcome = tr.where(~F.col("excluded")).select(*LEDGER_FACT_COLUMNS, "missing", "loadable",
                                                  "origem")
    path = fs.fresh_path(spark, "ledger_attempt")  # resolved once for the three uses below
    sinks.write_counted(outcome, path)
    outcome = sinks.read_back(spark, path, outcome.schema)
    sinks.overwrite_periods(
        outcome.where("loadable").select(*LEDGER_FACT_COLUMNS,
                                         key_year(F.col("id_tempo")).alias("ano"),
                                         F.lit(attempt).alias("lote")),
        fact_path, ["ano", "lote"], F.col("lote") == attempt)
    folder = f"{pending_path}/tentativa_{attempt}"
    sinks.write_counted(outcome.where("NOT loadable").select("origem.*"), folder)
    spark.createDataFrame([(attempt, folder)], _ATTEMPTS).coalesce(1).write.mode("append").parquet(
        f"{pending_path}/_tentativas")
    return outcome.select(*LEDGER_FACT_COLUMNS,
                          F.when(~F.col("loadable"), F.col("missing")).alias("missing"))


def retry_refused(spark: SparkSession, t: Tables, fact_path: str, pending_path: str) -> DataFrame:
    """Resolve the refused ledger rows again with the dimensions of ``t``; those that now have all
    keys move to the fact. Returns every row tried, ``missing`` being null for those moved."""
    last, pending = refused_rows(spark, pending_path)
    return load_keeping_sources(spark, t, ledger.ledger_dimensions(t), pending, last + 1,
                                fact_path, pending_path)


# ---- jobs: (spark, source_dir) entry points ----

def warehouse_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh and publish all warehouse tables; returns one row per table."""
    return refresh(spark, source_dir, fs.warehouse_root(spark), fs.fresh_path(spark, "release"))


def ledger_quarantine_reprocess_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ledger, complete the account dimensions, and retry the rows refused before."""
    t = Tables(spark, source_dir)
    fact_path = fs.fresh_path(spark, "fato_dre")
    pending_path = fs.fresh_path(spark, "fato_dre_pendente")
    load_keeping_sources(spark, t, ledger.ledger_dimensions(t), t.lancamentos, 0, fact_path,
                         pending_path)
    completed = audits.dimension_member_upsert(t)
    path = fs.fresh_path(spark, "dim_contabil")
    sinks.write_counted(completed, path)
    t = t.replacing("dim_contabil", sinks.read_back(spark, path, completed.schema))
    return retry_refused(spark, t, fact_path, pending_path)
