"""Pieces shared by the three loads: warehouse dimensions and the load-with-quarantine step."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart import session as fs
from finmart.functions import key_year
from finmart.operators.lookups import Dimension
from finmart.operators.shaping import resolve_alias
from finmart.rules import (CITY_CRM_ALIASES, CITY_KEY_ALIASES, REGION_CRM_ALIASES,
                           REGION_KEY_ALIASES)
from finmart.sources import sinks
from finmart.sources.tables import Tables

log = logging.getLogger("finmart.load")


def _crm_dimension(t: Tables, table: str, name: str, key_aliases, crm_aliases,
                   key: str, crm: str) -> Dimension:
    df = t.raw(table)
    pk = resolve_alias(df.columns, list(key_aliases), table)
    fk = resolve_alias(df.columns, list(crm_aliases), table)
    frame = df.select(F.col(pk).try_cast("long").alias(key),
                      F.col(fk).try_cast("long").alias(crm))
    return Dimension(name, frame, (crm,))


def region_crm_dimension(t: Tables) -> Dimension:
    """dim_regionais by CRM region id (column names resolved among accepted spellings)."""
    return _crm_dimension(t, "dim_regionais", "region_crm", REGION_KEY_ALIASES,
                          REGION_CRM_ALIASES, "id_regional", "id_regional_imanager")


def city_crm_dimension(t: Tables) -> Dimension:
    """dim_cidades by CRM city id (column names resolved among accepted spellings)."""
    return _crm_dimension(t, "dim_cidades", "city_crm", CITY_KEY_ALIASES, CITY_CRM_ALIASES,
                          "id_cidade", "id_cidade_imanager")


def all_not_null(cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


@dataclass
class LoadResult:
    """What a load wrote: the loaded rows and the quarantine, read back, and their counts."""

    loaded: DataFrame
    quarantine: DataFrame
    rows_loaded: int
    rows_quarantined: int
    cached: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached rows behind ``loaded`` and ``quarantine``."""
        if self.cached is not None:
            self.cached.unpersist()


def load_with_quarantine(spark: SparkSession, prepared: DataFrame, columns: list[str],
                         keys: list[str], fact_table: str, quarantine_table: str,
                         period_col: str, periods: list[dt.date] | None = None,
                         fact_path: str | None = None,
                         quarantine_path: str | None = None) -> LoadResult:
    """Split prepared rows into loaded (all ``keys`` non-null) and quarantined, and replace
    the periods of this batch in both tables; returns both sets of rows.

    ``prepared`` carries the fact ``columns`` plus ``period_col``, the batch period each row
    came from (a day or a month start). ``periods`` are the periods the batch covers, with or
    without rows; None covers all. The fact is partitioned by year and ``id_tempo``; the
    quarantine by the period, since its rows may lack ``id_tempo``.
    """
    fact_path = fact_path or fs.table_path(spark, fact_table)
    quarantine_path = quarantine_path or fs.table_path(spark, quarantine_table)
    # Persisted once: both writes and the returned rows read it. The returned frames keep
    # it cached; callers done with them call ``LoadResult.release()``.
    staged = prepared.withColumn("__ok", all_not_null(keys)).persist()
    in_fact = in_quarantine = None
    if periods is not None:
        in_fact = F.col("id_tempo").isin([int(f"{day:%Y%m%d}") for day in periods])
        in_quarantine = F.col("periodo").isin([day.isoformat() for day in periods])
    n_q = sinks.overwrite_periods(
        staged.where(~F.col("__ok")).select(*columns, F.col(period_col).cast("string").alias("periodo")),
        quarantine_path, ["periodo"], in_quarantine)
    n_l = sinks.overwrite_periods(
        staged.where(F.col("__ok")).select(*columns, key_year(F.col("id_tempo")).alias("ano")),
        fact_path, ["ano", "id_tempo"], in_fact)
    log.info("%s: %d rows loaded; %s: %d rows quarantined", fact_table, n_l,
             quarantine_table, n_q)
    # The returned frames are the batch's rows (cached), not a lazy read of the shared
    # table, which a later load may rewrite underneath them.
    return LoadResult(staged.where(F.col("__ok")).select(*columns),
                      staged.where(~F.col("__ok")).select(*columns), n_l, n_q, staged)
