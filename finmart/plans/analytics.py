"""Analytics over the loaded ledger fact: budget variance, cost Pareto, monthly features and
line forecasts.

Aggregations run first, so every window sees one row per (line or account, month) — a size
bounded by the chart of accounts and the calendar, never by the number of ledger rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.functions import key_month, key_to_date, key_year
from finmart.plans import ledger
from finmart.schemas import MONEY_SUM
from finmart.sources.tables import Tables


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def budget_vs_actual(fact: DataFrame, uplift: float = 1.05) -> DataFrame:
    """Monthly actual per income-statement line against a budget.

    No budget table exists, so the budget is built as last year's actual for the same month
    and line times ``uplift``, rounded half-up to cents. A side missing from the other
    counts as 0; pct is variance over abs(budget), null when the budget is 0."""
    actual = (fact.groupBy(key_year(F.col("id_tempo")).alias("ano"),
                           key_month(F.col("id_tempo")).alias("mes"), "id_item")
              .agg(_sum_or_zero(F.col("valor")).alias("actual")))
    budget = actual.select((F.col("ano") + 1).alias("ano"), "mes", "id_item",
                           F.round(F.col("actual") * F.lit(uplift).cast("decimal(10,4)"), 2)
                           .cast(MONEY_SUM).alias("budget"))
    j = actual.join(budget, ["ano", "mes", "id_item"], "full")
    a = F.coalesce(F.col("actual"), F.lit(0).cast(MONEY_SUM))
    b = F.coalesce(F.col("budget"), F.lit(0).cast(MONEY_SUM))
    return j.select("ano", "mes", "id_item", a.alias("actual"), b.alias("budget"),
                    (a - b).cast(MONEY_SUM).alias("variance"),
                    F.when(b != 0, (a - b).cast("double") / F.abs(b).cast("double"))
                    .alias("pct"))


def cost_pareto(fact: DataFrame, cutoff: float = 0.8) -> DataFrame:
    """Per year, the accounts that make up ``cutoff`` of cost, largest first; the account
    that crosses the cutoff is included."""
    net = (fact.groupBy(key_year(F.col("id_tempo")).alias("ano"), "id_conta")
           .agg(F.sum("valor").alias("net")).where(F.col("net") < 0)
           .select("ano", "id_conta", (-F.col("net")).cast(MONEY_SUM).alias("cost")))
    year = Window.partitionBy("ano")
    order = Window.partitionBy("ano").orderBy(F.desc("cost"), F.asc("id_conta"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (net.withColumn("posicao", F.row_number().over(order).cast("int"))
              .withColumn("share", F.col("cost").cast("double")
                          / F.sum(F.col("cost").cast("double")).over(year))
              .withColumn("cum_share", F.sum("share").over(running)))
    crossing = F.min(F.when(F.col("cum_share") >= cutoff, F.col("posicao"))).over(year)
    last = F.max("posicao").over(year)
    return (ranked.withColumn("__limit", F.coalesce(crossing, last))
            .where(F.col("posicao") <= F.col("__limit"))
            .select("ano", "id_conta", "cost", "posicao", "share", "cum_share"))


def monthly_totals(fact: DataFrame) -> DataFrame:
    """(id_item, mes, total) for the months with fact rows."""
    return (fact.groupBy("id_item", F.trunc(key_to_date(F.col("id_tempo")), "month").alias("mes"))
            .agg(_sum_or_zero(F.col("valor")).alias("total")))


def month_range(fact: DataFrame) -> tuple[_dt.date | None, _dt.date | None]:
    """First and last month of the fact (two scalars from one aggregate)."""
    r = fact.agg(F.min("id_tempo").alias("lo"), F.max("id_tempo").alias("hi")).first()
    if r["lo"] is None:
        return None, None
    lo, hi = int(r["lo"]), int(r["hi"])
    return _dt.date(lo // 10000, lo // 100 % 100, 1), _dt.date(hi // 10000, hi // 100 % 100, 1)


def gap_filled_series(fact: DataFrame) -> tuple[DataFrame, _dt.date | None]:
    """Every (line, month) of the fact's month range with its total, 0 when no rows.

    The monthly totals are aggregated once and checkpointed (they are lines x months, a
    small table), so the forecast's several uses of the series and the month range never
    recompute the ledger. Each line gets its own month sequence from a generator, so no
    cross join is needed."""
    from finmart.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(fact.sparkSession)
    totals = monthly_totals(fact).checkpoint()
    r = totals.agg(F.min("mes").alias("lo"), F.max("mes").alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    if lo is None:
        return totals.limit(0), None
    months = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 MONTH")))
    grid = totals.select("id_item").distinct().select("id_item", months.alias("mes"))
    series = (grid.join(totals, ["id_item", "mes"], "left")
              .withColumn("total", F.coalesce(F.col("total"), F.lit(0).cast(MONEY_SUM))))
    return series, lo


def monthly_features(fact: DataFrame) -> DataFrame:
    """Gap-filled monthly totals per line with lags 1 and 12, trailing 3-month mean and
    year to date."""
    series, _ = gap_filled_series(fact)
    w = Window.partitionBy("id_item").orderBy("mes")
    trailing = w.rowsBetween(-2, Window.currentRow)
    ytd = (Window.partitionBy("id_item", F.year("mes")).orderBy("mes")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return series.select(
        "id_item", "mes", "total",
        F.lag("total", 1).over(w).alias("lag_1"), F.lag("total", 12).over(w).alias("lag_12"),
        F.when(F.count("total").over(trailing) == 3,
               F.avg(F.col("total").cast("double")).over(trailing)).alias("mean_3"),
        F.sum("total").over(ytd).cast(MONEY_SUM).alias("ytd"))


def _months_since(m: Column, first: _dt.date) -> Column:
    return ((F.year(m) - first.year) * 12 + (F.month(m) - first.month)).cast("int")


def _fit(train: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Least-squares trend per group plus mean residual per calendar month.

    All sums are exact (integers and decimals), so the order in which tasks merge them cannot
    change a forecast."""
    sums = [F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"),
            F.sum("total").cast("double").alias("sy")]
    n, st, sy = F.col("n"), F.col("st"), F.col("sy")
    slope = (n * F.col("sty") - st * sy) / (n * F.col("stt") - st * st)
    fit = (train.groupBy(*by).agg(*sums, F.sum(F.col("t") * F.col("t")).alias("stt"),
                                  F.sum(F.col("total") * F.col("t")).cast("double").alias("sty"))
           .where(n >= 2).select(*by, "n", slope.alias("b"), "st", "sy")
           .select(*by, "n", "b", ((sy - F.col("b") * st) / n).alias("a")))
    monthly = train.groupBy(*by, F.month("mes").alias("m")).agg(*sums)
    resid = (monthly.join(fit.select(*by, "a", "b"), by, "inner")
             .select(*by, "m", ((sy - F.col("b") * st) / n - F.col("a")).alias("r")))
    return fit, resid


def forecast(fact: DataFrame, cutoff: _dt.date = _dt.date(2024, 12, 1),
             horizon: int = 12) -> DataFrame:
    """Per line: linear trend plus calendar-month effect fitted on months up to ``cutoff``,
    forecast for the ``horizon`` months after it and scored against actuals."""
    series, first = gap_filled_series(fact)
    if first is None:
        return fact.sparkSession.createDataFrame(
            [], "id_item bigint, mes date, forecast double, actual decimal(24,2), error double")
    series = series.withColumn("t", _months_since(F.col("mes"), first))
    fit, resid = _fit(series.where(F.col("mes") <= F.lit(cutoff)), ["id_item"])
    start = cutoff.replace(year=cutoff.year + (cutoff.month // 12), month=cutoff.month % 12 + 1)
    months = F.explode(F.sequence(F.lit(start), F.add_months(F.lit(start), horizon - 1),
                                  F.expr("INTERVAL 1 MONTH")))
    future = fit.select("id_item", "a", "b", months.alias("mes"))
    out = (future.join(resid, (future.id_item == resid.id_item)
                       & (F.month(future.mes) == resid.m), "left")
           .select(future.id_item, future.mes, "a", "b", "r")
           .join(series.select("id_item", "mes", F.col("total").alias("actual")),
                 ["id_item", "mes"], "left"))
    fc = (F.col("a") + F.col("b") * _months_since(F.col("mes"), first).cast("double")
          + F.coalesce(F.col("r"), F.lit(0.0)))
    return out.select("id_item", "mes", fc.alias("forecast"), "actual",
                      (fc - F.col("actual").cast("double")).alias("error"))


def forecast_retrain(fact: DataFrame, first_cutoff: _dt.date = _dt.date(2024, 6, 1),
                     last_cutoff: _dt.date = _dt.date(2025, 11, 1)) -> DataFrame:
    """Refit the line forecast at every month-end cutoff and score the next month.

    Each series row is copied to the cutoffs at or after its month with a generator, so
    every fit sees exactly the months up to its cutoff and no join fans out."""
    series, first = gap_filled_series(fact)
    if first is None:
        return fact.sparkSession.createDataFrame(
            [], "id_item bigint, cutoff date, alvo date, forecast double, "
                "actual decimal(24,2), abs_error double")
    series = series.withColumn("t", _months_since(F.col("mes"), first))
    cutoffs = F.sequence(F.lit(first_cutoff), F.lit(last_cutoff), F.expr("INTERVAL 1 MONTH"))
    per_cut = series.withColumn(
        "cutoff", F.explode(F.filter(cutoffs, lambda c: c >= F.col("mes"))))
    fit, resid = _fit(per_cut, ["id_item", "cutoff"])
    target = fit.withColumn("alvo", F.add_months(F.col("cutoff"), 1))
    out = (target.join(resid, (target.id_item == resid.id_item)
                       & (target.cutoff == resid.cutoff) & (F.month(target.alvo) == resid.m),
                       "left")
           .select(target.id_item, target.cutoff, "alvo", "a", "b", "r")
           .join(series.select("id_item", F.col("mes").alias("alvo"),
                               F.col("total").alias("actual")), ["id_item", "alvo"], "left"))
    fc = (F.col("a") + F.col("b") * _months_since(F.col("alvo"), first).cast("double")
          + F.coalesce(F.col("r"), F.lit(0.0)))
    return out.select("id_item", "cutoff", "alvo", fc.alias("forecast"), "actual",
                      F.abs(fc - F.col("actual").cast("double")).alias("abs_error"))


# ---- jobs ----

def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return ledger.fact_view(ledger.ledger_trace(Tables(spark, source_dir)))


def budget_vs_actual_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return budget_vs_actual(_fact(spark, source_dir))


def cost_pareto_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_pareto(_fact(spark, source_dir))


def dre_monthly_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_features(_fact(spark, source_dir))


def dre_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast(_fact(spark, source_dir))


def dre_forecast_retrain_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast_retrain(_fact(spark, source_dir))
