"""The warehouse calendar dimension (dim_tempo), generated from a span of days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.functions import date_key, month_name
from finmart.rules import DEFAULT_CALENDAR


def calendar_dimension(spark: SparkSession, start: _dt.date = DEFAULT_CALENDAR.start,
                       end: _dt.date = DEFAULT_CALENDAR.end) -> DataFrame:
    """dim_tempo rows for every day from ``start`` to ``end``: id_tempo, data, ano, mes,
    nome_mes, dia."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(date_key(d).alias("id_tempo"), d.alias("data"),
                                    F.year(d).alias("ano"), F.month(d).alias("mes"),
                                    month_name(F.month(d)).alias("nome_mes"),
                                    F.dayofmonth(d).alias("dia"))
