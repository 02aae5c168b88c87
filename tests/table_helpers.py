"""DuckDB views over a table folder, and rows in a comparable form."""

from __future__ import annotations

from pathlib import Path


def duckdb_over(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view."""
    import duckdb

    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def normalise_rows(rows, float_digits: int = 9):
    """Rows as sortable tuples, floats rounded, so results compare as multisets."""
    import datetime as dt
    import decimal
    import math

    def norm(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            if math.isnan(v):
                return (1, "nan")
            return (1, round(v, float_digits))
        if isinstance(v, decimal.Decimal):
            return (1, round(float(v), 6))
        if isinstance(v, (dt.datetime, dt.date)):
            return (1, v.isoformat())
        if isinstance(v, bool):
            return (1, int(v))
        if isinstance(v, int):
            return (1, v)
        return (2, str(v))

    return sorted(tuple(norm(v) for v in r) for r in rows)
