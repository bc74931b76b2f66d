"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
MONEY_NET = "decimal(29,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """``c`` limited to ``[lo, hi]``; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def norm_currency(c: str | Column = "currency") -> Column:
    """Currency codes compare trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def zero_money(precision: int = 28) -> Column:
    return F.lit(0).cast(f"decimal({precision},2)")


def money_sum(c: str | Column, precision: int = 28) -> Column:
    """Sum of a money column, 0 (not NULL) when nothing is summed."""
    return F.coalesce(F.sum(col(c)), zero_money(precision)).cast(f"decimal({precision},2)")


def monday(c: str | Column) -> Column:
    """The Monday on or before a date (ISO week start)."""
    return F.trunc(col(c), "week")


def add_fractional_days(d: str | Column, days: str | Column) -> Column:
    """Midnight of date ``d`` plus a fractional number of days, as TIMESTAMP_NTZ.

    Microsecond precision: the day count is converted to whole microseconds.
    """
    micros = F.round(col(days) * F.lit(86_400_000_000.0)).cast("long")
    return F.timestamp_add("MICROSECOND", micros, col(d).cast("timestamp_ntz"))


def days_between_floor(ts: str | Column, d) -> Column:
    """Whole days from midnight of date ``d`` to timestamp ``ts``, rounded down."""
    start = F.lit(d).cast("timestamp_ntz") if not isinstance(d, Column) else d.cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, col(ts))
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("int")


def codes(*conds: Column) -> Column:
    """An ordered array of the codes whose expressions are not NULL."""
    return F.filter(F.array(*conds), lambda x: x.isNotNull())


def conform(df, schema: str):
    """Project ``df`` onto ``'name type, ...'`` in that order, casting each column."""
    parts = [p.strip() for p in _split_top_level(schema)]
    out = []
    for p in parts:
        name, typ = p.split(" ", 1)
        out.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*out)


def _split_top_level(schema: str) -> list[str]:
    depth, cur, res = 0, [], []
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            res.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        res.append("".join(cur))
    return res
