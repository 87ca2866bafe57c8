"""Running totals that stay spread over tasks when one key holds very many rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def running_totals(
    rows: DataFrame, keys: list[str], chunk: Column, order: list[Column], combine: Callable, values: dict[str, Column]
) -> DataFrame:
    """Add running totals of ``values`` per ``keys`` in the given order, this row included.

    ``combine`` is a sum or ``bit_xor``. ``chunk`` must not fall along the order. Totals run within
    a chunk and start from those of the chunks before it, so no task sorts all rows of a key.
    Null values count as nothing, and so do sums of nulls alone.
    """
    by = [*keys, "_chunk"]
    rows = rows.withColumn("_chunk", chunk)
    running = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*by).agg(*[combine(value).alias(name) for name, value in values.items()], F.count(F.lit(1)).alias("_rows"))
    starts = sums.select(*by, *[combine(name).over(earlier).alias(f"_{name}") for name in values], F.sum("_rows").over(earlier).alias("_rows"))
    starts = starts.where("_rows is not null").drop("_rows")
    out = rows.withColumns({name: combine(value).over(running) for name, value in values.items()}).join(starts, by, "left")

    def total(name: str) -> Column:
        kind = out.schema[name].dataType
        # A sum of two decimals of 38 digits would lose its last decimal place.
        kind = T.DecimalType(37, kind.scale) if isinstance(kind, T.DecimalType) else kind
        here, start = (F.coalesce(F.col(c).cast(kind), F.lit(0).cast(kind)) for c in (name, f"_{name}"))
        return here + start if combine is F.sum else here.bitwiseXOR(start)

    return out.withColumns({name: total(name) for name in values}).drop("_chunk", *[f"_{name}" for name in values])
