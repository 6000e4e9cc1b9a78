"""Running totals that never put a whole key into one window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: list[str], part: str, order: list[str],
                   totals: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each of ``totals``, its sum over the key's rows up to and including this one.

    ``part`` cuts each key's rows into stretches and must never fall along
    ``order``, as the day of a time.  Stretches are summed first, and the window
    over single rows spans one stretch, so a key with a large share of all rows
    is spread over its stretches.  Keys and ``part`` must not be null.
    """
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, part).agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
              .select(*keys, part, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}")
                                     for name in totals]))
    return (rows.withColumns({name: F.sum(value).over(within) for name, value in totals.items()})
            .join(before, [*keys, part])
            .withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals})
            .drop(*[f"_{name}" for name in totals]))
