"""The next row in order of an id, for tables too large to sort in one place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import stored

#: Rows of a group, on average.
GROUP = 5_000


def _group(key: str, bounds: list[int], width: int) -> Column:
    """How many bounds lie below the key: first in steps of ``width``, then one by one."""
    if not bounds:
        return F.lit(0)
    listed = F.split(F.lit(" ".join(map(str, bounds))), " ").cast("array<bigint>")
    steps = F.split(F.lit(" ".join(map(str, bounds[::width]))), " ").cast("array<bigint>")
    passed = F.greatest(F.size(F.filter(steps, lambda b: b < F.col(key))) - 1, F.lit(0)) * width
    return F.coalesce(passed + F.size(F.filter(F.slice(listed, passed + 1, F.lit(width)), lambda b: b < F.col(key))), F.lit(-1))


def with_next(rows: DataFrame, key: str, tie: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` for each of ``columns``: its value in the next row by descending ``key``.

    After the last row comes the first. Equal keys are ordered by ``tie``, a
    whole number; rows without a key come last. Groups follow the quantiles of
    the key, and the first row of each also ends the group before it, so only
    one row a group is looked at together."""
    n = rows.count()
    width = max(1, math.ceil(math.sqrt(n / GROUP)))
    shares = [k / width**2 for k in range(1, width**2)]
    bounds = rows.agg(F.percentile_approx(key, shares, 100 * width**2)).first()[0] if shares else []
    grouped = rows.withColumn("_group", _group(key, sorted(set(bounds or [])), width))
    by_place = Window.orderBy(F.desc("_group"))
    everything = Window.partitionBy()
    # the first row of a group, and the group before it; stored, so that Spark knows how small they are
    firsts = grouped.groupBy("_group").agg(F.max(F.struct(F.col(key).alias("k"), (-F.col(tie)).alias("t"))).alias("_first"))
    before = F.coalesce(F.lag("_group").over(by_place), F.min("_group").over(everything))
    firsts = firsts.select(F.col("_group").alias("_own"), before.alias("_before"), F.col("_first.k").alias("_key"), (-F.col("_first.t")).alias("_tie"))
    firsts = stored(rows.sparkSession, firsts, "group-firsts")
    same = (F.col("_group") == F.col("_own")) & F.col(key).eqNullSafe(F.col("_key")) & (F.col(tie) == F.col("_tie"))
    copies = grouped.join(firsts, same).withColumn("_group", F.col("_before")).select(*grouped.columns, F.lit(True).alias("_copy"))
    in_group = Window.partitionBy("_group").orderBy("_copy", F.desc(key), tie)
    following = {f"next_{c}": F.lead(c).over(in_group) for c in columns}
    return grouped.withColumn("_copy", F.lit(False)).unionByName(copies).withColumns(following).where(~F.col("_copy")).drop("_group", "_copy")
