"""How the number of listings develops from load to load and from month to month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import COUNT_COLUMN, DAY_COLUMN, ID_COLUMN
from .aggregate import count_by
from .conform import drop_null_keys

REGION = ("country", "state")


def loaded_days(rows: DataFrame) -> DataFrame:
    """Every loaded day with its number from 1, the next one and whether it is its month's last.

    One row per day, so a single window over all of them stays small."""
    in_order = Window.orderBy(DAY_COLUMN)
    following = F.lead(DAY_COLUMN).over(in_order)
    return rows.select(DAY_COLUMN).distinct().select(
        DAY_COLUMN, F.row_number().over(in_order).alias("number"), following.alias("next_day"),
        (following.isNull() | (F.substring(following, 1, 6) != F.substring(DAY_COLUMN, 1, 6))).alias("ends_month"))


def count_anomalies(rows: DataFrame, keys: Sequence[str] = REGION, history: int = 7, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Each day's count per group beside the median of the ``history`` loads before it.

    ``anomaly`` is 'high' above ``high`` times that median and 'low' below ``low``
    times it. Loads without the group count 0. The first ``history`` loads have no
    rows, nor have groups without listings on the day and on all loads before it.

    A count is sent to its own load and to the ``history`` following ones, where it
    is part of the median; so groups need no window over all their days."""
    days = loaded_days(rows)
    counts = count_by(rows, keys).join(days.select(DAY_COLUMN, "number"), DAY_COLUMN)
    sent = counts.select(*keys, COUNT_COLUMN, "number", F.explode(F.sequence(F.lit(0), F.lit(history))).alias("later"))
    own, before = F.col("later") == 0, F.col("later") > 0
    met = sent.groupBy(*keys, (F.col("number") + F.col("later")).alias("number")).agg(
        F.coalesce(F.sum(F.when(own, F.col(COUNT_COLUMN))), F.lit(0)).alias(COUNT_COLUMN),
        F.sort_array(F.collect_list(F.when(before, F.col(COUNT_COLUMN))), asc=False).alias("earlier"),
        F.max(COUNT_COLUMN).alias("most"))
    baseline = F.coalesce(F.get("earlier", F.lit(history // 2)), F.lit(0))
    flag = F.when(F.col(COUNT_COLUMN) > high * F.col("baseline"), "high").when(F.col(COUNT_COLUMN) < low * F.col("baseline"), "low")
    told = met.where((F.col("most") > 0) & (F.col("number") > history)).join(days.select(DAY_COLUMN, "number"), "number")
    return told.withColumn("baseline", baseline).select(DAY_COLUMN, *keys, COUNT_COLUMN, "baseline", flag.alias("anomaly"))


def monthly_trend(rows: DataFrame, keys: Sequence[str] = REGION) -> DataFrame:
    """Ids that opened, closed and were listed at the end of each month, per group.

    An id opens on its first loaded day, unless that is the first of all, and closes
    on the loaded day after its last one, if there is one. It counts for each group
    that its rows name on that first, last or month's last day."""
    some = rows.where(F.col(ID_COLUMN).isNotNull())
    life = some.groupBy(ID_COLUMN).agg(F.min(DAY_COLUMN).alias("first"), F.max(DAY_COLUMN).alias("last"))
    listed = drop_null_keys(some, keys).select(ID_COLUMN, DAY_COLUMN, *keys).distinct()
    dated = listed.join(life, ID_COLUMN).join(loaded_days(rows), DAY_COLUMN)
    this, following = F.substring(DAY_COLUMN, 1, 6), F.substring("next_day", 1, 6)
    first, last = F.col(DAY_COLUMN) == F.col("first"), F.col(DAY_COLUMN) == F.col("last")
    cases = (("opened", first & (F.col("number") > 1), this), ("closed", last & F.col("next_day").isNotNull(), following), ("listed", F.col("ends_month"), this))
    events = F.array(*(F.when(holds, F.struct(F.lit(kind).alias("kind"), month.alias("month"))) for kind, holds, month in cases))
    told = dated.select(*keys, F.explode(events).alias("event")).where("event IS NOT NULL")
    return told.groupBy("event.month", *keys).agg(*(F.count_if(F.col("event.kind") == kind).alias(kind) for kind in ("opened", "closed", "listed")))
