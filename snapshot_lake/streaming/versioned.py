"""A keyed table kept as numbered versions, updated once per micro-batch.

``foreachBatch`` merges each batch into the previous version and writes the
result as ``version=<batch_id>``. Replaying a batch after a failure rewrites
the same version from the same inputs, so a restart neither loses nor
double-counts anything; the stream checkpoint records which batches are done.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..sources import lake


def versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(v) for v in lake.partition_values(spark, root, "version"))


def read_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The latest version (below ``before`` when given), or None."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return None
    return spark.read.parquet(f"{root}/version={vs[-1]}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").option("compression", "gzip").parquet(f"{root}/version={version}")


def merge_batches(
    root: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    keys: Sequence[str] = (),
) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: ``merge(previous, batch)`` -> next version."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = read_version(spark, root, before=batch_id)
        write_version(merge(prev, batch), root, batch_id)

    return handle
