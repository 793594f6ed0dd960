"""Continuous bronze landing from a stream of fetched pages.

Spark's state store remembers, for each day and endpoint, when the fetch that
counts arrived and its page_id, not its records. A usable fetch that beats them
replaces the endpoint's part of the day's snapshot, however late it comes; all
other stored parts stay as they are. So the work of a batch follows its own
fetches, and the end state equals the batch landing over all of them. An empty
page replaces a part by an envelope without entries.

Unusable fetches are set aside batch by batch. Days that changed are logged for
jobs that follow bronze.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import jsontext as J
from ..operators import fetches as FE
from ..plans import pipeline as P
from ..plans.fetches import landed_records
from ..session import ship_package, work_dir
from ..sources import lake
from ..sources.files import read_parquet_stream
from ..spec import DAY_COLUMN

LANDED = f"{DAY_COLUMN} string, endpoint string, fetched_at string, page_id bigint, status_code int, reason string, envelope string"


def counted_and_unusable(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The batch's unusable fetches of one day and endpoint, and the latest usable one if it now counts."""
    best, row = state.getOption, None
    for fetches in batches:
        yield fetches[fetches["reason"].notna()]
        usable = fetches[fetches["reason"].isna()].sort_values(["fetched_at", "page_id"])
        if len(usable):
            place = (usable["fetched_at"].iloc[-1], int(usable["page_id"].iloc[-1]))
            if best is None or place > tuple(best):
                best, row = place, usable.tail(1)
    if row is not None:
        state.update(best)
        yield row


def landing_batch(root: str):
    bronze_root, quarantine_root = f"{root}/bronze", f"{root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            bad = rows.where(F.col("reason").isNotNull()).select(DAY_COLUMN, "page_id", "endpoint", "status_code", "reason")
            bad.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
            counted = rows.where(F.col("reason").isNull()).select(*P.BRONZE_PARTITIONS, lake.BRONZE_VALUE)
            parts = counted.write.partitionBy(*P.BRONZE_PARTITIONS).mode("overwrite")
            parts.option("partitionOverwriteMode", "dynamic").text(bronze_root)
            lake.log_changes(batch.sparkSession, bronze_root, [r[0] for r in counted.select(DAY_COLUMN).distinct().collect()])
        finally:
            rows.unpersist()

    return handle


def start(spark: SparkSession, fetch_path: str, root: str, max_files_per_trigger: int | None = None,
          available_now: bool = True):
    ship_package(spark)
    fetches = FE.classify_fetches(read_parquet_stream(spark, fetch_path, max_files_per_trigger))
    # text in this form sorts by time, whatever the session's time zone
    rows = fetches.select(
        DAY_COLUMN, "endpoint", F.col("fetched_at").cast("string").alias("fetched_at"), "page_id", "status_code", "reason",
        F.when(F.col("reason").isNull(), J.encode_envelope("records")).alias(lake.BRONZE_VALUE),
    )
    landed = rows.groupBy(DAY_COLUMN, "endpoint").applyInPandasWithState(
        counted_and_unusable, LANDED, "fetched_at string, page_id bigint", "update", GroupStateTimeout.NoTimeout)
    w = landed.writeStream.outputMode("update").foreachBatch(landing_batch(root)).option("checkpointLocation", f"{root}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def streaming_fetch_landing(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Stream every fetched page through the landing and read bronze back."""
    root = root or work_dir(spark, "stream-landing")
    start(spark, f"{tables}/fetch_pages.parquet", root).awaitTermination()
    return landed_records(spark, f"{root}/bronze")
