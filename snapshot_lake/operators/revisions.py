"""How counts over files change as the files land, and land again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import COUNT_COLUMN, DAY_COLUMN, ID_COLUMN, LOCATION_KEYS
from .conform import drop_null_keys
from .envelopes import classify_envelopes, decode_entries, file_day


def file_versions(files: DataFrame) -> DataFrame:
    """The landings that counted at the end of a date: doc_id, ``since`` that date, and ``until`` the date of the next one."""
    last = files.groupBy("file_name", F.to_date("landed_at").alias("since")).agg(F.max(F.struct("landed_at", "doc_id")).alias("last"))
    following = F.lead("since").over(Window.partitionBy("file_name").orderBy("since"))
    return last.select(F.col("last.doc_id").alias("doc_id"), "since", following.alias("until"))


def count_revisions(files: DataFrame, keys: Sequence[str] = LOCATION_KEYS) -> DataFrame:
    """Every value that a day's listing count per key has had at the end of a date.

    Each landing is read once: it adds its counts on the date from which it counts
    and takes them back when a newer landing of its file replaces it. The count is
    the sum of all changes so far, so no date is counted anew."""
    landed = files.select("doc_id", "body", file_day(F.col("file_name")).alias(DAY_COLUMN)).join(file_versions(files), "doc_id")
    records = decode_entries(classify_envelopes(landed), keep=(DAY_COLUMN, "since", "until"))
    fields = F.from_json("record", ", ".join(f"`{c}` string" for c in (ID_COLUMN, *keys)))
    rows = records.select(DAY_COLUMN, "since", "until", fields.alias("r")).select(DAY_COLUMN, "since", "until", "r.*")
    group = [DAY_COLUMN, *keys]
    counts = drop_null_keys(rows, keys).groupBy(*group, "since", "until").agg(F.count(ID_COLUMN).alias("n"))
    steps = F.array(F.struct(F.col("since").alias("known_from"), F.col("n").alias("change")),
                    F.struct(F.col("until").alias("known_from"), (-F.col("n")).alias("change")))
    changes = counts.select(*group, F.inline(steps)).where(F.col("known_from").isNotNull()).groupBy(*group, "known_from").agg(F.sum("change").alias("change"))
    history = Window.partitionBy(*group).orderBy("known_from")
    return changes.where("change != 0").select(
        *group, "known_from", F.lead("known_from").over(history).alias("known_until"), F.sum("change").over(history).alias(COUNT_COLUMN))
