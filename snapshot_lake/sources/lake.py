"""Storage layout of the lake.

* bronze  ``<root>/process_date=<day>[/endpoint=<e>]/part-*.txt``: one
  envelope per line, one line per fetched page.
* silver  ``<root>/process_date=<day>/country=/state=/city=/part-*.gz.parquet``
* gold    ``<root>/process_date=<day>/part-*.gz.parquet``

Writes *replace whole days*: a day already present is overwritten as one
directory, so a location or page that vanished from the new load does not
linger (a dynamic partition overwrite would keep it). The input is evaluated
once, however many days it replaces. All partition values are read back as text, so
``007`` stays ``007`` and ``20240501`` stays a label.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import check_day
from ..session import work_dir
from ..spec import COUNT_COLUMN, DAY_COLUMN, DECLARED_COLUMNS, LOCATION_KEYS, SILVER_PARTITIONS
from . import leaves

MODES = ("replace_day", "append")

# Rows per silver file before a leaf directory is split over several tasks.
SILVER_ROWS_PER_FILE = 1_000_000

# Leaf directories of one parent that a task writes together, about.
LEAVES_PER_TASK = 64


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def partition_values(spark: SparkSession, root: str, column: str = DAY_COLUMN) -> list[str]:
    """Values of the top partition level present under ``root`` (directory
    listing only; no data is read). Empty when the root does not exist."""
    fs, jpath = _fs_and_path(spark, root)
    if not fs.exists(jpath):
        return []
    prefix = f"{column}="
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(unquote(name[len(prefix):]))
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds any data file, at any depth."""
    fs, folder = _fs_and_path(spark, path)

    # Hadoop's recursive listing asks for permissions, on local disks with a process for each entry.
    def found(entry) -> bool:
        if entry.isDirectory():
            return any(map(found, fs.listStatus(entry.getPath())))
        return entry.getPath().getName()[0] not in "_."

    return found(fs.getFileStatus(folder))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def _move_children(spark: SparkSession, source: str, target: str) -> None:
    """Move all that a folder holds into another one of the same file system."""
    fs, folder = _fs_and_path(spark, source)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for st in fs.listStatus(folder):
        if not fs.rename(st.getPath(), path(target, st.getPath().getName())):
            raise OSError(f"could not move {st.getPath()} to {target}")


def _plain_disk(spark: SparkSession) -> bool:
    """Whether Hadoop's own classes serve local folders."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.file.impl") is None


def _local_folder(spark: SparkSession, path: str) -> str | None:
    """The local path of a folder on a plain disk whose file names can hold any text; else None."""
    fs, folder = _fs_and_path(spark, path)
    names = spark.sparkContext._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    if fs.getUri().getScheme() != "file" or not _plain_disk(spark) or names != "UTF-8":
        return None
    return fs.makeQualified(folder).toUri().getPath()


def _writer(df: DataFrame, fmt: str, compression: str | None, partition_cols: Sequence[str]):
    w = df.write.format(fmt)
    if fmt == "parquet" and _plain_disk(df.sparkSession):
        # On local disks Hadoop starts a process for every file it creates, so a checksum
        # file beside each small file costs as much as the file itself. Parquet pages have their own.
        w = w.option("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem").option("fs.file.impl.disable.cache", True)
    if compression:
        w = w.option("compression", compression)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    return w


def write_days(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    fmt: str = "parquet",
    compression: str | None = "gzip",
    mode: str = "replace_day",
    one_file_per_leaf: bool = True,
    max_rows_per_file: int | None = None,
    days: Sequence[str] = (),
    named_only: bool = False,
    order: Sequence[str] = (),
) -> list[str]:
    """Write ``df`` partitioned by ``partition_cols`` (the first is the day).

    ``replace_day`` replaces every day present in ``df`` and empties those of
    ``days`` that it has no rows for. With ``named_only`` the caller vouches that
    ``df`` has rows of ``days`` alone; then nothing is staged unless one of them is
    stored already; ``append`` adds files beside what is
    there (a same-day rerun then duplicates rows).
    With ``one_file_per_leaf`` rows are hash-partitioned by the partition
    columns first, so each leaf directory is written by exactly one task.
    ``max_rows_per_file`` bounds that instead: a leaf with ``n`` rows is
    split over ``ceil(n / max_rows_per_file)`` tasks and files, so one hot
    leaf (a city holding a tenth of a day) no longer lands on one task, and
    small leaves of one parent directory share a task.
    The rows of a file are in order of the columns ``order``. A table without
    rows is an empty folder. Returns the days written.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    day_col, rest = partition_cols[0], list(partition_cols[1:])
    spark = df.sparkSession
    stored = set(partition_values(spark, root, day_col)) if mode == "replace_day" else set()
    if stored and named_only:
        stored &= set(days)  # days that aren't named are known to be new or absent
    staged, all_new = None, False
    if stored:
        # every day below reads its own part of this copy
        staged = work_dir(spark, "days")
        schema = df.schema
        df.withColumn("_day", F.col(day_col)).write.partitionBy("_day").parquet(staged)
        df = spark.read.schema(schema.add("_day", "string")).parquet(staged)
        present = partition_values(spark, staged, "_day")
    elif all_new := named_only and mode == "replace_day":
        present = sorted(set(days))  # the folders will tell which of them have rows
    else:
        present = sorted(r[0] for r in df.select(day_col).distinct().collect())
    for d in (*present, *days):
        check_day(d)

    def shaped(frame: DataFrame, cols: Sequence[str]) -> DataFrame:
        # An explicit partition count keeps adaptive execution from merging
        # the shuffle into a few tasks that would then write every leaf alone.
        # Empty text and null share one directory, so they hash as one key.
        if not (one_file_per_leaf and cols):
            return frame
        keys = [F.coalesce(F.col(c), F.lit("")) for c in cols]
        n = write_parallelism(frame.sparkSession)
        if not max_rows_per_file:
            return frame.repartition(n, *keys)
        names = [f"_k{i}" for i in range(len(cols))]
        # The hash depends only on a row's content and the input partition
        # holding it, so a retried task puts every row in the same file again;
        # the partition id spreads repeated copies of one row as well. It is
        # taken before the join, whose partitions would group a leaf together.
        keyed = frame.withColumns(dict(zip(names, keys))).withColumn(
            "_h", F.xxhash64(*frame.columns, F.spark_partition_id()))
        sizes = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_leaf_rows")).withColumn(
            "_files", F.ceil(F.col("_leaf_rows") / F.lit(max_rows_per_file)).cast("long"))
        # Neighbouring leaves go to one task, as far as their number and rows allow:
        # each task that writes below a folder has to create and to merge it again.
        *parents, leaf = names
        group = F.col(leaf)
        if parents:
            beside = Window.partitionBy(*parents)
            groups = F.greatest(F.count(F.lit(1)).over(beside) / LEAVES_PER_TASK, F.sum("_leaf_rows").over(beside) / max_rows_per_file)
            group = F.pmod(F.xxhash64(leaf), F.ceil(groups).cast("long"))
        sizes = sizes.withColumn("_leaf_group", group)
        salted = keyed.join(sizes, names, "left").withColumn(
            "_salt", F.pmod(F.col("_h"), F.col("_files")))
        return salted.repartition(n, *parents, "_leaf_group", "_salt").drop(*names, "_h", "_leaf_rows", "_files", "_leaf_group", "_salt")

    def sorted_files(frame: DataFrame, cols: Sequence[str]) -> DataFrame:
        frame = shaped(frame, cols)
        return frame.sortWithinPartitions(*cols, *order) if order else frame

    def part(chosen: Sequence[str]) -> DataFrame:
        return df.where(F.col("_day").isin(list(chosen))).drop("_day")

    def add(frame: DataFrame, target: str) -> None:
        frame = sorted_files(frame, partition_cols)
        if fmt == "parquet" and rest and (local := _local_folder(spark, target)):
            leaves.append(frame, local, partition_cols, compression, order)
        else:
            _writer(frame, fmt, compression, partition_cols).mode("append").save(target)

    fs, folder = _fs_and_path(spark, root)
    fs.mkdirs(folder)
    if staged is None:
        if present:
            add(df, root)
        return sorted(set(present).intersection(partition_values(spark, root, day_col))) if all_new else present
    folder_of = {d: f"{root.rstrip('/')}/{day_col}={d}" for d in {*present, *days}}

    def empty(day: str) -> None:
        _writer(part([]).drop(day_col), fmt, compression, rest).mode("overwrite").save(folder_of[day])

    if fresh := sorted(set(present) - stored):
        add(part(fresh), root)
    if again := sorted(stored & set(present)):
        if not rest:
            w = _writer(sorted_files(part(again), partition_cols), fmt, compression, partition_cols)
            w.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(root)
        else:
            # Written in one go beside the table; then each day is emptied and filled at once,
            # so that folders which the new rows don't have are gone.
            beside = f"{root.rstrip('/')}_new-{uuid.uuid4().hex[:12]}"
            fs.mkdirs(_fs_and_path(spark, beside)[1])
            add(part(again), beside)
            for d in again:
                empty(d)
                _move_children(spark, f"{beside}/{day_col}={d}", folder_of[d])
            fs.delete(_fs_and_path(spark, beside)[1], True)
    for d in sorted(stored & set(days) - set(present)):
        empty(d)
    fs, copy = _fs_and_path(spark, staged)
    fs.delete(copy, True)
    return present


def write_parallelism(spark: SparkSession) -> int:
    """Tasks used to write partitioned output: the larger of the shuffle
    partition setting and the cluster's default parallelism."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def _folder_value(column: str) -> Column:
    """The text of a partition column, taken from the folder of a row's file.

    Spark's own discovery of partitions compares every folder with all others, so its
    time grows with their number squared."""
    name = F.regexp_extract("_metadata.file_path", f".*/{column}=([^/]*)/", 1)
    for _ in range(2):  # the path is the URI of escaped names
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.nullif(name, F.lit(leaves.NO_VALUE))


def _read(
    spark: SparkSession,
    fmt: str,
    root: str,
    data_schema: T.StructType,
    partition_cols: Sequence[str],
    day: str | Sequence[str] | None,
) -> DataFrame:
    """One day (an error if it isn't stored), those of several days that are, or the whole table."""
    reader = spark.read.format(fmt).schema(data_schema).option("recursiveFileLookup", True)
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no table at {root}")
    paths = [root]
    if day is not None:
        wanted = sorted({check_day(d) for d in ([day] if isinstance(day, str) else day)})
        paths = [p for d in wanted if path_exists(spark, p := f"{root.rstrip('/')}/{partition_cols[0]}={d}")]
        if isinstance(day, str) and not paths:
            raise FileNotFoundError(f"no data for day {day} under {root}")
    filled = [p for p in paths if has_rows(spark, p)]
    rows = reader.load(filled or [root]).withColumns({c: _folder_value(c) for c in partition_cols})
    return rows if filled else rows.where(F.lit(False))


# ---------------------------------------------------------------- bronze

BRONZE_VALUE = "envelope"


def write_bronze(
    envelopes: DataFrame,
    root: str,
    partition_cols: Sequence[str] = (DAY_COLUMN,),
    mode: str = "replace_day",
    days: Sequence[str] = (),
) -> list[str]:
    """Write envelope text, one per line, under one directory per day.

    ``envelopes`` holds the partition columns and a text column ``envelope``. If
    ``days`` are named, it has rows of these alone.
    """
    frame = envelopes.select(*partition_cols, BRONZE_VALUE)
    return write_days(frame, root, partition_cols, fmt="text", compression=None, mode=mode,
                      one_file_per_leaf=False, days=days, named_only=bool(days))


def read_bronze(
    spark: SparkSession,
    root: str,
    day: str | Sequence[str] | None = None,
    partition_cols: Sequence[str] = (DAY_COLUMN,),
) -> DataFrame:
    """Envelope lines of one day, several or all days with their partition columns.

    A missing day raises FileNotFoundError rather than returning no rows.
    """
    data = T.StructType([T.StructField("value", T.StringType())])
    df = _read(spark, "text", root, data, partition_cols, day)
    return df.withColumnRenamed("value", BRONZE_VALUE).where(F.length(BRONZE_VALUE) > 0)


LANDING_SCHEMA = T.StructType().add("doc_id", "long").add("file_name", "string").add("landed_at", "timestamp").add("body", "string")


def write_landings(files: DataFrame, root: str, days: Sequence[str] = ()) -> list[str]:
    """Keep every landing of bronze files, replaced ones too, in one folder per day.

    ``files`` has the landing columns and ``process_date``. If ``days`` are named, it
    has rows of these alone, and those without rows are emptied."""
    rows = files.select(*(F.col(f.name).cast(f.dataType) for f in LANDING_SCHEMA), DAY_COLUMN)
    return write_days(rows, root, (DAY_COLUMN,), one_file_per_leaf=False, days=days, named_only=bool(days))


def read_landings(spark: SparkSession, root: str, day: str | Sequence[str] | None = None) -> DataFrame:
    """The landings of one day, several or all days."""
    return _read(spark, "parquet", root, LANDING_SCHEMA, (DAY_COLUMN,), day)


DATED_FILE = r"([0-9]{8})\.json$"


def read_dated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files of one flat folder, whose names end in their day: file_name,
    body (the whole file as it is) and process_date ('' if the name has none).

    A folder that is absent or holds no file is an error."""
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no folder {folder}")
    fs, path = _fs_and_path(spark, folder)
    if not any(f.isFile() for f in fs.listStatus(path)):
        raise FileNotFoundError(f"no file in {folder}")
    files = spark.read.option("wholetext", True).text(folder)
    name = F.col("_metadata.file_name")
    return files.select(name.alias("file_name"), F.col("value").alias("body"), F.regexp_extract(name, DATED_FILE, 1).alias(DAY_COLUMN))


def log_changes(spark: SparkSession, root: str, days: Sequence[str]) -> None:
    """Note that days of a table were written or emptied, for jobs that follow it.

    An emptied day leaves no new file to notice, so the days are listed in a
    folder of their own."""
    if days:
        spark.createDataFrame([(d,) for d in sorted(days)], f"{DAY_COLUMN} string").coalesce(1).write.mode("append").json(changes_of(root))


def changes_of(root: str) -> str:
    return f"{root.rstrip('/')}_changes"


# ---------------------------------------------------------------- silver

def silver_schema(columns: Sequence[str] = DECLARED_COLUMNS) -> T.StructType:
    """Data columns stored in silver files (location keys live in the paths)."""
    return T.StructType(
        [T.StructField(c, T.StringType()) for c in columns if c not in SILVER_PARTITIONS]
    )


def write_silver(
    df: DataFrame,
    root: str,
    mode: str = "replace_day",
    partition_cols: Sequence[str] = SILVER_PARTITIONS,
    one_file_per_leaf: bool = True,
    max_rows_per_file: int | None = SILVER_ROWS_PER_FILE,
    days: Sequence[str] = (),
) -> list[str]:
    """Write conformed rows as gzip Parquet, one directory level per key.

    The rows' days are replaced. If ``days`` are named, the rows are of these alone,
    and those without rows are emptied.

    A leaf is written by one task as one file up to ``max_rows_per_file``
    rows; a larger leaf is spread over proportionally more tasks and files.
    """
    return write_days(df, root, partition_cols, fmt="parquet", compression="gzip", mode=mode,
                      one_file_per_leaf=one_file_per_leaf, max_rows_per_file=max_rows_per_file, days=days,
                      named_only=bool(days))


def read_silver(
    spark: SparkSession,
    root: str,
    day: str | Sequence[str] | None = None,
    columns: Sequence[str] = DECLARED_COLUMNS,
    partition_cols: Sequence[str] = SILVER_PARTITIONS,
    keep_day: bool = True,
) -> DataFrame:
    """Silver rows with ``columns`` in order (plus ``process_date`` when
    ``keep_day``). Location keys come from the directory names as exact text;
    an empty or null key reads back as null. Only the selected columns are
    read from the files."""
    df = _read(spark, "parquet", root, silver_schema(columns), partition_cols, day)
    out = list(columns) + ([partition_cols[0]] if keep_day else [])
    return df.select(*out)


# ---------------------------------------------------------------- gold

def write_gold(df: DataFrame, root: str, mode: str = "replace_day", days: Sequence[str] = ()) -> list[str]:
    """Write a gold table as gzip Parquet partitioned by day, rows in key order.

    If ``days`` are named, the rows are of these alone, and a day without rows is
    stored as an empty one."""
    keys = [c for c in df.columns if c not in (DAY_COLUMN, COUNT_COLUMN)]
    written = write_days(df, root, (DAY_COLUMN,), fmt="parquet", compression="gzip", mode=mode,
                         one_file_per_leaf=True, order=keys, days=days, named_only=bool(days))
    for day in set(days) - set(written):
        fs, path = _fs_and_path(df.sparkSession, f"{root.rstrip('/')}/{DAY_COLUMN}={day}")
        fs.mkdirs(path)
    return written


def read_gold(spark: SparkSession, root: str, columns: Sequence[str], day: str | Sequence[str] | None = None,
              count_col: str = "listing_count") -> DataFrame:
    data = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns] + [T.StructField(count_col, T.LongType())]
    )
    return _read(spark, "parquet", root, data, (DAY_COLUMN,), day)

