"""Writing tables: checked snapshots with a quarantine, new ids and JSON export.

Parquet folders have no transactions, so a snapshot is written once to a new folder and never
over the folder it was read from. Nothing is deleted: a stopped write leaves files behind in an
attempt folder that readers ignore.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kiezmarkt.session import checkpointed

JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def checked_read(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (readable rows in the declared schema, quarantined rows with a reason).

    A row is unreadable when its id is null or a non-null field cannot be cast to its
    declared type; the reason names the first such column. Quarantined rows keep every field
    as text so nothing is lost.
    """
    present = set(df.columns)
    casts: dict[str, Column] = {}
    problems: list[Column] = []
    for fld in schema.fields:
        if fld.name not in present:
            casts[fld.name] = F.lit(None).cast(fld.dataType)
            continue
        raw = F.col(fld.name)
        if df.schema[fld.name].dataType == fld.dataType:
            casts[fld.name] = raw
        else:
            cast = raw.try_cast(fld.dataType)
            casts[fld.name] = cast
            problems.append(F.when(raw.isNotNull() & cast.isNull(), F.lit(f"unreadable:{fld.name}")))
    key = schema.fields[0].name
    reason = F.coalesce(F.when(casts[key].isNull(), F.lit(f"null_{key}")), *problems) if problems \
        else F.when(casts[key].isNull(), F.lit(f"null_{key}"))
    tagged = df.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).select(
        *[casts[f.name].alias(f.name) for f in schema.fields])
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        F.col("_reason").alias("reason"), F.to_json(F.struct(*[F.col(c) for c in df.columns if c != "_reason"]))
        .alias("row"))
    return good, bad


def collapse_copies(good: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Exact copies of a row become one; differing rows that share a key are quarantined.

    The smallest and largest 64-bit digest of each key's rows tell the keys with differing versions
    (rare), whose rows are quarantined; so whole rows are shuffled once, to drop their copies. Copies
    are dropped before and after the shuffle, so a key with many of them costs no more than one with two.
    """
    from kiezmarkt.operators.common import join_small

    # A hash passes over nulls and empty lists, so the places of nulls and lists as text are hashed too.
    values = [F.to_json(c) if kind.startswith(("array", "map", "struct")) else F.col(c) for c, kind in good.dtypes]
    digest = F.xxhash64(*values, *[F.isnull(c) for c in good.columns])
    digests = good.select(key, digest.alias("_digest")).groupBy(key).agg(
        F.min("_digest").alias("_lo"), F.max("_digest").alias("_hi"))
    conflict_keys = checkpointed(digests.filter("_lo != _hi").select(key))
    keep = join_small(good, conflict_keys, on=key, how="left_anti").dropDuplicates().select(*good.columns)
    conflict = join_small(good, conflict_keys, on=key, how="left_semi").select(
        F.lit(f"conflicting_{key}").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in good.columns])).alias("row"))
    return keep, conflict


def finished_snapshot(spark: SparkSession, folder: str) -> str | None:
    """The snapshot below ``folder`` whose write finished, or None."""
    done = [f"{a}/snapshot" for a in subfolders(spark, folder, "attempt=") if committed(spark, f"{a}/snapshot")]
    return done[0] if done else None


def write_snapshot(df: DataFrame, folder: str, quarantine: DataFrame | None = None,
                   partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a snapshot below ``folder`` (and its quarantine beside it), once.

    Every try writes to an attempt folder of its own and the snapshot's marker ends it, so a
    rerun returns a finished snapshot and replaces a partial one.

    With ``partition_by`` (for listings: ``status``), readers that filter on those columns
    skip the other folders entirely.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    done = finished_snapshot(spark, folder)
    if done is not None:
        return done
    attempt = f"{folder}/attempt={uuid.uuid4().hex}"
    if quarantine is not None:
        quarantine.write.mode("errorifexists").json(f"{attempt}/quarantine")
    snapshot = f"{attempt}/snapshot"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot)
    return snapshot


def batch_key(requests: DataFrame, *keys: str) -> str:
    """A name for a batch, derived from the distinct values of its columns ``keys`` (one aggregate row)."""
    row = (requests.select(*keys).dropDuplicates()
           .agg(F.count("*").alias("n"), F.sum(F.xxhash64(*keys).cast("decimal(38,0)")).alias("h"))
           .collect()[0])
    return f"{row['n']}-{int(row['h'] or 0) % (1 << 64):016x}"


def input_version(spark: SparkSession, path: str) -> str:
    """A name for a table's files as they are now: their place, number, size and last change."""
    p, fs = _fs_path(spark, path)
    found = fs.getContentSummary(p)
    facts = (path.rstrip("/"), found.getFileCount(), found.getLength(), fs.getFileStatus(p).getModificationTime())
    return hashlib.sha256(repr(facts).encode()).hexdigest()[:16]


def sequential_ids(df: DataFrame, order_col: str, start: int, id_col: str = "id") -> DataFrame:
    """Add ``start + 1, start + 2, ...`` in ascending ``order_col`` order, without one partition.

    The rows are range-partitioned by the order column; each partition numbers its rows
    locally and a table of per-partition counts (one row per partition) supplies offsets.
    """
    ordered = checkpointed(df.orderBy(order_col)
                           .withColumn("_part", F.spark_partition_id())
                           .withColumn("_local", F.monotonically_increasing_id()
                                       - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), on="_part")
            .withColumn(id_col, (F.lit(start) + F.col("_off") + F.col("_local") + 1).cast("long"))
            .drop("_part", "_local", "_off"))


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders directly below ``path`` whose names start with ``prefix``, sorted."""
    if not exists(spark, path):
        return []
    root, fs = _fs_path(spark, path)
    return sorted(f"{path.rstrip('/')}/{st.getPath().getName()}" for st in fs.listStatus(root)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))


def export_json(df: DataFrame, folder: str) -> str:
    """Write rows as JSON lines: every field present (null as null), ISO timestamps with
    microseconds and no zone, text as UTF-8 characters."""
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", JSON_TIMESTAMP)
     .option("timestampFormat", JSON_TIMESTAMP)
     .json(folder))
    return folder
