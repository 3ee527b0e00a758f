"""Merging the small files that frequent appends leave in a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adfunnel.sources import versions

TARGET_BYTES = 128 << 20


def file_sizes(spark: SparkSession, path: str, at: versions.Version) -> DataFrame:
    """The table's data files as (partition folder's name, bytes), listed by Spark and not opened."""
    root = path.rstrip("/")
    folders = [f"{root}/{folder}" for w in at.writes for folder in w.folders()]
    if not folders:
        return spark.createDataFrame([], "partition string, bytes long")
    found = (spark.read.format("binaryFile").option("basePath", root).option("pathGlobFilter", "*.parquet")
             .load(folders).select("path", "length"))
    return found.select(F.element_at(F.split("path", "/"), -2).alias("partition"), F.col("length").alias("bytes"))


def merge_files(spark: SparkSession, path: str, schema: StructType, partition_by: str, spread_by: str,
                target_bytes: int = TARGET_BYTES, followed: int | None = None) -> None:
    """Merge the files of each partition into one, or into as many of about ``target_bytes`` as it needs.

    ``spread_by`` is a column with many values, which deals a large partition's rows to its
    files.  Readers find either the old files or the merged ones, and appends may go on
    meanwhile.  Partitions that are merged already are left alone.  ``followed`` is the
    oldest version up to which other tables follow this one; newer rows are not merged yet,
    so that those tables still find them among the changes.  Files that this process wrote
    and that were replaced are deleted at the end.
    """
    now = versions.newest(spark, path)
    old = now if followed is None else now.until(followed)
    holders: dict[str, list[versions.Write]] = {}
    for w in old.writes:
        for name in w.partitions:
            holders.setdefault(name, []).append(w)
    settled = {name for name, writes in holders.items() if len(writes) == 1 and writes[0].merged == target_bytes}
    sizes = (file_sizes(spark, path, old.without(settled)).groupBy("partition")
             .agg(F.count("*").alias("files"), F.ceil(F.sum("bytes") / target_bytes).alias("needed")).collect())
    needed = {r.partition: max(1, r.needed) for r in sizes if r.files > max(1, r.needed)}
    if needed:
        first, total = {}, 0
        for name, count in sorted(needed.items()):
            first[name], total = total, total + count
        plan = spark.createDataFrame([(name.partition("=")[2], first[name], count) for name, count in needed.items()],
                                     "_name string, _first int, _count int")
        name = F.coalesce(F.col(partition_by).cast("string"), F.lit(versions.NULL_PARTITION))
        rows = versions.read(spark, path, schema, old.only(set(needed))).withColumn("_name", name)
        placed = (rows.join(F.broadcast(plan), "_name")
                  .repartitionById(total, (F.col("_first") + F.pmod(F.xxhash64(spread_by), F.col("_count"))).cast("int"))
                  .select(*schema.fieldNames()))
        written = versions.write(placed, path, now, partition_by, merged=target_bytes)
        newest_row = max(w.since for name in needed for w in holders[name])
        versions.attempted(lambda: _replace(spark, path, old.only(set(needed)), written.starting(newest_row)))
    versions.remove_replaced(spark, path)


def _replace(spark: SparkSession, path: str, old: versions.Version, merged: versions.Write) -> None:
    """Put merged files in the place of the old ones, which must all still be part of the table."""
    now = versions.newest(spark, path)
    current = {w.id: set(w.partitions) for w in now.writes}
    gone = {w.id: set(w.partitions) for w in old.writes}
    if any(not partitions <= current.get(name, set()) for name, partitions in gone.items()):
        raise RuntimeError(f"rows of {path} were changed while its files were merged; merge them again")
    left = [w.without(gone.get(w.id, set())) for w in now.writes]
    versions.publish(spark, path, now, (*[w for w in left if w.partitions], merged))
