"""Writers for the stored Parquet tables.

Two write patterns cover every stored table, both built from joins:

* ``append_new``: append only rows whose key is not stored yet (left anti join on
  the key).  Re-running after a stop appends nothing twice.
* ``upsert``: for every partition touched by the updates, write the partition anew as
  (stored rows whose key has no update) + (updates).  Untouched partitions are neither
  read nor written.

Each ends by publishing a version of the table (see ``versions``), so it takes effect as
a whole or not at all, and readers of the version before are not disturbed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from adfunnel.session import stored_bytes
from adfunnel.sources import versions


def with_partition(schema: StructType, partition: StructField | None) -> StructType:
    if partition is None or partition.name in schema.fieldNames():
        return schema
    return StructType([*schema.fields, partition])


def read_stored(spark: SparkSession, path: str, schema: StructType,
                partition: StructField | None = None) -> DataFrame:
    """Read a stored table with its declared schema (empty when it does not exist)."""
    return versions.read(spark, path, with_partition(schema, partition))


# The most incoming keys an append broadcasts to filter the stored key scan
# (tens of megabytes of UUID-sized ids); larger batches meet the stored keys in a
# shuffle join.
KEY_BROADCAST_LIMIT = 1_000_000


def _stored_matches(stored_keys: DataFrame, incoming_keys: DataFrame, key: list[str],
                    limit: int) -> DataFrame:
    """The stored keys an incoming batch may repeat.

    When a count shows the incoming key set is small, it is broadcast and filters
    the stored key scan as it is read, so a large table is scanned (key columns
    only) but never shuffled.  Otherwise every stored key goes to the join.
    """
    if incoming_keys.count() <= limit:
        return stored_keys.join(F.broadcast(incoming_keys), key, "left_semi")
    return stored_keys


def _bytes(setting: str) -> int:
    """A byte-size setting such as '10485760b', '10MB' or '-1' as a number of bytes."""
    text = setting.strip().lower()
    for suffix, scale in (("kb", 1 << 10), ("mb", 1 << 20), ("gb", 1 << 30), ("k", 1 << 10),
                          ("m", 1 << 20), ("g", 1 << 30), ("b", 1)):
        if text.endswith(suffix):
            return int(float(text[:-len(suffix)]) * scale)
    return int(text)


def _rebalanced(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rows spread so that each partition value gets a few files of sensible size.

    Adaptive execution coalesces small outputs and splits a skewed partition value,
    instead of leaving one file per task.
    """
    return df.hint("rebalance", partition_by) if partition_by else df


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: list[str],
               schema: StructType, partition: StructField | None = None,
               return_rows: bool = False, broadcast_limit: int = KEY_BROADCAST_LIMIT,
               notes: dict | None = None) -> DataFrame | None:
    """Append the rows whose key is not yet stored.

    Only the key columns of the stored table are scanned.  At scale the stored
    side is large and the incoming side small: the incoming keys, when few enough,
    are broadcast to pick the stored keys they repeat before anything is shuffled
    (see ``_stored_matches``); the incoming rows are then persisted so that
    counting them does not compute them twice.  A stored table under Spark's
    broadcast threshold is left to the join, which broadcasts it.

    With ``return_rows`` the new rows are returned, read from the files just written.
    ``notes`` are stored with the new version.
    """
    full = with_partition(schema, partition)
    part_name = partition.name if partition is not None else None
    # A table under Spark's broadcast threshold is broadcast by the join itself;
    # only a larger one is worth counting the incoming keys for.
    large = stored_bytes(spark, path) > _bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if large:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    def append() -> tuple[versions.Write, ...]:
        before = versions.newest(spark, path)
        stored_keys = versions.read(spark, path, full, before).select(*key)
        if large:
            stored_keys = _stored_matches(stored_keys, rows.select(*key).distinct(), key, broadcast_limit)
        new_rows = rows.join(stored_keys, key, "left_anti").select(*full.fieldNames())
        written = versions.write(_rebalanced(new_rows, part_name), path, before, part_name)
        added = (written,) if written.partitions else ()
        if added or notes:
            versions.publish(spark, path, before, (*before.writes, *added), notes)
        return added

    added = versions.attempted(append)
    rows.unpersist()
    return versions.read(spark, path, full, versions.Version(writes=added)) if return_rows else None


def upsert(spark: SparkSession, updates: DataFrame, path: str, key: list[str],
           schema: StructType, partition_col: str, partition_expr: Column | None = None,
           notes: dict | None = None, removes: Column | None = None) -> None:
    """Upsert ``updates`` into the table at ``path``, rewriting only touched partitions.

    ``partition_expr`` derives the partition value from a row when the partition
    column is not itself a key column (the hourly table is partitioned by the UTC
    date of its hour).  Updates for which ``removes`` holds take their key out of the
    table instead.  ``notes`` are stored with the new version; without updates or notes
    the table stays as it is.
    """
    if partition_expr is not None:
        updates = updates.withColumn(partition_col, partition_expr)
    part_field = next(f for f in updates.schema.fields if f.name == partition_col)
    full = with_partition(schema, part_field)
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    touched = {versions.partition_name(partition_col, r[0])
               for r in updates.select(partition_col).distinct().collect()}

    def merge() -> None:
        before = versions.newest(spark, path)
        new = ()
        if touched:
            kept = (versions.read(spark, path, full, before.only(touched))
                    .join(updates.select(*key), key, "left_anti"))
            added = updates if removes is None else updates.where(~removes)
            merged = kept.unionByName(added.select(*full.fieldNames()))
            written = versions.write(_rebalanced(merged, partition_col), path, before, partition_col)
            new = (written,) if written.partitions else ()
        if touched or notes:
            versions.publish(spark, path, before, (*before.without(touched).writes, *new), notes)

    versions.attempted(merge)
    updates.unpersist()


def seed_table(df: DataFrame, path: str, partition_col: str | None = None,
               partition_expr: Column | None = None, notes: dict | None = None) -> None:
    """Make a snapshot the whole content of a stored table, as its starting state."""
    if partition_expr is not None:
        df = df.withColumn(partition_col, partition_expr)
    spark = df.sparkSession
    before = versions.newest(spark, path)
    written = versions.write(_rebalanced(df, partition_col), path, before, partition_col)
    versions.publish(spark, path, before, (written,), notes)


def write_document(spark: SparkSession, document: DataFrame, path: str) -> DataFrame:
    """Write a one-row ``response`` column as a JSON text file; return it read back."""
    document.select("response").coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("response"))
