"""Saved tables: replace, count, merge by key, and versioned change logs.

Named tables live in the session catalog, so where their files go is the
cluster's warehouse setting and replacing one is the catalog's job. Merges
rewrite only the hash buckets of the key that the incoming rows touch, using
Spark's dynamic partition overwrite, so a small batch of changes does not
rewrite the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_COLUMN = "_bucket"


def replace_table(df: DataFrame, name: str) -> None:
    """Create or fully replace the named table from ``df``; reruns never append."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def loaded_row_count(spark: SparkSession, name: str) -> DataFrame:
    """One row: the number of rows of a named table, repeated and all-NULL rows included."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("count"))


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys dropped): the row that is greatest by ``order``.

    Remaining ties are broken by the other columns, so the winner does not
    depend on row order. A single aggregate (maximum of a struct) rather than
    a ranking window, so it combines partially on the map side.
    """
    keys = _keys(key)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    best = df.filter(present).groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best")[c].alias(c) for c in columns])


def key_bucket(key: str | Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in _keys(key)]), F.lit(buckets)).cast("int")


def merge_latest(spark: SparkSession, incoming: DataFrame, table: str, key: str | Sequence[str],
                 order: Sequence[str], buckets: int = 64) -> None:
    """Merge ``incoming`` into the named table, keeping the latest row per key.

    The table is partitioned by a hash bucket of the key. Only buckets
    holding an incoming key are read and overwritten. The merged rows are
    checkpointed to the shared folder before the overwrite, so the write never
    reads files it is replacing. Merging the same rows again leaves the table
    unchanged, and an older row never replaces a newer one.
    """
    latest = latest_per_key(incoming, key, order).withColumn(BUCKET_COLUMN, key_bucket(key, buckets))
    if not spark.catalog.tableExists(table):
        latest.repartition(BUCKET_COLUMN).write.format("parquet").partitionBy(BUCKET_COLUMN).saveAsTable(table)
        return
    current = spark.table(table)
    touched = latest.select(BUCKET_COLUMN).distinct()
    current_touched = current.join(touched, BUCKET_COLUMN, "left_semi")
    merged = latest_per_key(current_touched.unionByName(latest).drop(BUCKET_COLUMN), key, order)
    merged = merged.withColumn(BUCKET_COLUMN, key_bucket(key, buckets)).checkpoint(eager=True)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        merged.select(*current.columns).repartition(BUCKET_COLUMN).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def replace_partitions(rows: DataFrame, partitions: DataFrame, path: str) -> None:
    """Write rows into one folder per value of the column of ``partitions``, replacing those of all its values and no others.

    Every value also gets one row marked as empty, so that a partition without rows loses its old ones too. ``rows``
    may be read from ``path`` itself, as old files stay until all new ones are written. A task keeps the files of
    several partitions open, so that it need not sort its rows by partition first.
    """
    marked = rows.withColumn("_empty", F.lit(False)).unionByName(partitions.withColumn("_empty", F.lit(True)), allowMissingColumns=True)
    conf, open_files = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    previous = conf.get(open_files)
    conf.set(open_files, "32")
    try:
        marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions.columns).parquet(path)
    finally:
        conf.set(open_files, previous)


def saved_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows that :func:`replace_partitions` keeps under ``path``."""
    return spark.read.parquet(path).filter("NOT _empty").drop("_empty")


def write_version(spark: SparkSession, rows: DataFrame, table: str, version_column: str, version: int) -> None:
    """Store ``rows`` as version ``version`` of a change-log table partitioned by ``version_column``.

    Writing the same version again replaces only that version's partition,
    so a replayed write is idempotent; the cost of a write is proportional to
    the rows written, not to the table.
    """
    versioned = rows.withColumn(version_column, F.lit(version).cast("long"))
    if not spark.catalog.tableExists(table):
        versioned.write.format("parquet").partitionBy(version_column).saveAsTable(table)
        return
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        versioned.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _states_table(table: str) -> str:
    return f"{table}__states"


def _finished_states_table(table: str) -> str:
    return f"{table}__finished_states"


def _last_state(spark: SparkSession, table: str, version_column: str) -> int | None:
    """The latest version whose full state is completely saved."""
    finished = _finished_states_table(table)
    return spark.table(finished).agg(F.max(version_column)).first()[0] if spark.catalog.tableExists(finished) else None


def compact_versions(spark: SparkSession, table: str, key: str | Sequence[str], version_column: str,
                     version: int) -> None:
    """Save the full state as of ``version`` of a change-log table, in a table of its own.

    Readers then start from that state and skip all older changes (partition
    pruning). The change log itself is never rewritten, so a replayed
    micro-batch only replaces its own changes. A state that is already marked as
    finished stays as it is; one that was interrupted is written again.
    """
    last = _last_state(spark, table, version_column)
    if last is not None and last >= version:
        return
    state = read_latest(spark, table, key, version_column, version)
    write_version(spark, state, _states_table(table), version_column, version)
    write_version(spark, spark.createDataFrame([(True,)], "finished boolean"), _finished_states_table(table), version_column, version)


def read_latest(spark: SparkSession, table: str, key: str | Sequence[str], version_column: str,
                up_to: int | None = None) -> DataFrame:
    """The state of a change-log table, now or as of version ``up_to``: per key, the row of the highest version.

    Reads the last saved full state and the changes after it.
    """
    rows = spark.table(table)
    if up_to is not None:
        rows = rows.filter(F.col(version_column) <= up_to)
    last = _last_state(spark, table, version_column)
    if last is not None:
        state = spark.table(_states_table(table)).filter(F.col(version_column) == last)
        rows = rows.filter(F.col(version_column) > last).unionByName(state)
    return latest_per_key(rows, key, [version_column]).drop(version_column)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """A merged table without its bucket column."""
    return spark.table(table).drop(BUCKET_COLUMN)
