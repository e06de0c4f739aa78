"""Table sources and sinks: Parquet and CSV reads, stored tables and updates.

Stored tables are Parquet folders addressed by path, so they are visible to
any later session or application that can reach the storage. Scratch data
(staging, streaming progress) lives under the folder the session names in
`spark.checkpoint.dir`, which on a cluster is shared storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    # Quotes inside a quoted field are doubled, as RFC 4180 writes them.
    "quote": '"',
    "escape": '"',
    # Keep spaces that are part of the data.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # NULL is an empty field; the empty string is written and read as "".
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


ROWS_PER_CSV_FILE = 1_000_000

# Stored tables are written once and read often, so the smaller files are worth their time.
STORED = {"compression": "zstd"}


def shared_folder(spark: SparkSession) -> str:
    """The folder the session names for checkpoints and scratch tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint directory).
    On a cluster this must be shared storage; nothing falls back to a
    machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store folder) before running stored jobs"
        )
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared folder for one run."""
    return f"{shared_folder(spark)}/podium/{purpose}-{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """The folder under the shared folder where a job keeps its output for a source folder.

    A rerun over the same source finds and replaces its own earlier output.
    """
    return f"{shared_folder(spark)}/podium/{purpose}-{hashlib.md5(source_dir.rstrip('/').encode()).hexdigest()}"


def _path_in_store(spark: SparkSession, path: str):
    """The path and the file system that holds it (any that Spark can reach)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, store = _path_in_store(spark, path)
    return store.exists(hadoop_path)


def files_version(spark: SparkSession, *paths: str) -> str:
    """A digest of the files under the paths: names, lengths and modification times.

    It changes when data is added, removed or replaced.
    """
    found = []
    for path in paths:
        hadoop_path, store = _path_in_store(spark, path)
        files = store.listFiles(hadoop_path, True)
        while files.hasNext():
            file = files.next()
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.md5(repr(sorted(found)).encode()).hexdigest()


def scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a table: a catalog name, or a Parquet path (containing '/')."""
    return spark.read.parquet(name) if "/" in name else spark.table(name)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, columns come in its order and types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin df over at least min_partitions.

    A large table stored as a few big files (or one row group) scans in a
    handful of tasks, which then run every narrow step before the first
    shuffle. Spreading it lets all cores work; a scan that already has enough
    splits, as any large table on a cluster does, is returned unchanged.
    """
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multiline: bool = True,
    **options: str,
) -> DataFrame:
    """Read headed CSV files with a declared schema; no inference scan.

    Quoted fields may hold commas, doubled quotes and line breaks; records
    may end in LF, CRLF or a bare CR. An empty field is NULL, a quoted empty
    field is the empty string, and text such as 'NA' stays text. A value that
    does not parse as its declared type becomes NULL instead of failing.
    Multi-line parsing reads each file in one task, so deliver a large feed
    as many files.
    """
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")}
    opts.update(
        {
            "mode": "PERMISSIVE",
            "multiLine": "true" if multiline else "false",
            # An unquoted empty field reads as the NUL marker, which maps to
            # NULL; a quoted empty field ("") stays the empty string.
            "nullValue": "\u0000",
            "emptyValue": "",
            "enforceSchema": "true",
        }
    )
    opts.update(options)
    return spark.read.schema(schema).options(**opts).csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write df as a folder of headed UTF-8 CSV files, replacing the folder.

    NULL becomes an empty field and the empty string is written as "", so a
    read with `read_csv` gives the same rows back. That reads each file in one task, so
    no file gets more than `ROWS_PER_CSV_FILE` rows.
    """
    opts = {**CSV_OPTIONS, "maxRecordsPerFile": str(ROWS_PER_CSV_FILE)}
    opts.update(options)
    df.write.mode("overwrite").options(**opts).csv(path)


def save_table(df: DataFrame, path: str) -> None:
    """Store df as a Parquet table at path, replacing what was there.

    Rerunning the same write leaves exactly one copy of the rows.
    """
    df.write.mode("overwrite").options(**STORED).parquet(path)


def update_table(
    spark: SparkSession,
    path: str,
    updates: Sequence[tuple[Mapping[str, Column], Column | None]],
) -> DataFrame:
    """Apply UPDATE statements to a stored table and return a fresh read.

    Each statement is (assignments, where): columns set to new values on rows
    where the predicate is true. Within a statement every assignment reads
    the old row; statements apply in order; a NULL predicate leaves the row
    alone. All statements are fused into one rewrite, which is written once: the new
    version goes to a hidden folder inside the table's and then changes places with the
    old one, which stays there until the next update. When no row matches any predicate,
    the table is left as it is.

    A run may stop at any point. The table is whole until the new version is, and the
    next update completes an exchange that had begun (see `finish_update`). One writer at
    a time is assumed.
    """
    finish_update(spark, path)
    current = spark.read.parquet(path)
    predicates = [where for _, where in updates]
    if updates and all(p is not None for p in predicates):
        touched = predicates[0]
        for p in predicates[1:]:
            touched = touched | p
        # Nothing to change (for example a rerun): skip the rewrite. The filter
        # reaches the Parquet scan, so row groups that cannot match are skipped.
        if current.where(touched).limit(1).count() == 0:
            return current
    updated = current
    for assignments, where in updates:
        cond = F.lit(True) if where is None else where
        updated = updated.select(
            *[
                F.when(cond, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                for c in updated.columns
            ]
        )
    table = path.rstrip("/")
    updated.write.mode("overwrite").options(**STORED).parquet(f"{table}/{_OTHER_VERSION}")
    _rename(spark, f"{table}/{_OTHER_VERSION}", f"{table}.next")
    finish_update(spark, path)
    return spark.read.parquet(path)


# Spark's readers pass over names that begin with an underscore.
_OTHER_VERSION = "_previous"


def _rename(spark: SparkSession, old: str, new: str) -> None:
    (old_path, store), (new_path, _) = _path_in_store(spark, old), _path_in_store(spark, new)
    if not store.rename(old_path, new_path):
        raise OSError(f"cannot rename {old} to {new}")


def finish_update(spark: SparkSession, path: str) -> None:
    """Put the new version of a stored table in place if an update stopped before it did.

    A new version leaves the table's folder only once it is whole, so one found beside the
    table is valid. The old version moves into its hidden folder first.
    """
    table = path.rstrip("/")
    if exists(spark, f"{table}.next"):
        if exists(spark, table):
            _rename(spark, table, f"{table}.next/{_OTHER_VERSION}")
        _rename(spark, f"{table}.next", table)


def save_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store df as the catalog table `name` with its files at path, replacing both.

    Naming the path lets a new session, whose catalog may not know the table yet,
    replace what an earlier one stored.
    """
    df.write.mode("overwrite").options(**STORED).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def update_named_table(
    spark: SparkSession, name: str, updates: Sequence[tuple[Mapping[str, Column], Column | None]]
) -> DataFrame:
    """`update_table` for a Parquet table of the catalog; later queries by name see the update."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    update_table(spark, described.data_type, updates)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_groups(df: DataFrame, path: str, column: str) -> None:
    """Replace the groups of a stored table that df has rows of, and keep all others.

    The table at path is partitioned by `column`; it is created if it doesn't exist. Folders
    are named by a marked copy of the value in `<column>_group`, as an empty text would
    come back from a folder's name as NULL.
    Only the partitions of df are rewritten, so the cost follows the delivery, not the
    table, and writing the same rows again changes nothing. Rows are gathered by group
    before the write, and a large group is split over several tasks.
    """
    folder = f"{column}_group"
    gathered = df.withColumn(folder, F.concat(F.lit("g"), F.col(column).cast("string"))).hint("rebalance", folder)
    gathered.write.mode("overwrite").options(**STORED).option("partitionOverwriteMode", "dynamic").partitionBy(folder).parquet(path)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder this library created in the same call (any Hadoop file system)."""
    hadoop_path, store = _path_in_store(spark, folder)
    store.delete(hadoop_path, True)


def query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as session views under the given names and run SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def redistribute(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over a fixed number of partitions."""
    return df.repartition(partitions)
