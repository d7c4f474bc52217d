"""Typed scans of the stored tables and landed feeds, and table writers.

Every scan uses the fixed schema from :mod:`stridelab.schemas`, so a feed whose
files drift (a missing field, a number landing as text) is read the same way on
every sync. A table that has not been written yet reads as an empty DataFrame
with its schema, which lets a first sync and a dashboard on a new account run the
same plans as every later one.
"""

from __future__ import annotations

import hashlib
import inspect
import os
import threading
import time
import uuid
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelab import schemas
from stridelab.session import fresh_path, shared_dir, ship_code


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path:
        return os.path.exists(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_fingerprint(spark: SparkSession, root: str, names: list[str]) -> str:
    """A digest of the files behind tables ``names`` (paths, sizes, times).

    Two calls return the same digest exactly when no file was added, removed
    or rewritten in between, so results derived from the tables (a fitted
    model) can be stored under it and reused.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        folders = [*current_parts(spark, root, name).values(), *current_parts(spark, root, changes_of(name)).values()]
        if not folders:
            parts.append(f"{name}:absent")
        for folder in folders:
            hpath = jvm.org.apache.hadoop.fs.Path(folder)
            files = hpath.getFileSystem(conf).listFiles(hpath, True)
            while files.hasNext():
                st = files.next()
                parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the schema's types.

    Columns missing from ``df`` become NULL, so older files without a later
    field still load. So does a value that the type can't hold, such as text in a
    numeric column.
    """
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# A published version lists the folders of all tables; bucketed tables have one per bucket.
PARTS = "name string, bucket int, folder string"
PARTS_WRITTEN = pa.schema({"name": pa.string(), "bucket": pa.int32(), "folder": pa.string()})
BUCKETS = 256

# Held while a version is made from the one before, so that steps which run side by side keep each other's tables.
PUBLISHING = threading.RLock()
_VERSIONS: dict[str, list[tuple]] = {}


def _newest_version(spark: SparkSession, root: str) -> list[tuple] | None:
    """The (name, bucket, folder) rows of the newest version under ``root``, which never change once written."""
    versions = complete_folders(spark, f"{root.rstrip('/')}/versions")
    if not versions:
        return None
    listed = _VERSIONS.get(versions[-1])
    if listed is None:
        listed = [tuple(r) for r in spark.read.schema(PARTS).parquet(versions[-1]).collect()]
        with PUBLISHING:
            if len(_VERSIONS) >= 16:
                _VERSIONS.pop(next(iter(_VERSIONS)))
            _VERSIONS[versions[-1]] = listed
    return listed


def write_rows(spark: SparkSession, rows: list[tuple], schema: pa.Schema, path: str) -> None:
    """Write a few rows as one file; as Arrow data they need no Python worker."""
    columns = [pa.array([r[i] for r in rows], field.type) for i, field in enumerate(schema)]
    spark.createDataFrame(pa.Table.from_arrays(columns, schema=schema)).coalesce(1).write.parquet(path)


def current_parts(spark: SparkSession, root: str, name: str) -> dict[int | None, str]:
    """The folders that hold table ``name`` now, by bucket (None: not bucketed).

    They are those of the newest version published under ``root``, else the
    table's own folder there.
    """
    listed = _newest_version(spark, root)
    if listed is not None:
        return {bucket: folder for table, bucket, folder in listed if table == name}
    path = table_path(root, name)
    return {None: path} if path_exists(spark, path) else {}


def publish(spark: SparkSession, root: str, changed: dict[str, dict[int | None, str]]) -> None:
    """Make the given folders the current version of their tables under ``root``.

    Other tables keep theirs. Readers see all changes at once, when the list of
    folders is complete. One application at a time may publish to a root.
    """
    rows = [(name, bucket, folder) for name, parts in changed.items() for bucket, folder in parts.items()]
    with PUBLISHING:
        rows += [r for r in _newest_version(spark, root) or [] if r[0] not in changed]
        write_rows(spark, rows, PARTS_WRITTEN, f"{root}/versions/{time.time_ns():020d}")


def publish_more(spark: SparkSession, root: str, name: str, folder: str, changed: dict[str, dict[int | None, str]] | None = None) -> None:
    """Add a folder to those of table ``name``, and publish ``changed`` with it."""
    with PUBLISHING:
        earlier = current_parts(spark, root, name)
        publish(spark, root, (changed or {}) | {name: earlier | {len(earlier): folder}})


def replace_in_buckets(spark: SparkSession, root: str, name: str, key: str, replaced: DataFrame,
                       rows: DataFrame, schema: T.StructType | None = None) -> dict[int | None, str]:
    """Replace every row of table ``name`` whose ``key`` is in ``replaced`` by ``rows``.

    Returns the table's folders, to be published. Only the buckets of replaced keys
    are read and written; the others keep their files. A table that isn't bucketed
    yet is written whole, once.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    parts = current_parts(spark, root, name)
    touched = {r[0] for r in replaced.select(bucket).distinct().collect()}
    untouched = {b: folder for b, folder in parts.items() if b is not None and b not in touched}
    read = [folder for b, folder in parts.items() if b not in untouched]
    if not touched and not read:
        return parts
    schema = schema or schemas.TABLES[name]
    stored = conform(spark.read.parquet(*read), schema) if read else spark.createDataFrame([], schema)
    path = fresh_path(spark, name)
    (stored.join(replaced, key, "left_anti").unionByName(rows).withColumn("bucket", bucket)
     .hint("rebalance", "bucket").sortWithinPartitions("bucket", *WRITE_ORDER.get(name, [key]))
     .write.partitionBy("bucket").parquet(path))
    written = complete_folders(spark, path, marker="")
    return untouched | {int(folder.rsplit("=", 1)[1]): folder for folder in written}


# A merge writes the new rows of the keys it changes to a folder of their own. Reading lays these
# changes over the table; after so many, they are written into the buckets they belong to.
CHANGES_KEPT = 8
MERGE_KEYS = {"runs": "activity_id", "run_streams": "activity_id", "run_statistics": "activity_id", "weather_by_run": "activity_id",
              "run_types": "activity_id", "readiness": "athlete_id", "sleep": "athlete_id", "daily_activity": "athlete_id", "fetches": "fetched"}


# Tables with many rows for each key. Beside the rows of a change lies a list of its keys: only by the size of such
# a list can Spark tell that a few keys don't call for a shuffle of the whole table.
KEYS_LISTED = {"run_streams"}


def _keys_of(change: str) -> str:
    return f"{change}.keys"


def changes_of(name: str) -> str:
    """The name under which a version lists the changes of table ``name``, numbered in order."""
    return f"{name}.changes"


def _latest_changes(spark: SparkSession, name: str, changes: dict[int, str], schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The changed keys, and their rows by the latest change of each."""
    key = MERGE_KEYS[name]

    def read(folders: dict[int, str], fields: list[T.StructField]) -> DataFrame:
        return reduce(DataFrame.union, (spark.read.schema(T.StructType(fields)).parquet(folder).withColumn("turn", F.lit(turn)) for turn, folder in sorted(folders.items())))

    rows = read(changes, [*schema.fields, T.StructField("is_live", T.BooleanType())])
    changed = read({turn: _keys_of(folder) for turn, folder in changes.items()}, [schema[key]]) if name in KEYS_LISTED else rows
    keys = changed.groupBy(key).agg(F.max("turn").alias("turn"))
    return keys.select(key), rows.join(keys, [key, "turn"], "left_semi").filter("is_live").select(*schema.names)


def write_changes(spark: SparkSession, root: str, name: str, rows: DataFrame, schema: T.StructType | None = None,
                  **counts: Column) -> tuple[dict[str, dict], dict[str, int]]:
    """Replace all rows of each key in ``rows`` by those given, without touching the others' files.

    Returns what to publish, and ``counts`` as they were observed while writing. A key that
    is to have no rows has one whose ``is_live`` is false; the column may be left out.
    """
    schema, changes = schema or schemas.TABLES[name], current_parts(spark, root, changes_of(name))
    if "is_live" not in rows.columns:
        rows = rows.withColumn("is_live", F.lit(True))
    seen = Observation()
    path = fresh_path(spark, changes_of(name))
    rows.observe(seen, F.count("*").alias("rows"), *(c.alias(k) for k, c in counts.items())).select(*schema.names, "is_live").write.parquet(path)
    observed = seen.get
    if not observed["rows"]:
        return {}, observed
    if name in KEYS_LISTED:
        spark.read.parquet(path).select(MERGE_KEYS[name]).distinct().write.parquet(_keys_of(path))
    changes = changes | {max(changes, default=0) + 1: path}
    if len(changes) <= CHANGES_KEPT:
        return {changes_of(name): changes}, observed
    keys, live = _latest_changes(spark, name, changes, schema)
    return {name: replace_in_buckets(spark, root, name, MERGE_KEYS[name], keys, live, schema), changes_of(name): {}}, observed


def open_store(spark: SparkSession, root: str, names: list[str], store: str | None = None) -> str:
    """A new store whose first version is the current tables under ``root``, where they lie."""
    store = store or fresh_path(spark, "store")
    publish(spark, store, {x: current_parts(spark, root, x) for name in names for x in (name, changes_of(name))})
    return store


def load_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan the current version of table ``name`` under ``root`` with its fixed schema.

    A table that does not exist yet reads as empty.
    """
    ship_code(spark)
    schema = schema or schemas.TABLES[name]
    folders, changes = current_parts(spark, root, name).values(), current_parts(spark, root, changes_of(name))
    stored = conform(spark.read.parquet(*folders), schema) if folders else spark.createDataFrame([], schema)
    if not changes:
        return stored
    keys, rows = _latest_changes(spark, name, changes, schema)
    return stored.join(keys, MERGE_KEYS[name], "left_anti").select(*schema.names).union(rows)


def read_json_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a feed landed as JSON lines with the feed's fixed schema.

    A field that can't be read is NULL and the rest of its record is kept. Lines
    that aren't JSON give no row, so one bad line fails no sync.
    """
    schema = schemas.TABLES[name]
    rows = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    return rows.filter(reduce(or_, (F.col(f.name).isNotNull() for f in schema.fields)))


def split_json_feed(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame, int]:
    """The rows of a feed landed as JSON lines, the lines with anything unreadable, and their number.

    The lines are parsed once and stored. Rows are those of :func:`read_json_feed`; a line with one
    unreadable field gives a row and is listed too.
    """
    schema, bad = schemas.TABLES[name], Observation()
    raw = spark.read.schema(T.StructType([*schema.fields, T.StructField("line", T.StringType())])).option("columnNameOfCorruptRecord", "line").json(path)
    raw.observe(bad, F.count("line").alias("n")).write.parquet(landed := fresh_path(spark, f"landed_{name}"))
    rows = spark.read.parquet(landed)
    filled = reduce(or_, (F.col(f.name).isNotNull() for f in schema.fields))
    return rows.filter(filled).select(*schema.names), rows.filter(F.col("line").isNotNull()).select(F.lit(name).alias("feed"), "line"), bad.get["n"]


# Sort order of each table's files: rows of one key sit together, so Parquet
# min/max statistics let a lookup by activity or athlete skip most row groups.
WRITE_ORDER = {
    "runs": ["athlete_id", "activity_id"],
    "run_streams": ["activity_id", "time_sec", "stream_index"],
    "weather_by_run": ["activity_id"],
    "run_types": ["activity_id"],
    "readiness": ["athlete_id", "timestamp"],
    "sleep": ["athlete_id", "day"],
}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                order: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a scan of it.

    ``order`` sorts rows within each task before writing (no shuffle).
    """
    if order:
        df = df.sortWithinPartitions(*order)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def code_fingerprint(*modules) -> str:
    """A digest of the source of ``modules``: results stored under it are
    rebuilt whenever the code that computes them changes."""
    text = "\n".join(inspect.getsource(m) for m in modules)
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def complete_folders(spark: SparkSession, parent: str, marker: str = "_SUCCESS") -> list[str]:
    """Sub-folders of ``parent`` holding ``marker`` (finished writes), by name;
    every sub-folder when ``marker`` is empty."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(parent)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        if status.isDirectory() and (not marker or fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), marker))):
            found.append(status.getPath().toString())
    return sorted(found)


def mark_complete(spark: SparkSession, folder: str, marker: str = "_DONE") -> None:
    """Write an empty ``marker`` file into ``folder`` once everything else in
    it has been written, so readers can tell a finished write from a partial one."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder, marker)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, False).close()


def derived_table(spark: SparkSession, root: str, name: str, inputs: list[str],
                  build, code: tuple = ()) -> DataFrame:
    """A table derived from ``inputs`` under ``root``, built once per version.

    The result of ``build()`` is written under a digest of the input tables'
    files (and of the source of the ``code`` modules that compute it) in the
    shared folder; while those are unchanged, later calls read the written
    table instead of recomputing it. Each build writes a new attempt folder
    and only finished ones (with Spark's success marker) are read, so an
    interrupted build is simply built again and nothing is ever overwritten.
    """
    digest = table_fingerprint(spark, root, inputs)
    if code:
        digest = f"{digest}-{code_fingerprint(*code)}"
    base = f"{shared_dir(spark)}/stridelab/derived/{name}/{digest}"
    done = complete_folders(spark, base)
    if not done:
        path = f"{base}/{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(path)
        done = [path]
    return spark.read.parquet(done[0])


def write_version(df: DataFrame, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` and return its folder."""
    order = [c for c in WRITE_ORDER.get(name, []) if c in df.columns]
    write_table(df, path := fresh_path(df.sparkSession, name), order=order)
    return path


def write_new_version(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return a scan of it."""
    return df.sparkSession.read.parquet(write_version(df, name))
