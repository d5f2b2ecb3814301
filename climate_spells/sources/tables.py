"""Reading and writing tables: input tables by name, result tables with declared schemas.

* ``load`` reads a named input table (``<data_dir>/<name>.parquet``).
* ``write_table`` replaces a table whole (Parquet, CSV with a header, JSON lines or text).
  A replacement is a new version in a folder of its own, and readers take the newest one
  that is complete: a write that stops midway leaves the table as it was. Superseded
  versions stay for the operator's retention job; ``current_path`` names the one in use.
* ``read_table`` reads a result table back with its declared schema and raises
  ``MissingTableError`` naming the path when there is none, which is distinct from an
  empty table (an empty table returns no rows with the full typed schema).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingTableError(FileNotFoundError):
    """No table exists at the given path."""

    def __init__(self, path: str):
        super().__init__(f"no table at {path}")
        self.path = path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` at ``path``; by default replace whatever table was there.

    CSV gets a header row; JSON writes NULL fields out rather than dropping them. Mode
    ``append`` adds files to a table without versions.
    """
    if mode == "overwrite":
        path, mode = next_version_path(df.sparkSession, path), "errorifexists"
    writer = df.write.mode(mode)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)
    elif fmt == "text":
        writer.text(path)
    else:
        raise ValueError(f"unsupported table format {fmt!r}")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions of a table (sub-folders ``version=<n>``), complete or not."""
    return sorted(int(name.split("=", 1)[1]) for name in subfolders(spark, path, "version="))


def newest_versions(spark: SparkSession, path: str) -> Iterator[int]:
    """The complete versions from the newest on; storage is asked only about those taken.

    A version is complete once Spark's ``_SUCCESS`` marker is in it. One that a stopped job
    left half-written is never read, and its number is never reused.
    """
    for version in reversed(table_versions(spark, path)):
        if table_exists(spark, f"{path}/version={version}/_SUCCESS"):
            yield version


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (none if absent)."""
    if not table_exists(spark, path):
        return []
    fs, root = _fs_and_path(spark, path)
    return sorted(
        st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory() and st.getPath().getName().startswith(prefix)
    )


def next_version_path(spark: SparkSession, path: str) -> str:
    """A folder for a new version, numbered after every version present."""
    versions = table_versions(spark, path)
    return f"{path}/version={(versions[-1] + 1) if versions else 1}"


def current_path(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's data now: its newest complete version, or the
    path itself for a table without versions."""
    newest = next(newest_versions(spark, path), None)
    if newest is not None:
        return f"{path}/version={newest}"
    if not table_exists(spark, path) or table_versions(spark, path):
        raise MissingTableError(path)
    return path


# Column of a bucketed table's rows, while they are written, with the bucket of the station.
BUCKET = "bucket"

# File of a bucketed table's version that tells which version has each bucket's newest rows.
BUCKET_LIST = "_buckets.json"

# Buckets of a new station-bucketed table. Choose it so that one bucket (one write task)
# stays around a few hundred MB; the table's folder names record it.
DEFAULT_BUCKETS = 64


def station_bucket(station: Column | str, buckets: int) -> Column:
    """The bucket of a station: a hash of the station number modulo ``buckets``."""
    c = F.col(station) if isinstance(station, str) else station
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, path: str, wanted: int | None = None) -> int:
    """The number of buckets that the table was made with, or ``wanted`` for a new table."""
    stored = [int(name.split("=")[1]) for name in subfolders(spark, path, "buckets=")]
    if stored and wanted not in (None, stored[0]):
        raise ValueError(f"the table at {path} has {stored[0]} buckets, not {wanted}; write it anew to change that")
    return stored[0] if stored else wanted or DEFAULT_BUCKETS


def replace_buckets(rows: DataFrame, path: str, buckets: int) -> None:
    """Replace whole buckets of a bucketed Parquet table by ``rows`` (which carry
    ``BUCKET``); buckets without rows in ``rows`` are left as they are.

    The buckets are written once, as a new version, which readers see when it is complete.
    A list of where each bucket stands now is then put beside them, so that a read doesn't
    have to look through the versions before.
    """
    spark, root = rows.sparkSession, f"{path}/buckets={buckets}"
    # One task per bucket, so each bucket is one file rather than one per input task.
    by_bucket = rows.repartitionById(buckets, F.col(BUCKET))
    target = next_version_path(spark, root)
    by_bucket.write.mode("errorifexists").partitionBy(BUCKET).parquet(target)
    # Renamed once it is whole, so no reader meets half a list.
    fs, unfinished = _fs_and_path(spark, f"{target}/{BUCKET_LIST}.unfinished")
    out = fs.create(unfinished, False)
    out.write(json.dumps(bucket_versions(spark, root)).encode())
    out.close()
    fs.rename(unfinished, _fs_and_path(spark, f"{target}/{BUCKET_LIST}")[1])


def bucket_versions(spark: SparkSession, root: str) -> dict[int, int]:
    """The newest complete version that has each bucket.

    Versions are read from the newest back to the first with a list. That is the newest itself,
    unless a job was stopped between writing its buckets and their list.
    """
    found: dict[int, int] = {}
    for version in newest_versions(spark, root):
        folder = f"{root}/version={version}"
        listed = table_exists(spark, f"{folder}/{BUCKET_LIST}")
        if listed:
            fs, listing = _fs_and_path(spark, f"{folder}/{BUCKET_LIST}")
            stream = fs.open(listing)
            known = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
        else:
            known = {name.split("=")[1]: version for name in subfolders(spark, folder, f"{BUCKET}=")}
        for bucket, place in known.items():
            found.setdefault(int(bucket), place)
        if listed:
            break
    return found


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, only: list[int] | None = None) -> DataFrame:
    """A bucketed table (empty when absent), optionally only some buckets: each bucket from
    the newest complete version that has it."""
    root = f"{path}/buckets={bucket_count(spark, path)}"
    paths = [
        f"{root}/version={version}/{BUCKET}={bucket}"
        for bucket, version in sorted(bucket_versions(spark, root).items())
        if only is None or bucket in only
    ]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a result table with its declared schema.

    CSV is read with the header checked against the schema (``enforceSchema=false``), so
    a file whose columns differ fails instead of binding columns by position.
    """
    path = current_path(spark, path)
    reader = spark.read.schema(schema)
    try:
        if fmt == "parquet":
            return reader.parquet(path)
        if fmt == "csv":
            return (
                reader.option("header", "true")
                .option("enforceSchema", "false")
                .option("dateFormat", "yyyy-MM-dd")
                .option("mode", "FAILFAST")
                .csv(path)
            )
        if fmt == "json":
            return reader.option("dateFormat", "yyyy-MM-dd").json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            raise MissingTableError(path) from err
        raise
    raise ValueError(f"unsupported table format {fmt!r}")


def to_json_records(df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """One JSON object per row, as a ``record`` string column.

    ``labels`` renames columns in the records (e.g. to the published result labels);
    dates are ISO ``yyyy-MM-dd`` strings and NULL values are written as JSON null.
    """
    labels = labels or {}
    fields = [F.col(c).alias(labels.get(c, c)) for c in df.columns]
    opts = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    return df.select(F.to_json(F.struct(*fields), opts).alias("record"))
