"""Station export files: from a binary-file listing to raw observation rows.

An export is UTF-8 text: a free-text preamble, a header line starting with ``# STN,``
that names the columns in the file's own order, then one comma-separated, space-padded
line per day. Exports arrive as plain ``.txt`` files or as ``.zip`` archives holding a
``daily_<STN>.txt`` member (possibly next to other members, which are ignored).

Layout of the work:

* Opening files needs Python: ``mapInPandas`` unzips each archive (or decodes each
  plain file) on an executor and yields one row per matching member, with the member's
  lines and its structure (header line, header names, data-line count, status) found in
  the same pass over the text. Finding the header therefore needs no join and no
  shuffle: a file's lines never leave the task that read the file.
* Exploding to one row per line, and splitting lines into fields, happen on the JVM,
  last, and only for what the caller needs.

A file is one unsplittable value, so a single export is bounded by the 2 GiB limit of a
binary cell; parallelism comes from the number of files. The reader receives files in
Arrow batches capped by ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB by
default), unpacks one file at a time and streams its members, so its memory does not grow
with the number of files.
"""

from __future__ import annotations

import fnmatch
import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Archive members that hold an export; other members (such as a legend) are ignored.
DEFAULT_MEMBER_GLOB = "daily_*.txt"

# The header line is the first line starting exactly with this marker.
HEADER_MARKER = "# STN"

# Ingested columns: integer fields, then fields kept as trimmed text.
INTEGER_FIELDS = {"STN": "bigint", "YYYYMMDD": "int", "TN": "int", "TX": "int"}
TEXT_FIELDS = ["TG", "RH", "SQ", "UG"]

# Validation outcomes, in order of precedence.
STATUSES = ["no_member", "no_header", "header_width", "empty", "ok"]

_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("mtime_us", T.LongType()),
        T.StructField("is_archive", T.BooleanType()),
        T.StructField("lines", T.ArrayType(T.StringType())),
        T.StructField("header_no", T.LongType()),
        T.StructField("header", T.StringType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("file_status", T.StringType()),
    ]
)


def read_export_files(spark, location: str, recursive: bool = True) -> DataFrame:
    """The export files at ``location`` as a binary-file listing (path,
    modification_time, length, content).

    ``location`` is either a folder (or glob) of dropped ``.zip`` and ``.txt`` files, read
    with Spark's ``binaryFile`` source, or a Parquet table that already has the listing
    shape (a path ending in ``.parquet``).
    """
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location).select("path", "modification_time", "length", "content")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.{zip,txt,ZIP,TXT}")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(location).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def _read_members(member_glob: str, with_lines: bool):
    """Executor-side reader: one file at a time, each member read line by line.

    The helpers are nested so the function ships to Python workers by value, with no
    import of this package needed there."""
    columns_out = [f.name for f in _MEMBER_SCHEMA.fields]
    marker, order = HEADER_MARKER, STATUSES
    # Python takes these four control characters for white space; the rows' own test doesn't.
    separators = "\x1c\x1d\x1e\x1f"

    def scan(stream) -> dict:
        found = {"lines": [] if with_lines else None, "header_no": None, "header": None, "data_lines": 0, "status": "no_header"}
        for number, line in enumerate(io.TextIOWrapper(stream, "utf-8", errors="replace", newline="\n"), 1):
            line = line.removesuffix("\n").removesuffix("\r")
            if with_lines:
                found["lines"].append(line)
            if found["header"] is None:
                if line[: len(marker)] == marker:
                    found |= {"header_no": number, "header": line, "status": "empty"}
            elif line and (not line.isspace() or any(c in line for c in separators)):
                found["data_lines"] += 1
                if found["status"] == "empty":  # the first data line decides if the header fits
                    found["status"] = "ok" if line.count(",") == found["header"].count(",") else "header_width"
        return found

    def members(path: str, content: bytes) -> Iterator[dict]:
        unreadable = {"member": None, "lines": None, "header_no": None, "header": None, "data_lines": 0, "status": "no_member"}
        if not path.lower().endswith(".zip"):
            yield {"member": posixpath.basename(path), **scan(io.BytesIO(content))}
            return
        count = 0
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for name in sorted(archive.namelist()):
                    if name.endswith("/") or not fnmatch.fnmatchcase(posixpath.basename(name), member_glob):
                        continue
                    count += 1
                    try:
                        with archive.open(name) as stream:
                            yield {"member": name, **scan(stream)}
                    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                        yield unreadable
        except zipfile.BadZipFile:
            pass
        if not count:
            yield unreadable

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content, mtime in zip(batch["path"], batch["content"], batch["mtime_us"]):
                found = list(members(path, content))
                worst = min((m["status"] for m in found), key=order.index)
                own = {"path": path, "mtime_us": mtime, "is_archive": path.lower().endswith(".zip"), "file_status": worst}
                frame = pd.DataFrame([m | own for m in found], columns=columns_out)
                for c in ("mtime_us", "header_no", "data_lines"):
                    frame[c] = pd.array(frame[c].tolist(), dtype="Int64")
                yield frame

    return read


def _strip(c: Column) -> Column:
    """Remove leading and trailing white space (not just blanks)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def export_members(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB, with_lines: bool = True) -> DataFrame:
    """One row per export member with its parsed structure:

    ``path``, ``member``, ``modification_time``, ``is_archive``, ``lines`` (line texts,
    left out unless ``with_lines``), ``header_no`` (line number of the header, NULL if
    none), ``columns`` (header names), ``data_lines`` (non-blank lines after the header),
    ``status`` (one of ``STATUSES``) and ``file_status``, the worst status in the file.

    A plain file is one export whose member is its own base name. A matching member that
    is damaged, and an archive that cannot be opened or has no matching member, give a row
    with NULL member and status ``no_member``. Text is decoded as UTF-8, an invalid byte
    becoming U+FFFD.
    """
    listing = files.select("path", "content", F.unix_micros("modification_time").alias("mtime_us"))
    members = listing.mapInPandas(_read_members(member_glob, with_lines), _MEMBER_SCHEMA)
    names = F.transform(F.split(_strip(F.replace("header", F.lit("# "), F.lit(""))), ","), _strip)
    found = members.withColumn("modification_time", F.timestamp_micros("mtime_us")).withColumn("columns", names)
    return found.drop("mtime_us", "header", *([] if with_lines else ["lines"]))


def _numbered_lines(members: DataFrame, *carry: str) -> DataFrame:
    return members.select(
        "path", "member", *carry, F.posexplode("lines").alias("pos", "line")
    ).withColumn("line_no", (F.col("pos") + 1).cast("bigint"))


def archive_scan(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Every line of every export member: path, member, line_no (from 1), line.

    Blank lines are kept; only a trailing CR is removed from a line.
    """
    members = export_members(files, member_glob).where(F.col("member").isNotNull())
    return _numbered_lines(members).select("path", "member", "line_no", "line")


def preamble_skip(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """The lines after each member's header line (blank lines included)."""
    members = export_members(files, member_glob).where(F.col("header_no").isNotNull())
    return (
        _numbered_lines(members, "header_no")
        .where(F.col("line_no") > F.col("header_no"))
        .select("path", "member", "line_no", "line")
    )


def header_columns(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """One row per header name: path, member, position (from 1), name (case kept)."""
    members = export_members(files, member_glob, with_lines=False).where(F.col("columns").isNotNull())
    return members.select("path", "member", F.posexplode("columns").alias("pos", "name")).select(
        "path", "member", (F.col("pos") + 1).cast("int").alias("position"), "name"
    )


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda x: F.nullif(_strip(x), F.lit("")))


def _data_lines(members: DataFrame, *carry: str) -> DataFrame:
    """Non-blank lines after the header, one row each."""
    return (
        _numbered_lines(members.where(F.col("header_no").isNotNull()), "header_no", *carry)
        .where((F.col("line_no") > F.col("header_no")) & F.col("line").rlike(r"(?U)\S"))
    )


def padded_csv_scan(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Every non-blank line after a header, split on commas into trimmed fields.

    An empty field is NULL; the field count is the line's own.
    """
    members = export_members(files, member_glob)
    return _data_lines(members).select("path", "member", "line_no", _fields(F.col("line")).alias("fields"))


def validate_export_files(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Per export file: ``status`` (see ``STATUSES``), ``columns`` (header names, NULL
    without a header) and ``data_lines`` (data lines after the header, 0 without one).

    An archive with several matching members reports its worst member.
    """
    return file_report(export_members(files, member_glob, with_lines=False))


def file_report(members: DataFrame) -> DataFrame:
    """The validation row of each file, from its members."""
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status"))
    small = members.select(
        "path",
        F.struct(rank.alias("rank"), F.coalesce("member", F.lit("")).alias("member"), "status", "columns").alias("m"),
        "data_lines",
    )
    return small.groupBy("path").agg(F.min("m").alias("m"), F.sum("data_lines").alias("data_lines")).select(
        "path",
        F.col("m.status").alias("status"),
        F.col("m.columns").alias("columns"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def _field(names: str) -> Column:
    idx = F.array_position(F.col("columns"), F.lit(names))
    return F.when(idx > 0, F.get(F.col("fields"), (idx - 1).cast("int")))


def parse_integer(text: Column, type_name: str) -> Column:
    """Base-10 integer text to ``type_name``; NULL if empty, not an integer or too large."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(type_name))


def ingest_members(members: DataFrame) -> DataFrame:
    """Raw rows of the files whose members are all ``ok``, fields bound by each member's header.

    Keeps ``modification_time`` and ``is_archive`` for landing.
    """
    ok = members.where(F.col("file_status") == "ok")
    rows = _data_lines(ok, "columns", "modification_time", "is_archive").select(
        "path", "member", "line_no", "columns", "modification_time", "is_archive", _fields(F.col("line")).alias("fields")
    )
    return rows.select(
        "path",
        "member",
        "line_no",
        *[parse_integer(_field(n), t).alias(n) for n, t in INTEGER_FIELDS.items()],
        *[_field(n).alias(n) for n in TEXT_FIELDS],
        "modification_time",
        "is_archive",
    )


def ingest_station_files(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Raw observations of every valid export file (repeated files included).

    A short line gets NULL for its missing fields, extra fields are dropped; names match
    case-sensitively. ``STN``, ``YYYYMMDD``, ``TN`` and ``TX`` are integers (an impossible
    date stays as its integer), ``TG``, ``RH``, ``SQ`` and ``UG`` trimmed text.
    """
    return ingest_members(export_members(files, member_glob)).drop("modification_time", "is_archive")


def ingest_all_columns(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Data lines of every valid export file with all source columns: path, member, line_no
    and ``fields``, one (name, value) pair per header name in header order.

    Unknown, empty and repeated names keep their own pair. A value is trimmed text, NULL if
    the field is empty or the line too short; fields beyond the header are dropped.
    """
    ok = export_members(files, member_glob).where(F.col("file_status") == "ok")
    rows = _data_lines(ok, "columns").withColumn("values", _fields(F.col("line")))
    pair = lambda name, at: F.struct(name.alias("name"), F.get("values", at).alias("value"))
    return rows.select("path", "member", "line_no", F.transform("columns", pair).alias("fields"))


def ingest_with_quarantine(
    files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB
) -> tuple[DataFrame, DataFrame]:
    """(raw rows of valid files, validation rows of the files that failed)."""
    report = validate_export_files(files, member_glob)
    return ingest_station_files(files, member_glob), report.where(F.col("status") != "ok")


def export_header_inventory(files: DataFrame, member_glob: str = DEFAULT_MEMBER_GLOB) -> DataFrame:
    """Per header column name: how many members name it, and at which positions."""
    cols = header_columns(files, member_glob)
    return cols.groupBy("name").agg(
        F.count_distinct("path", "member").alias("files"),
        F.min("position").alias("min_position"),
        F.max("position").alias("max_position"),
    )


def duplicate_export_files(files: DataFrame) -> DataFrame:
    """Files whose bytes equal those of another path, with the copy to keep.

    Files are compared by length and SHA-256 digest of their content, so the shuffle
    moves a few dozen bytes per file instead of the file. ``keep_path`` is the earliest
    modified copy (smallest path on ties); ``copies`` counts the equal files. Groups are
    aggregated (partially, before the shuffle) and joined back to the files, so even a
    content shared by a large share of all files never has to fit one task; a skewed
    join key is split by adaptive execution.
    """
    keyed = files.select(
        "path",
        "modification_time",
        F.col("length").alias("n_bytes"),
        F.sha2(F.col("content"), 256).alias("digest"),
    )
    groups = (
        keyed.groupBy("n_bytes", "digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("modification_time", "path"))["path"].alias("keep_path"),
        )
        .where(F.col("copies") > 1)
    )
    return keyed.join(groups, ["n_bytes", "digest"]).select(
        "path",
        "keep_path",
        F.col("copies").cast("bigint").alias("copies"),
        (F.col("path") == F.col("keep_path")).alias("is_kept"),
    )
