"""Token ids of a corpus in compressed binary files, in ascending document order.

Three passes, none of which holds more than a block or one document: encode the texts and
keep their ids; count the ids over the whole corpus into one frequency table; deal the
documents out by id range, sort each range and write it as independent rANS blocks. Every
block names its documents and the number of ids before it, so any block can be read on
its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import ans, tokens
from climate_spells.plans.workspace import new_run_dir

BLOCK_IDS = 1 << 19
END_ID = 2


def _encode_texts(docs: DataFrame, path: str, end_id: int, bounds: list[int]) -> DataFrame:
    """Each document's ids, as bytes, and the number of the id range it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.astype("<u4").tobytes() for _, x in tokens.encode_column(batch.column(1), path, end_id)]
            keys = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            part = np.searchsorted(np.array(bounds, np.int64), keys, "left").astype(np.int32)
            packed = pa.array([_squeeze(x) for x in ids], pa.binary())
            sizes = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.record_batch([batch.column(0), pa.array(part), sizes, packed], ["doc_id", "part", "n", "ids"])

    return docs.mapInArrow(run, "doc_id long, part int, n long, ids binary")


def _squeeze(ids: bytes) -> bytes:
    """Ids below 65,536 in two bytes each; a leading byte tells the width."""
    values = np.frombuffer(ids, "<u4")
    return b"\x02" + values.astype("<u2").tobytes() if values.max(initial=0) < 1 << 16 else b"\x04" + ids


def _spread(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", -1, 1).astype(np.uint32)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for value in batch.column(0):
            ids = _spread(value.as_py())
            more = np.bincount(ids, minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    ids = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(ids), pa.array(counts[ids])], ["id", "count"])


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int = END_ID,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Write the ids of ``docs`` (doc_id long, text string) into ``folder``.

    A null text is an empty document, which has the end id alone. Documents without an id
    come first; documents that share an id follow each other in the order of their ids'
    bytes. Other columns are ignored. An empty table gives files without blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [(k + 1) / parts for k in range(parts - 1)]
    found = docs.agg(F.percentile_approx("doc_id", cuts, 100 * parts)).first()[0] if cuts else None
    staged = f"{folder}/texts_as_ids"
    encoded = _encode_texts(docs, tokenizer, end_id, sorted(set(found or [])))
    encoded.write.option("compression", "zstd").parquet(staged)
    encoded = spark.read.parquet(staged)

    counts = encoded.select("ids").mapInArrow(_count_ids, "id long, count long")
    counts = counts.groupBy("id").agg(F.sum("count").alias("count"))
    counts.coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))  # bounded by the vocabulary

    sizes = {r.part: r.n for r in encoded.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(sizes):
        starts[part], total = total, total + sizes[part]

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, waiting, held = None, [], 0

        def block() -> pa.RecordBatch:
            doc_ids, lengths = [x[0] for x in waiting], [len(x[1]) for x in waiting]
            data = ans.encode(np.concatenate([x[1] for x in waiting]), table.value)
            columns = [[start], [doc_ids], [lengths], [data]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["start", "doc_ids", "lengths", "data"])

        for batch in batches:
            for part, doc_id, packed in zip(*(batch.column(k) for k in range(3))):
                start = starts[part.as_py()] if start is None else start
                waiting.append((doc_id.as_py(), _spread(packed.as_py())))
                held += len(waiting[-1][1])
                if held >= block_ids:
                    yield block()
                    start, waiting, held = start + held, [], 0
        if waiting:
            yield block()

    ranges = encoded.select("part", "doc_id", "ids").repartitionById(parts, F.col("part"))
    blocks = ranges.sortWithinPartitions("doc_id", "ids").mapInArrow(
        to_blocks, "start long, doc_ids array<long>, lengths array<long>, data binary"
    )
    blocks.write.option("compression", "none").parquet(f"{folder}/blocks")


def read_frequencies(spark: SparkSession, folder: str) -> ans.Table:
    """The frequency table that all blocks in ``folder`` share."""
    rows = spark.read.parquet(f"{folder}/frequencies").orderBy("id").collect()
    return ans.build_table(np.array([r.id for r in rows], np.int64), np.array([r["count"] for r in rows], np.int64))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode the files: doc_id, start (ids before the document), n_tokens, ids_crc32 and,
    if wanted, the ids themselves."""
    table = spark.sparkContext.broadcast(read_frequencies(spark, folder))
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = ans.decode(batch.column(3)[k].as_py(), table.value).astype("<u4")
                lengths = batch.column(2)[k].values.to_numpy()
                ends = np.cumsum(lengths)
                texts = [ids[e - n : e] for e, n in zip(ends.tolist(), lengths.tolist())]
                sums = pa.array([zlib.crc32(x) for x in texts], pa.int64())
                columns = [batch.column(1)[k].values, pa.array(batch.column(0)[k].as_py() + ends - lengths), pa.array(lengths), sums]
                if with_ids:
                    columns.append(pa.array([x.astype(np.int64) for x in texts], pa.list_(pa.int64())))
                yield pa.record_batch(columns, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    return spark.read.parquet(f"{folder}/blocks").mapInArrow(run, schema)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each document as read back from them."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), tokens.tokenizer_path(), folder)
    return read_token_files(spark, folder, with_ids=False)
