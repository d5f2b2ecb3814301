"""Fill-in-the-middle examples: the middle of a text moved to its end, behind markers.

A text is cut twice, between characters or between lines, and a model trained on the
result learns to write what stood between its beginning and its end. The cuts are made on
the UTF-8 bytes of many texts at once. In ASCII text a character's number is that of its
byte, so only the other characters are recorded: where each stands, and how many bytes it
takes beyond the first. A binary search in this sparse index turns places in characters
into places in bytes and back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spells.llm import words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7

_LINE_FEED = 10


class WideCharacters:
    """The characters of more than one byte in UTF-8 data, for converting places."""

    def __init__(self, data: np.ndarray):
        self.byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.byte]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.byte - self.excess[:-1]

    def to_characters(self, at: np.ndarray) -> np.ndarray:
        """How many characters lie before each byte offset, which is between characters."""
        return at - self.excess[np.searchsorted(self.byte, at)]

    def to_bytes(self, at: np.ndarray) -> np.ndarray:
        """The byte offset before which so many characters lie."""
        return at + self.excess[np.searchsorted(self.character, at)]


def cut_places(piece: words.Slice, unit: str, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units in each text, the byte offsets of both cuts, and the characters before and between them.

    Each of the first two ``draws`` picks one of the n + 1 places around a text's n units.
    """
    wide = WideCharacters(piece.data)
    starts, ends = piece.offsets[:-1], piece.offsets[1:]
    beginning = wide.to_characters(starts)
    if unit == "characters":
        n = wide.to_characters(ends) - beginning
        chosen = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        return n, wide.to_bytes(beginning[:, None] + chosen), np.diff(chosen, axis=1, prepend=0)
    feeds = np.flatnonzero(piece.data == _LINE_FEED)
    first, last = np.searchsorted(feeds, starts), np.searchsorted(feeds, ends)
    open_end = np.zeros(piece.rows, bool)
    filled = ends > starts
    open_end[filled] = piece.data[ends[filled] - 1] != _LINE_FEED
    n = last - first + open_end
    chosen = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    after = np.append(feeds + 1, 0)[np.minimum(first[:, None] + chosen - 1, len(feeds))]
    at = np.where(chosen == 0, starts[:, None], np.where(chosen > (last - first)[:, None], ends[:, None], after))
    return n, at, np.diff(wide.to_characters(at), axis=1, prepend=beginning[:, None])


def _examples(piece: words.Slice, unit: str, draws: np.ndarray, percent: int, suffix_first: int) -> list[pa.Array]:
    n, at, sizes = cut_places(piece, unit, draws)
    raw, marks = piece.data.tobytes(), [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    texts, forms = [], []
    rows = zip(piece.offsets[:-1].tolist(), at.tolist(), piece.offsets[1:].tolist(), draws[:, 2:].tolist())
    for start, (one, two), end, (whether, order) in rows:
        text = raw[start:end]
        if not text or whether % 100 >= percent or any(m in text for m in marks):
            texts.append(text)
            forms.append("plain")
            continue
        beginning, middle, rest = marks[0] + raw[start:one], marks[2] + raw[one:two], marks[1] + raw[two:end]
        first = order % 100 < suffix_first
        texts.append(rest + beginning + middle if first else beginning + rest + middle)
        forms.append("spm" if first else "psm")
    plain = np.array([f == "plain" for f in forms], bool)
    return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
            *(pa.array(s, pa.int64(), mask=plain) for s in sizes.T)]


def fill_in_middle(
    docs: DataFrame, unit: str = "lines", percent: int = 100, suffix_first: int = 50, seed: int = SEED
) -> DataFrame:
    """``docs`` with each text turned into an example, and n (units of the text), form,
    prefix_chars and middle_chars (in code points).

    ``unit`` is ``lines`` or ``characters``. ``percent`` of the texts are rearranged, of them
    ``suffix_first`` percent as ``spm`` (suffix, prefix, middle), the others as ``psm``
    (prefix, suffix, middle). The rest, empty texts and texts that hold a marker themselves
    stay as they are: their form is ``plain``, and their sizes are null. A null text is empty.
    Cuts and form follow from ``seed`` and doc_id alone, so repeated rows give the same
    example; without an id they follow from the seed. Other columns are kept, but for those
    named as the new ones.
    """
    if unit not in ("lines", "characters"):
        raise ValueError(f"unit is {unit!r}; expected 'lines' or 'characters'")
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    added = ["n", "form", "prefix_chars", "middle_chars", "_draws"]
    docs = docs.drop(*added).withColumn("text", F.col("text").cast("string"))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            drawn = batch.column(len(names)).flatten().to_numpy().reshape(-1, 4)
            for piece in words.text_slices(batch.column(at)):
                here = slice(piece.first_row, piece.first_row + piece.rows)
                text, *more = _examples(piece, unit, drawn[here], percent, suffix_first)
                columns = [c.slice(piece.first_row, piece.rows) for c in batch.columns[: len(names)]]
                columns[at] = text
                yield pa.record_batch([*columns, *more], [*names, *added[:4]])

    new = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}
    schema = docs.withColumns({name: F.lit(None).cast(kind) for name, kind in new.items()}).schema
    return docs.withColumn("_draws", draws).mapInArrow(run, schema)


def original_text(text: Column | str = "text", form: Column | str = "form") -> Column:
    """The text an example was made from."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    parts = F.split(text, "<[PSM]>", -1)
    rebuilt = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(rebuilt, text)


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples of all documents, cut between lines, by size and checksum, with the
    checksum of the text rebuilt from each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"),
    )
