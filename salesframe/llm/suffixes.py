"""Removal of long repeated passages by distributed prefix doubling.

A passage counts if its LENGTH bytes also start anywhere else.  Ranking every
suffix of the corpus would sort one row per byte.  Instead, every window of
LENGTH bytes is represented by one position that its own content picks: the
least hash in its middle.  Equal windows pick equal positions, and about a
hundred neighbouring windows share one, so the rows to sort are few.

The chosen positions are then ranked as in prefix doubling: by the string of a
quarter of LENGTH there, by the pair of that rank and the rank one step on, and
by the whole stretch of text that the windows of the position cover.  After
each sort only positions whose rank repeats go on.  Where stretches begin alike
but differ further on, their single windows are compared last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus, written
from salesframe.session import ship_package

LENGTH = 400
# Bytes of a text that are handled at once.
PIECE = 1 << 20


def _hashes(data: np.ndarray) -> np.ndarray:
    """Per position a 32-bit hash of eight bytes, above the position itself."""
    n = len(data) - 7
    eight = np.empty(n, np.uint64)
    for i in range(8):
        part = data[i:i + (n - i + 7) // 8 * 8].view("<u8")
        eight[i::8] = part[:len(eight[i::8])]
    eight *= np.uint64(0x9E3779B97F4A7C15)
    eight ^= eight >> np.uint64(29)
    eight *= np.uint64(0xBF58476D1CE4E5B9)
    return (eight & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)


def _least_in_runs(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def stretches(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(start, windows, position): runs of window starts that share a position.

    The position is where the hash is least (leftmost) in the middle half of a
    window, so a quarter of ``length`` before and after it lies in the window.
    """
    quarter, total = length // 4, len(text) - length + 1
    for low in range(0, total, PIECE):
        starts = min(PIECE, total - low)
        middle = np.frombuffer(text, np.uint8, min(starts + 2 * quarter + 6, len(text) - low - quarter), low + quarter)
        chosen = (_least_in_runs(_hashes(middle), 2 * quarter)[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cuts = np.flatnonzero(chosen[1:] != chosen[:-1]) + 1
        begins = np.concatenate(([0], cuts))
        sizes = np.diff(np.concatenate((begins, [starts])))
        yield from zip((begins + low).tolist(), sizes.tolist(), (chosen[begins] + low + quarter).tolist())


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ranked_positions(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per chosen position of ``documents`` (doc, text).

    start and windows say which windows it stands for; first and second are the
    names of the two strings of a quarter of ``length`` around it, whole that of
    all the text its windows cover.
    """
    quarter, name = length // 4, xxhash.xxh64_intdigest

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc", "start", "windows", "first", "second", "whole"]
        rows = []
        for batch in batches:
            for doc, text in zip(batch["doc"].tolist(), batch["text"]):
                data = text.encode()
                for start, windows, at in stretches(data, length):
                    rows.append((doc, start, windows, _signed(name(data[at - quarter:at])),
                                 _signed(name(data[at:at + quarter])),
                                 _signed(name(data[start:start + windows + length - 1], windows))))
                    if len(rows) == 100_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return documents.where(F.octet_length("text") >= length) \
        .mapInPandas(rank, "doc bigint, start int, windows int, first bigint, second bigint, whole bigint")


def _repeated(positions: DataFrame, *rank: str) -> DataFrame:
    """The positions whose rank occurs more than once."""
    return positions.join(positions.groupBy(*rank).count().where("count > 1").drop("count"), list(rank))


def repeated_windows(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, start, windows): runs of window starts in ``documents`` (doc, text)
    whose ``length`` bytes also start elsewhere."""
    positions = written(ranked_positions(documents, length), "positions")
    positions = written(_repeated(positions, "first"), "positions-one-step")
    positions = written(_repeated(positions, "first", "second"), "positions-two-steps")
    stretch = written(positions.groupBy("first", "second", "whole")
                      .agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "windows")).alias("one")), "stretches")
    equal = positions.join(stretch.where("copies > 1").select("first", "second", "whole"), ["first", "second", "whole"]) \
        .select("doc", "start", "windows")
    # One of each stretch that shares its rank with different ones.
    unlike = _repeated(stretch, "first", "second").select("one.*", "copies").groupBy("doc") \
        .agg(F.collect_list(F.struct("start", "windows", "copies")).alias("parts"))

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, parts in zip(batch["doc"].tolist(), batch["text"], batch["parts"]):
                data = text.encode()
                rows = [(doc, i, part["copies"] > 1, _signed(xxhash.xxh64_intdigest(data[i:i + length])))
                        for part in parts for i in range(part["start"], part["start"] + part["windows"])]
                yield pd.DataFrame(rows, columns=["doc", "start", "known", "window"])

    windows = written(documents.join(unlike, "doc")
                      .mapInPandas(single, "doc bigint, start int, known boolean, window bigint"), "single-windows")
    more = _repeated(windows, "window").where("not known").select("doc", "start", F.lit(1).alias("windows"))
    return written(equal.unionByName(more), "repeated-windows")


def merged(starts: np.ndarray, windows: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """The bytes that runs of windows cover, as [from, to) ranges that do not touch."""
    order = np.argsort(starts, kind="stable")
    begins, ends = starts[order], np.maximum.accumulate((starts + windows + length - 1)[order])
    new = np.flatnonzero(begins[1:] > ends[:-1]) + 1
    return list(zip(begins[np.concatenate(([0], new))].tolist(), ends[np.concatenate((new - 1, [-1]))].tolist()))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``repeats`` to the rows of ``documents`` (doc_id, text): the runs of windows to remove.

    repeats is null where nothing repeats.  Null and short texts have none.  A
    repeated row repeats the other, so both lose what is long enough.  All other
    columns stay; one that is named repeats is replaced.
    """
    ship_package(documents.sparkSession)
    # Rows are told apart by a hash of id and text; rows that agree in it are treated alike.
    key = F.xxhash64(F.col("doc_id").cast("string"), F.col("text")).alias("doc")
    found = repeated_windows(documents.select(key, "text"), length) \
        .groupBy("doc").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    rows = documents.drop("repeats").select(key, F.struct("*").alias("row"))
    return rows.join(found, "doc", "left").select("row.*", "repeats")


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed, and the hash of what is kept."""

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def digest(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, repeats):
            data = (text or "").encode()
            spans = [] if found is None else merged(np.array([r["start"] for r in found]), np.array([r["windows"] for r in found]))
            kept, at = hashlib.sha256(), 0
            for start, end in spans:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = repeated_spans(read_corpus(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", digest("text", "repeats").alias("d")).select("doc_id", "d.*")
