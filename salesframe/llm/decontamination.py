"""Benchmark decontamination: find test-set n-grams in training documents.

The n-grams of the benchmark are hashed into a set that is broadcast; every
document is scanned once, its windows are looked up in the set, and each hit is
verified word by word.  A benchmark too large for one broadcast is searched in
blocks of items, so that the size of a broadcast stays bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus
from salesframe.session import ship_package

WINDOW = 10
# Bytes of benchmark text whose windows one broadcast may hold.
BLOCK_BYTES = 16 * 1024 * 1024

# Digits, lower-case letters and all bytes of non-ASCII characters make words;
# upper-case ASCII is lowered first.
_WORD_BYTES = bytes(c if chr(c).isdigit() and c < 128 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


def _window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word codes."""
    total = np.zeros(len(codes) - length + 1, np.uint64)
    for i in range(length):
        total = (total ^ codes[i:len(codes) - length + 1 + i]) * _MIX
        total ^= total >> np.uint64(29)
    return total


class BenchmarkIndex:
    """The windows of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = WINDOW) -> None:
        self.codes: dict[bytes, int] = {}
        self.windows: dict[int, dict[tuple[bytes, ...], set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            for word in words:
                self.codes.setdefault(word, len(self.codes) + 1)
            length = min(window, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                self.windows[length][tuple(words[i:i + length])].add(item)
        self.windows = {length: dict(found) for length, found in self.windows.items()}
        self.hashes = {length: np.unique(np.concatenate([
            _window_hashes(self._coded(list(w)), length) for w in found])) for length, found in self.windows.items()}

    def _coded(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.codes.get, words, repeat(0)), np.uint64, len(words))

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items hit."""
        hit, items = np.zeros(len(words), bool), set()
        codes = self._coded(words)
        # A window can only occur where all of its words are known.
        unknown = np.concatenate(([0], np.cumsum(codes == 0)))
        for length, known in self.hashes.items():
            if len(words) < length:
                continue
            starts = np.flatnonzero(unknown[length:] == unknown[:-length])
            if not len(starts):
                continue
            hashes = _window_hashes(codes, length)[starts]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in starts[known[at] == hashes].tolist():
                found = self.windows[length].get(tuple(words[i:i + length]))
                if found:  # equal words, not only an equal hash
                    hit[i:i + length] = True
                    items |= found
        return hit, items


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """Items (item_id, text) in blocks of bounded text; an item larger than a block is one alone."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if block and size + len(row.text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def _search(shared: Broadcast):
    """A vectorised function that searches texts for the shared index's windows."""

    @F.pandas_udf("n_words bigint, spans array<array<bigint>>, items array<string>")
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in texts:
            found = []
            for text in batch:
                words = words_of(text)
                hit, items = index.search(words)
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
                found.append((len(words), edges.reshape(-1, 2).tolist(),
                              sorted("null" if i is None else str(i) for i in items)))
            yield pd.DataFrame(found, columns=["n_words", "spans", "items"])

    return search


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to every row of ``documents`` a struct ``hits``: n_words, spans, items.

    spans are the [from, to) ranges of words inside occurrences of benchmark
    windows, items the sorted ids (as strings) of the items that occur.  A
    window is ``window`` consecutive words of an item, or the whole of a shorter
    item.  Null texts have no words; null or repeated items add nothing new; an
    item whose id is null counts as "null".  A column of ``documents`` that is
    named hits is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    parts = []
    for block in benchmark_blocks(benchmark, block_bytes):
        parts.append(_search(spark.sparkContext.broadcast(BenchmarkIndex(block, window)))(F.col("text")))
    if len(parts) == 1:
        return documents.withColumn("hits", parts[0])

    @F.pandas_udf("array<array<bigint>>")
    def merge(spans: pd.Series) -> pd.Series:
        return spans.map(merged_spans)

    every = documents.withColumn("hits", F.array(*parts))
    items = reduce(F.array_union, [F.col("hits")[i]["items"] for i in range(len(parts))])
    spans = F.flatten(F.transform("hits", lambda h: h["spans"]))
    return every.withColumn("hits", F.struct(F.col("hits")[0]["n_words"].alias("n_words"), merge(spans).alias("spans"),
                                             F.array_sort(items).alias("items")))


def merged_spans(spans: list) -> list[list[int]]:
    """Union of half-open ranges."""
    union: list[list[int]] = []
    for start, end in sorted((int(a), int(b)) for a, b in spans):
        if union and start <= union[-1][1]:
            union[-1][1] = max(union[-1][1], end)
        else:
            union.append([start, end])
    return union


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` that hold no window of the benchmark, all columns as they are."""
    whole = documents.select(F.struct("*").alias("row"), "text")
    return benchmark_hits(whole, benchmark, window).where(F.size("hits.items") == 0).select("row.*")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many of its words lie in benchmark windows, and of which items."""
    hits = benchmark_hits(read_corpus(spark, source_dir, "documents").select("doc_id", "text"),
                          read_corpus(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("bigint"), lambda total, s: total + s[1] - s[0])
    return hits.select("doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("bigint").alias("n_items"),
                       F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
