"""SimHash near-duplicates, linked through the pigeonring principle.

A 64-bit fingerprint is cut into ``max_distance + 1`` segments laid in a ring.
If two fingerprints differ in at most ``max_distance`` bits, some chain of
consecutive segments stays within its proportional budget at every length:
the first segment is equal, the first two differ in at most one bit, the first
three in at most two, and so on.  Equality of the first segment together with
one half of the second is therefore a complete join key, and the rest of the
chain prunes candidates before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import KEY, read_corpus, row_key, runs, spread, written
from salesframe.llm.components import connected_components, spanning_links
from salesframe.session import ship_package

BITS = 64
# Fingerprints of one join key that are compared within a task.
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the XXH64 (seed 42) of all word shingles, as a signed integer."""
    words = (text or "").encode().lower().split()  # on bytes both act on ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42)
                       for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):  # bounds the memory of very long texts
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(documents: DataFrame, column: str, text_column: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """Add the fingerprint (bigint) of every text; a null or blank text has 0."""

    ship_package(documents.sparkSession)

    @F.pandas_udf("bigint")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return documents.withColumn(column, compute(F.col(text_column)))


def segments(max_distance: int) -> list[tuple[int, int]]:
    """(shift, width) of the ring's segments, which cover all bits."""
    cuts = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _bits(values: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)


def links_within(prints: np.ndarray, first: int, max_distance: int) -> np.ndarray:
    """Pairs (i, j), i < j, of close fingerprints whose chain starts at segment ``first``."""
    ring = segments(max_distance)
    ring = ring[first:] + ring[:first]
    i, j = np.triu_indices(len(prints), 1)
    differing = np.zeros(len(i), np.int64)
    for budget, (shift, width) in enumerate(ring):
        differing = differing + np.bitwise_count(_bits(prints[i], shift, width) ^ _bits(prints[j], shift, width))
        near = differing <= budget
        i, j, differing = i[near], j[near], differing[near]
    return np.stack([i, j], 1)


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one bigint column, fingerprint, without repeats.  Linked
    fingerprints are connected, not necessarily paired: each task returns a
    spanning forest, so large groups give few rows.  Keys with many
    fingerprints are compared block by block in separate groups.
    """
    ring = segments(max_distance)
    keys = []
    for i, (shift, width) in enumerate(ring):
        after, wide = ring[(i + 1) % len(ring)]
        for half, (low, size) in enumerate(((after, wide // 2), (after + wide // 2, wide - wide // 2))):
            same = F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1 if width < 64 else -1)
            side = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << size) - 1)
            keys.append(F.struct(F.lit(2 * i + half).alias("part"), same.alias("same"), side.alias("side")))
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    key = ["part", "same", "side"]
    blocks = (keyed.groupBy(*key).count().where("count > 1")
              .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = (keyed.join(blocks, key)
             .select("fingerprint", *key, own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("fingerprint", *key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    grouped = spread(pairs, *key, "low", "high")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in runs(batches, [*key, "low", "high"]):
            values = group["fingerprint"]
            pairs = links_within(values.view(np.uint64), int(group["part"][0]) // 2, max_distance)
            if len(pairs):
                yield pd.DataFrame([(values[i], values[j]) for i, j in spanning_links(len(values), pairs)],
                                   columns=["a", "b"])

    return grouped.mapInPandas(link, "a bigint, b bigint")


def _grouped(documents: DataFrame, shingle_words: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """(rows, groups) for documents with doc_id and text.

    rows: doc_id, the row key and the fingerprint of every document; groups:
    fingerprint, the least row with it, and root, the same for all that are linked.
    """
    keyed = documents.select("doc_id", *row_key(), "text")
    rows = written(with_fingerprint(keyed, "fingerprint", "text", shingle_words).drop("text"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *KEY)
    least = written(rows.groupBy("fingerprint").agg(F.min(order).alias("least")), "distinct-fingerprints")
    root = connected_components(near_links(least.select("fingerprint"), max_distance))
    groups = least.join(root.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    return rows, written(groups, "fingerprint-groups")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Per row of ``documents``: id, fingerprint (bigint) and component_id.

    The component is the least id reachable over fingerprints that differ in at
    most ``max_distance`` bits; it is null only where every id reached is null.
    Null and blank texts share fingerprint 0 and are linked like any other.
    Repeated rows stay; other columns are ignored.
    """
    rows, groups = _grouped(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")),
                            shingle_words, max_distance)
    named = groups.join(groups.groupBy("root").agg(F.min("least.doc_id").alias("component_id")), "root") \
        .select("fingerprint", "component_id")
    return rows.join(named, "fingerprint", "left").select(F.col("doc_id").alias(id_column), "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The row with the least id of every near-duplicate group, all columns as they are.

    ``documents`` has doc_id and text.  Of repeated rows one stays; a row
    without an id stays only where its whole group has none.
    """
    _, groups = _grouped(documents.select("doc_id", "text"), shingle_words, max_distance)
    chosen = groups.groupBy("root").agg(F.min("least").alias("least")).select("least.key_id", "least.key_text")
    rows = documents.select(*row_key(), F.struct("*").alias("row"))
    return rows.join(chosen, KEY, "left_semi").dropDuplicates(KEY).select("row.*")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate component of every document."""
    found = near_duplicates(read_corpus(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
