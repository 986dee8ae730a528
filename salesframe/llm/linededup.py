"""Fuzzy line deduplication with MinHash signatures.

Every line gets a signature of its character shingles.  Lines that agree in a
whole band of their signatures are compared exactly, similar ones are linked,
and of each connected group one line stays: the first one by document and line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import KEY, discard, read_corpus, row_key, runs, spread, written
from salesframe.llm.components import connected_components, spanning_links
from salesframe.session import ship_package

# Characters.  One changed character changes up to 5 shingles, so that also lines
# of some 50 characters stay similar; longer shingles would find long lines only.
SHINGLE = 5
SIMILARITY = 0.8
# Two lines at the least similarity agree in at least one of 11 bands of 5 minima
# with a probability of 98.7 %.  Unrelated lines share some short shingles, which
# bands of fewer minima would take for similarity.
BANDS, ROWS = 11, 5
# Lines of one band value that are compared within a task.
BLOCK = 1024
# Lines whose groups are compared many at once rather than as a matrix; a power of two.
FEW = 64
# Shingles whose intersections are counted at once.
COLUMNS = 1 << 14
# Characters that are hashed at once, and that are compared at once.
PIECE, TOGETHER = 1 << 18, 1 << 20

_FACTORS = (np.random.default_rng(12).integers(1 << 32, size=BANDS * ROWS, dtype=np.uint64) | 1).astype(np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_values(lines: list[str]) -> np.ndarray:
    """One row of band values per line; a line shorter than a shingle is padded to one."""
    lines = [line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines]
    text = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    base = np.uint32(0x01000193)
    shingles = text[:len(text) - SHINGLE + 1].copy()
    for i in range(1, SHINGLE):
        shingles *= base
        shingles += text[i:len(text) - SHINGLE + 1 + i]
    # Drop the shingles that run over the end of a line.
    inside = np.ones(len(text), bool)
    inside[(np.cumsum(lengths)[:, None] - np.arange(1, SHINGLE)).ravel()] = False
    shingles = shingles[inside[:len(shingles)]]
    shingles ^= shingles >> np.uint32(15)
    shingles *= np.uint32(0x2C1B3C6D)
    shingles ^= shingles >> np.uint32(12)
    counts = lengths - SHINGLE + 1
    starts = np.cumsum(counts) - counts
    bands = np.zeros((len(lines), BANDS), np.uint64)
    for i, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat(shingles * factor, starts)
        column = bands[:, i // ROWS]
        column ^= least
        column += np.uint64(i + 1)
        column *= _MIX
        column ^= column >> np.uint64(32)
    return bands.view(np.int64)


def line_signatures(documents: DataFrame) -> DataFrame:
    """One row per line with content: doc_id, key_text, line_no, line (a hash
    without outer white space) and the values of its bands."""
    names = ["doc_id", "key_text", "line_no", "line", *(f"band{i}" for i in range(BANDS))]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush() -> pd.DataFrame:
            ids, keys, numbers, lines = zip(*held)
            hashes = [xxhash.xxh64_intdigest(line) for line in lines]
            return pd.DataFrame({"doc_id": pd.array(ids, dtype="Int64"), "key_text": keys, "line_no": numbers,
                                 "line": np.array(hashes, np.uint64).view(np.int64)}
                                | {f"band{i}": v for i, v in enumerate(band_values(lines).T)})

        held, size = [], 0
        for batch in batches:
            for doc, key, text in zip(batch["doc_id"].array, batch["key_text"], batch["text"]):
                for number, line in enumerate(text.split("\n")):
                    if line := line.strip():
                        held.append((doc, key, number, line))
                        size += len(line)
                        if size > PIECE:
                            yield flush()
                            held, size = [], 0
        if held:
            yield flush()

    ship_package(documents.sparkSession)
    types = [f"{n} {'int' if n == 'line_no' else 'bigint'}" for n in names]
    return documents.where("text is not null").select(F.col("doc_id").cast("bigint"), row_key()[1], "text") \
        .mapInPandas(sign, ", ".join(types))


def shingle_set(line: str) -> set[str]:
    return {line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def alike(one: set[str], other: set[str], similarity: float) -> bool:
    """Whether two sets have at least this Jaccard similarity."""
    if min(len(one), len(other)) < similarity * max(len(one), len(other)):
        return False
    common = len(one & other)
    return common >= similarity * (len(one) + len(other) - common)


def _shingle_codes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every shingle, and the number of its line."""
    lines = [line if len(line) >= SHINGLE else line.ljust(SHINGLE, "\0") for line in lines]
    text = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    codes = text[:len(text) - SHINGLE + 1].copy()
    for i in range(1, SHINGLE):
        codes *= _MIX
        codes += text[i:len(text) - SHINGLE + 1 + i]
        codes ^= codes >> np.uint64(32)
    codes *= _MIX
    owner = np.repeat(np.arange(len(lines)), lengths)
    inside = np.ones(len(text), bool)
    inside[(np.cumsum(lengths)[:, None] - np.arange(1, SHINGLE)).ravel()] = False
    inside = inside[:len(codes)]
    return codes[inside], owner[:len(codes)][inside]


def _links_in_small_groups(groups: list[list[str]], similarity: float) -> list[tuple[int, int]]:
    """Links between similar lines of the same group, numbered through all groups.

    All shingles are sorted once by group, hash and line: lines that share one
    stand next to each other.  The sort key keeps 42 bits of the hash, so lines
    that are within two shingles of the limit are compared as sets.
    """
    lines = [line for group in groups for line in group]
    sizes = np.fromiter(map(len, groups), np.int64, len(groups))
    first = np.cumsum(sizes) - sizes
    group = np.repeat(np.arange(len(groups)), sizes)
    codes, owner = _shingle_codes(lines)
    key = (group[owner] << 48 | owner - first[group[owner]]).view(np.uint64) | (codes >> np.uint64(22)) << np.uint64(6)
    key.sort()
    key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    shingle, line = key >> np.uint64(6), first[(key >> np.uint64(48)).astype(np.int64)] + (key & np.uint64(FEW - 1)).astype(np.int64)
    distinct = np.bincount(line, minlength=len(lines))
    common = np.zeros(len(lines) * FEW, np.int64)  # by line and distance to the other
    same, step = np.flatnonzero(shingle[1:] == shingle[:-1]), 1
    while len(same):
        common += np.bincount(line[same] * FEW + line[same + step] - line[same], minlength=len(common))
        step += 1
        same = same[same + step < len(shingle)]
        same = same[shingle[same] == shingle[same + step]]
    pairs = np.flatnonzero(common)
    low, high, common = pairs // FEW, pairs // FEW + pairs % FEW, common[pairs]
    above = common - similarity * (distinct[low] + distinct[high] - common)
    near = above > 2
    for i in np.flatnonzero(np.abs(above) <= 2):
        near[i] = alike(shingle_set(lines[low[i]]), shingle_set(lines[high[i]]), similarity)
    return spanning_links(len(lines), np.column_stack((low, high))[near])


def _links_in_large_group(lines: list[str], similarity: float) -> list[tuple[int, int]]:
    codes, owner = _shingle_codes(lines)
    codes = np.unique(codes, return_inverse=True)[1]
    owner, codes = np.divmod(np.unique(owner * (codes.max() + 1) + codes), codes.max() + 1)
    sizes = np.bincount(owner, minlength=len(lines))
    shared = np.bincount(codes)[codes] > 1  # others are in no intersection
    codes, owner = np.unique(codes[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(lines), len(lines)), np.float32)
    for low in range(0, codes.max(initial=-1) + 1, COLUMNS):
        part = (codes >= low) & (codes < low + COLUMNS)
        holds = np.zeros((len(lines), min(COLUMNS, codes.max() + 1 - low)), np.float32)
        holds[owner[part], codes[part] - low] = 1
        common += holds @ holds.T
    near = common >= similarity * (sizes[:, None] + sizes - common)
    return spanning_links(len(lines), np.argwhere(np.triu(near, 1)))


def similar_links(lines: list[str], similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect all lines of at least this Jaccard similarity, one fewer than lines at most."""
    return _links_in_small_groups([lines], similarity) if len(lines) <= FEW else _links_in_large_group(lines, similarity)


def near_line_links(lines: DataFrame, documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between distinct similar lines.

    ``lines`` has line, first (where it stands first) and bands; the texts of
    lines that share a band with another are fetched from ``documents``.
    """
    banded = lines.select("line", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1")
    members = written(banded.join(shared, "band"), "band-members")
    # Bands with the same members need one comparison only.
    alike = members.groupBy("band", "count").agg(F.bit_xor("line").alias("lines"), F.min("line").alias("least")) \
        .groupBy("count", "lines", "least").agg(F.min("band").alias("band"))
    wanted = members.select("line").distinct().join(lines.select("line", "first"), "line") \
        .groupBy(F.coalesce("first.doc_id", F.lit(0)).alias("key_id"),
                 F.col("first.key_text").alias("key_text")) \
        .agg(F.collect_list(F.struct("line", "first.line_no")).alias("wanted"))
    texts = documents.select(*row_key(), "text").join(wanted, KEY).select(F.split("text", "\n").alias("texts"), "wanted") \
        .select("texts", F.explode("wanted").alias("one")) \
        .select("one.line", F.col("texts")[F.col("one.line_no")].alias("text")).dropDuplicates(["line"])
    texts = written(texts, "line-texts")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("line"), blocks).cast("int")
    group = ["band", "low", "high"]
    grouped = spread(members.join(alike.select("band"), "band").join(texts, "line") \
        .select("band", "line", "text", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")) \
        .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "line", "text"), *group)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush() -> pd.DataFrame:
            ids = [name for names, _ in held for name in names]
            links = _links_in_small_groups([lines for _, lines in held], similarity)
            return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"])

        held, size = [], 0
        for found in runs(batches, group):
            ids, lines = found["line"].tolist(), [text.strip() for text in found["text"]]
            if len(lines) > FEW:
                yield pd.DataFrame([(ids[i], ids[j]) for i, j in similar_links(lines, similarity)], columns=["a", "b"])
                continue
            held.append((ids, lines))
            size += sum(map(len, lines))
            if size > TOGETHER:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    links = written(grouped.mapInPandas(link, "a bigint, b bigint"), "line-links")
    discard(members, texts)
    return links


def _place() -> Column:
    """Order of lines: by document (null last), then by line."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key_text", "line_no")


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document with lines to remove: its row key and ``gone``, their numbers."""
    signed = written(line_signatures(documents), "line-signatures")
    bands = F.array(*[f"band{i}" for i in range(BANDS)])
    lines = written(signed.groupBy("line").agg(F.min(F.struct(_place().alias("first"), bands.alias("bands"))).alias("least"),
                                               F.count("*").alias("copies"))
                    .select("line", "least.*", "copies"), "distinct-lines")
    # The bands have served; where each line stands is needed once more.
    places = written(signed.select("doc_id", "key_text", "line_no", "line"), "line-places")
    discard(signed)
    roots = written(connected_components(near_line_links(lines, documents, similarity)), "line-groups")
    # What stays of every line that has copies or similar ones.
    linked = lines.select("line", "first", "copies").join(roots.withColumnRenamed("node", "line"), "line", "left") \
        .where("copies > 1 or root is not null").select("line", "first", F.coalesce("root", "line").alias("root"))
    linked = written(linked, "linked-lines")
    # Written first, so that the rows of a large group can be joined in several tasks.
    firsts = written(linked.groupBy("root").agg(F.min("first").alias("stays")), "first-lines")
    stays = linked.join(firsts, "root").select("line", "stays")
    return places.join(stays, "line").where(_place() != F.col("stays")) \
        .groupBy(F.coalesce("doc_id", F.lit(0)).alias("key_id"), "key_text") \
        .agg(F.collect_set("line_no").alias("gone"))


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` (bigint doc_id, text) with every group of similar lines cut to its first line.

    All rows and columns stay, also documents that lose all lines; n_chars, if
    there, follows the new text.  Lines without content are never removed.  A
    null text stays null.  Rows with equal id and text are treated alike.
    """
    gone = repeated_lines(documents, similarity)
    rows = documents.select(*row_key(), F.struct("*").alias("row")).join(gone, KEY, "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("bigint")}
    return rows.select("row", text.alias("new_text")) \
        .select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of the corpus with repeated and similar lines removed."""
    return without_repeated_lines(read_corpus(spark, source_dir, "documents"))
