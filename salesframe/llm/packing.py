"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are encoded once.  What is longer than a sequence is cut; all pieces
are then dealt into groups that a task can search.  In a group, islands evolve
packings: a crossover injects whole well-filled sequences of one packing into
another, removes the sequences that hold the same pieces, and puts the pieces
this displaces where they fit best.  The best packing of every island migrates
to the next one, and the best of all is kept.  The worst-filled sequences of all
groups are opened and packed again with each other, in ever fewer groups.
"""

from __future__ import annotations

import os
import random
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesframe.llm.common import read_corpus, written
from salesframe.session import ship_package

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"
# The token that ends every document.
END = 0

# Pieces in a group, islands per group, packings per island, children per island
# between migrations, migrations, and sequences per group that are opened again.
GROUP, ISLANDS, POPULATION, CHILDREN, MIGRATIONS, OPENED = 4096, 3, 4, 12, 2, 64

# Words whose tokens a worker remembers, and bytes of text that are encoded at once.
REMEMBERED, PIECE = 400_000, 1 << 20
# New words that are encoded in one text, and the control character that ends each.
TOGETHER, MARK = 256, b"\x01"


# Tokens

class Encoder:
    """Encodes texts word by word and remembers the tokens of every word.

    The tokenizer never joins anything across white space, so a text's tokens are
    those of its words.  Only its special tokens may stand anywhere; texts that
    hold one are encoded whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The one token that MARK is; no text without MARK has it.
        self.mark, = self._ids([MARK.decode()])[0]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.tokens = np.empty(0, np.uint32)
        self.begins = np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words, many in one text with MARK after each: a text costs as much to start as a word to encode."""
        marked = [w for w in words if MARK in w]  # these are encoded one by one
        new = [w for w in words if MARK not in w]
        together = [b"".join(w + b" " + MARK + b" " for w in new[i:i + TOGETHER]).decode() for i in range(0, len(new), TOGETHER)]
        ids = np.fromiter(chain.from_iterable(self._ids(together)), np.uint32)
        ends = np.flatnonzero(ids == self.mark)
        alone = self._ids([w.decode() for w in marked])
        counts = np.concatenate((np.diff(ends, prepend=-1) - 1, np.array([len(own) for own in alone], np.int64)))
        self.numbers.update(zip(chain(new, marked), range(len(self.numbers), len(self.numbers) + len(words))))
        self.tokens = np.concatenate((self.tokens, np.delete(ids, ends), np.fromiter(chain.from_iterable(alone), np.uint32)))
        self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(counts))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The tokens of every text."""
        split = [text.split() for text in texts]
        if len(self.numbers) > REMEMBERED:
            self.forget()
        unknown = set(chain.from_iterable(split)).difference(self.numbers)
        if unknown:
            self._learn(unknown)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        counts = self.begins[words + 1] - self.begins[words]
        ends = np.cumsum(counts)
        tokens = self.tokens[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[words] - ends + counts, counts)]
        cuts = np.concatenate(([0], ends))[np.cumsum(sizes)]
        return np.split(tokens, cuts[:-1])

    def encode_whole(self, text: bytes) -> np.ndarray:
        """The tokens of one text of any length."""
        if any(t in text for t in self.special):
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        parts, low = [], 0
        while low < len(text):
            high = low + PIECE
            while high < len(text) and text[high] not in b" \t\n\r\x0b\x0c":
                high += 1
            parts += self.encode([text[low:high]])
            low = high
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document (doc_id, text): row (a number of the
    document's row), doc_id, piece, start, length and ids_crc32.

    A document ends with the token END.  ``vocabulary`` is the tokenizer's file as text.
    """
    names = ["row", "doc_id", "piece", "start", "length", "ids_crc32"]
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(shared.value)

        def encoded(rows: list[tuple]) -> pd.DataFrame:
            out = []
            small = [text for *_, text in rows if len(text) <= PIECE and not any(t in text for t in own.special)]
            found = iter(own.encode(small))
            for row, doc, text in rows:
                plain = len(text) <= PIECE and not any(t in text for t in own.special)
                ids = np.append(next(found) if plain else own.encode_whole(text), np.uint32(END)).astype("<u4")
                out += [(row, doc, i, low, len(ids[low:low + capacity]), crc32(ids[low:low + capacity].tobytes()))
                        for i, low in enumerate(range(0, len(ids), capacity))]
            return pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

        held, size = [], 0
        for batch in batches:
            for row, doc, text in zip(batch["row"].tolist(), batch["doc_id"].array, batch["text"]):
                held.append((row, doc, text.encode()))
                size += len(text)
                if size >= PIECE:
                    yield encoded(held)
                    held, size = [], 0
        if held:
            yield encoded(held)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                            F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


# Packings: a packing is a list of sequences, a sequence a list of numbers of pieces.

def best_fit(lengths: list[int], bins: list[list[int]], pieces: list[int], capacity: int) -> list[list[int]]:
    """Put every piece, in this order, into the sequence in which it leaves the
    least room, or into a new one; ``bins`` is changed."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    there = 0  # bit i: some sequence has room for exactly i tokens
    for i, own in enumerate(bins):
        left = capacity - sum(lengths[p] for p in own)
        room[left].append(i)
        there |= 1 << left
    for piece in pieces:
        size = lengths[piece]
        fitting = there >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            chosen = room[left].pop()
            if not room[left]:
                there ^= 1 << left
            bins[chosen].append(piece)
        else:
            left, chosen = capacity, len(bins)
            bins.append([piece])
        room[left - size].append(chosen)
        there |= 1 << (left - size)
    return bins


def cost(lengths: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer sequences are better, then fuller and emptier ones rather than even ones."""
    return len(bins), -sum(sum(lengths[p] for p in own) ** 2 for own in bins)


def crossed(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int, rng: random.Random) -> list[list[int]]:
    """A child of two packings: ``taker`` with about half of the full sequences of ``giver``."""
    injected = [own for own in giver if sum(lengths[p] for p in own) >= 0.995 * capacity and rng.random() < 0.5]
    present = {p for own in injected for p in own}
    kept, displaced = [], []
    for own in taker:
        if not present.isdisjoint(own):
            displaced += [p for p in own if p not in present]
        elif sum(lengths[p] for p in own) < 0.98 * capacity and rng.random() < 0.5:
            displaced += own  # a badly filled sequence is opened, too
        else:
            kept.append(list(own))
    displaced.sort(key=lambda p: lengths[p] * rng.uniform(0.9, 1), reverse=True)
    return best_fit(lengths, kept + [list(own) for own in injected], displaced, capacity)


def evolve(lengths: list[int], population: list[list[list[int]]], capacity: int, rng: random.Random) -> list[list[int]]:
    """The best packing after CHILDREN crossovers, or as soon as none can be better."""
    least = -(-sum(lengths) // capacity)
    ranked = sorted(((cost(lengths, bins), bins) for bins in population), key=lambda x: x[0])
    while ranked[0][0][0] > least and len(ranked) < POPULATION:
        order = sorted(range(len(lengths)), key=lambda p: lengths[p] * rng.uniform(0.8, 1), reverse=True)
        bins = best_fit(lengths, [], order, capacity)
        ranked = sorted([*ranked, (cost(lengths, bins), bins)], key=lambda x: x[0])
    for _ in range(CHILDREN):
        if ranked[0][0][0] == least:
            break
        giver, taker = rng.sample(ranked, 2)
        child = crossed(lengths, giver[1], taker[1], capacity, rng)
        ranked = sorted([*ranked, (cost(lengths, child), child)], key=lambda x: x[0])[:POPULATION]
    return ranked[0][1]


def _packings(group: pd.DataFrame) -> tuple[pd.DataFrame, list[list[list[int]]]]:
    """The distinct pieces of a group, and the packings that its rows describe (origin, sequence)."""
    pieces = group.drop_duplicates(["row", "piece"]).sort_values(["length", "row", "piece"], ascending=[False, True, True])
    number = pd.Series(range(len(pieces)), pd.MultiIndex.from_frame(pieces[["row", "piece"]]))
    found = []
    for origin, own in group[group["sequence"] >= 0].groupby("origin"):
        at = number.loc[pd.MultiIndex.from_frame(own[["row", "piece"]])].to_numpy()
        order = np.lexsort((at, own["sequence"].to_numpy()))
        cuts = np.flatnonzero(np.diff(own["sequence"].to_numpy()[order])) + 1
        found.append([part.tolist() for part in np.split(at[order], cuts)])
    return pieces, found


ISLAND = "`group` bigint, origin int, row bigint, piece int, length bigint, sequence int"


def _placed(pieces: pd.DataFrame, bins: list[list[int]]) -> pd.DataFrame:
    """The pieces in the order of a packing, with their sequence."""
    out = pieces.iloc[[p for own in bins for p in own]].copy()
    out["sequence"] = np.repeat(np.arange(len(bins), dtype=np.int32), [len(own) for own in bins])
    return out


def pack_groups(pieces: DataFrame, groups: int, capacity: int) -> DataFrame:
    """Pack the pieces (row, piece, length) of each of ``groups`` groups.

    Columns: group, row, piece, length, sequence (within the group), offset, and
    whether the sequence is among the OPENED worst-filled ones of its group.
    """
    group = F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("group")
    island = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
    settled = pieces.select(group, "row", "piece", "length", island.alias("island"), F.lit(0).alias("origin"), F.lit(-1).alias("sequence"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own, packings = _packings(rows)
        name, island = int(rows["group"].iloc[0]), int(rows["island"].iloc[0])
        lengths = own["length"].tolist()
        first = best_fit(lengths, [], list(range(len(lengths))), capacity)
        best = evolve(lengths, packings or [first], capacity, random.Random(f"{name} {island} {len(packings)}"))
        return _placed(own, best).assign(origin=island)[["group", "origin", "row", "piece", "length", "sequence"]]

    for _ in range(MIGRATIONS):
        best = written(settled.groupBy("group", "island").applyInPandas(search, ISLAND), "island-packings")
        # Each island keeps its own best packing and gets that of the one before it.
        next_island = F.array(F.col("origin"), F.pmod(F.col("origin") + 1, F.lit(ISLANDS)))
        settled = best.select("*", F.explode(next_island).alias("island"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        own, packings = _packings(rows)
        lengths = own["length"].tolist()
        best = sorted(min(packings, key=lambda bins: cost(lengths, bins)), key=lambda bin: sum(lengths[p] for p in bin))
        out = _placed(own, best)
        out["offset"] = out.groupby("sequence")["length"].cumsum() - out["length"]
        return out.assign(opened=out["sequence"] < OPENED)[["group", "row", "piece", "length", "sequence", "offset", "opened"]]

    return best.groupBy("group").applyInPandas(settle, "`group` bigint, row bigint, piece int, length bigint, sequence int, "
                                                       "offset bigint, opened boolean")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (row, piece, length up to ``capacity``).

    Every piece stands in one sequence, pieces follow each other without gaps.
    Rows are told apart by row and piece.  No pieces give an empty result.
    """
    ship_package(pieces.sparkSession)
    full = pieces.where(F.col("length") == capacity)
    left = written(pieces.where(F.col("length") < capacity).select("row", "piece", "length"), "short-pieces")
    packed, level = [], 0
    while True:
        groups = max(1, -(-left.count() // GROUP))
        found = written(pack_groups(left, groups, capacity), "packed-groups")
        last = groups == 1
        # Level, group and sequence make an id; full pieces take the negative ones.
        name = F.lit(level << 56) + F.shiftleft("group", 16) + F.col("sequence")
        packed.append(found.where(F.lit(last) | ~F.col("opened")).select("row", "piece", name.alias("sequence_id"), "offset"))
        if last:
            break
        left, level = found.where("opened").select("row", "piece", "length"), level + 1
    places = packed[0]
    for more in packed[1:]:
        places = places.unionByName(more)
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return pieces.join(places, ["row", "piece"]).select(*alone.columns).unionByName(alone)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of all documents, by the tokenizer in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    pieces = written(document_pieces(read_corpus(spark, source_dir, "documents"), vocabulary), "document-pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
