"""Phrase collocations from weighted acyclic automata.

A transducer maps phrases to counts: its states are pairs of words, reached by
the two words and weighted with the pair's count, and each arc that leaves a
state is a third word with the count of all three.  Every shard of the corpus
sorts its phrases into such a transducer.  Ranges of the sorted prefixes are then
united over all shards and their weights added; phrases that are too rare go.

A phrase is scored by how often its parts occur.  The parts of what is left are
looked up by composing them with the transducers of the ranges they fall into.

Words are known by 64-bit hashes; their texts travel beside their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus, written
from salesframe.session import ship_package

# Bytes of text that are hashed at once, words that a shard holds, and bytes of
# text whose phrases make one range.
PIECE, SHARD, RANGE = 1 << 20, 1_000_000, 1 << 23
# Tasks among which the lookups in one range, and the phrases of one language, are spread.
LOOKUP_PARTS, RANK_PARTS = 4, 64

# Lower case for ASCII letters; a space parts words, a full stop parts pieces.
_PLAIN = bytes(46 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
_BYTES = np.random.default_rng(7).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[[32, 46]] = 0
_STEP = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's multiplier and of its inverse, modulo 2^64."""
    both = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps))
    return both[0], both[1]


def _scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two hashes in this order."""
    return _scrambled(left * np.uint64(0xD6E8FEB86659FD93) + right * np.uint64(0xA0761D6478BD642F))


def _range(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` even ranges each hash falls into."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def pieces(text: bytes) -> Iterator[bytes]:
    """Cut a plain text before a space or full stop, so that no word is split."""
    low = 0
    while low < len(text):
        high = low + PIECE
        if high < len(text):
            at = max(text.rfind(b" ", low + 1, high), text.rfind(b".", low + 1, high))
            if at < 0:
                at = min((x for x in (text.find(b" ", high), text.find(b".", high)) if x >= 0), default=len(text))
            high = at
        yield text[low:high]
        low = high


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, begin and end of every word of a plain text, and whether a full stop stands before it."""
    codes = np.frombuffer(text, np.uint8)
    stops = codes == 46
    gap = np.concatenate(([True], stops | (codes == 32), [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    begins, ends = edges[::2], edges[1::2]
    if not len(begins):
        return np.empty(0, np.uint64), begins, ends, np.empty(0, bool)
    powers, inverse = _powers(1 << max(len(codes) - 1, PIECE - 1).bit_length())
    sums = np.add.reduceat(_BYTES[codes] * powers[:len(codes)], begins) * inverse[begins]
    before = np.cumsum(stops)[begins]
    first = np.diff(before, prepend=0) > 0
    return _scrambled(sums + (ends - begins).astype(np.uint64)), begins, ends, first


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted distinct keys: where each stands first, its added counts, and for each row its key's number."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[:len(keys)])
    number = np.empty(len(keys), np.int64)
    number[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    return order[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts, number


@dataclass
class Transducer:
    """Counts of words, and of the phrases of two and three words.

    State i is the pair (first[i], second[i]); its arcs are the next fan[i] of
    third.  Words and states are sorted by hash.
    """

    word: np.ndarray
    words: np.ndarray
    first: np.ndarray
    second: np.ndarray
    pairs: np.ndarray
    fan: np.ndarray
    third: np.ndarray
    triples: np.ndarray

    COLUMNS = ("word", "words", "first", "second", "pairs", "fan", "third", "triples")
    # Per column of counts the column that is as long.
    COUNTS = {"words": "word", "pairs": "first", "fan": "first", "triples": "third"}

    @classmethod
    def build(cls, word, words, first, second, pairs, owner, third, triples) -> tuple[Transducer, np.ndarray]:
        """Sort phrases, share their prefixes and add the counts of equal ones.  ``owner``
        is the row of the pair with which each triple starts.  Also where each word stood first."""
        at, words, _ = _summed(word, words)
        state, pairs, number = _summed(_joined(first, second), pairs)
        owner = number[owner]
        arc, triples, _ = _summed(_joined(owner.astype(np.uint64), third), triples)
        by_state = np.argsort(owner[arc], kind="stable")
        arc, triples = arc[by_state], triples[by_state]
        return cls(word[at], words, first[state], second[state], pairs, np.bincount(owner[arc], minlength=len(state)), third[arc], triples), at

    @classmethod
    def of_words(cls, word: np.ndarray, first: np.ndarray) -> Transducer:
        """The phrases of a sequence of words; ``first`` marks those that follow no other."""
        follows = np.flatnonzero(~first[1:])
        ones = np.ones(len(word), np.int64)
        owner = np.flatnonzero(~first[follows[follows < len(word) - 2] + 2])
        return cls.build(word, ones, word[follows], word[follows + 1], ones[:len(follows)], owner, word[follows[owner] + 2], ones[:len(owner)])[0]

    @classmethod
    def united(cls, parts: list[Transducer]) -> tuple[Transducer, np.ndarray]:
        """One transducer with the added weights of all."""
        offsets = np.cumsum([0, *(len(p.first) for p in parts)])
        owner = np.concatenate([np.repeat(np.arange(len(p.first)) + low, p.fan) for p, low in zip(parts, offsets)])
        join = {c: np.concatenate([getattr(p, c) for p in parts]) for c in cls.COLUMNS}
        return cls.build(join["word"], join["words"], join["first"], join["second"], join["pairs"], owner, join["third"], join["triples"])

    def frequent(self, least: int) -> Transducer:
        """Only words and phrases with at least this count.  The parts of a frequent phrase are frequent."""
        owner = np.repeat(np.arange(len(self.first)), self.fan)
        arcs, states, known = self.triples >= least, self.pairs >= least, self.words >= least
        return Transducer(self.word[known], self.words[known], self.first[states], self.second[states], self.pairs[states],
                          np.bincount(owner[arcs], minlength=len(self.first))[states], self.third[arcs], self.triples[arcs])

    def ranges(self, parts: int) -> Iterator[tuple[int, slice, Transducer]]:
        """The transducer cut into even ranges of hashes, with the slice of its words; empty ranges are left out."""
        ends = np.concatenate(([0], np.cumsum(self.fan)))
        of_word, of_state = _range(self.word, parts), _range(_joined(self.first, self.second), parts)
        for i in np.union1d(of_word, of_state):
            own, (low, high) = slice(*np.searchsorted(of_word, [i, i + np.uint64(1)])), np.searchsorted(of_state, [i, i + np.uint64(1)])
            arcs = slice(ends[low], ends[high])
            yield int(i), own, Transducer(self.word[own], self.words[own], self.first[low:high], self.second[low:high],
                                          self.pairs[low:high], self.fan[low:high], self.third[arcs], self.triples[arcs])

    def packed(self) -> dict[str, bytes]:
        """Its arrays as bytes; counts take as few bytes each as the largest needs."""
        def fit(name: str) -> bytes:
            values = getattr(self, name)
            return (values.astype(np.min_scalar_type(int(values.max(initial=0)))) if name in self.COUNTS else values).tobytes()
        return {name: fit(name) for name in self.COLUMNS}

    @classmethod
    def unpacked(cls, row) -> Transducer:
        arrays = {name: np.frombuffer(getattr(row, name), np.uint64) for name in cls.COLUMNS if name not in cls.COUNTS}
        for name, other in cls.COUNTS.items():
            data = getattr(row, name)
            arrays[name] = np.frombuffer(data, f"u{len(data) // max(1, len(arrays[other])) or 1}").astype(np.int64)
        return cls(**arrays)


TRANSDUCER = "lang string, range int, texts binary, total bigint, " + ", ".join(f"{c} binary" for c in Transducer.COLUMNS)


def _rows(lang: str, found: Transducer, texts: list[bytes], parts: int) -> list[dict]:
    """A transducer as rows of TRANSDUCER, one per range."""
    return [{"lang": lang, "range": i, "texts": b".".join(texts[own]), "total": int(part.words.sum()), **part.packed()}
            for i, own, part in found.ranges(parts)]


def shard_transducers(documents: DataFrame, parts: int) -> DataFrame:
    """Transducers of the shards of ``documents`` (lang, text), cut into ranges."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts: dict[str, list[bytes]] = {}
        streams: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        names: dict[str, dict[int, bytes]] = {}
        waiting = held = 0

        def read() -> int:
            """Hash the waiting texts."""
            new = 0
            for lang, own in texts.items():
                for piece in pieces(b"." + b".".join(own)):
                    word, begins, ends, first = words(piece)
                    streams.setdefault(lang, []).append((word, first))
                    known = names.setdefault(lang, {})
                    distinct, at = np.unique(word, return_index=True)
                    for name, low, high in zip(distinct.tolist(), begins[at].tolist(), ends[at].tolist()):
                        if name not in known:
                            known[name] = piece[low:high]
                    new += len(word)
            texts.clear()
            return new

        def flush() -> Iterator[pd.DataFrame]:
            """One language after the other, each forgotten once it is built."""
            while streams:
                lang, stream = streams.popitem()
                found, known = Transducer.of_words(*map(np.concatenate, zip(*stream))), names.pop(lang)
                del stream
                yield pd.DataFrame(_rows(lang, found, [known[w] for w in found.word.tolist()], parts),
                                   columns=["lang", "range", "texts", "total", *Transducer.COLUMNS])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                data = text.encode().translate(_PLAIN)
                texts.setdefault(lang, []).append(data)
                waiting += len(data)
                if waiting >= PIECE:
                    held += read()
                    waiting = 0
                    if held >= SHARD:
                        yield from flush()
                        held = 0
        read()
        yield from flush()

    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text") \
        .where("text is not null").mapInPandas(count, TRANSDUCER)


def corpus_transducers(documents: DataFrame, least: int, parts: int) -> DataFrame:
    """The shards' transducers united by range, without what occurs less than ``least``
    times.  total counts all words of the range."""

    def unite(shards: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for lang, own in shards.groupby("lang"):
            found, at = Transducer.united([Transducer.unpacked(row) for row in own.itertuples()])
            texts = [text for row in own.itertuples() if row.word for text in row.texts.split(b".")]
            known = at[found.words >= least].tolist()
            rows.append({"lang": lang, "range": own["range"].iloc[0], "texts": b".".join(texts[i] for i in known),
                         **found.frequent(least).packed(), "total": own["total"].sum()})
        return pd.DataFrame(rows)[["lang", "range", "texts", "total", *Transducer.COLUMNS]]

    return shard_transducers(documents, parts).groupBy("range").applyInPandas(unite, TRANSDUCER)


# Parts of a phrase that are looked up: its words, and the pairs within three words.
FIRST, SECOND, THIRD, HEAD, TAIL = range(5)
LOOKUP = "lang string, range int, key bigint, phrase bigint, size int, a bigint, part int"


def _lookups(transducers: DataFrame, parts: int) -> DataFrame:
    """One row per phrase and part of it: where the part is found (range, key) and the phrase's id, size and count."""

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = Transducer.unpacked(row)
                pair = _joined(own.first, own.second)
                owner = np.repeat(np.arange(len(pair)), own.fan)
                triple, tail = _joined(pair[owner], own.third), _joined(own.second[owner], own.third)
                wanted = [(pair, 2, own.pairs, FIRST, own.first), (pair, 2, own.pairs, SECOND, own.second),
                          *((triple, 3, own.triples, part, key) for part, key in (
                              (FIRST, own.first[owner]), (SECOND, own.second[owner]), (THIRD, own.third), (HEAD, pair[owner]), (TAIL, tail)))]
                for phrase, size, count, part, key in wanted:
                    yield pd.DataFrame({"lang": row.lang, "range": _range(key, parts).astype(np.int32), "key": key.view(np.int64),
                                        "phrase": phrase.view(np.int64), "size": size, "a": count, "part": part})

    return transducers.mapInPandas(phrases, LOOKUP)


def _composed(lookups: DataFrame, transducers: DataFrame) -> DataFrame:
    """Add the count of every part, and the text of those that are words."""

    def compose(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in known.itertuples():
            own = Transducer.unpacked(row)
            mine = asked[asked["lang"] == row.lang]
            single = mine[mine["part"] <= THIRD]
            at = np.searchsorted(own.word, single["key"].to_numpy().view(np.uint64))
            texts = np.array([t.decode() for t in row.texts.split(b".")], object)
            found.append(single.assign(count=own.words[at], text=texts[at]))
            double = mine[mine["part"] > THIRD]
            at = np.searchsorted(_joined(own.first, own.second), double["key"].to_numpy().view(np.uint64))
            found.append(double.assign(count=own.pairs[at], text=None))
        return pd.concat(found) if found else asked.assign(count=0, text=None)

    salt = F.pmod("phrase", F.lit(LOOKUP_PARTS)).cast("int").alias("salt")
    copies = transducers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))))
    return lookups.select("*", salt).groupBy("range", "salt").cogroup(copies.groupBy("range", "salt")) \
        .applyInPandas(compose, f"{LOOKUP}, salt int, count bigint, text string")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact up to 16 digits of a."""
    wide = [c.cast("decimal(20,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide[0] * wide[0], wide[1] * wide[2])


def collocations(documents: DataFrame, least: int = 10, within: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language in ``documents`` (lang, text).

    Phrases never cross punctuation or line breaks and occur at least ``least``
    times.  A phrase is as good as its weakest cut: a count squared over the
    product of its parts' counts, in millionths.  One that stands within a longer
    phrase in ``within`` percent of cases or more is left out.  Equal scores are ordered
    by count, then by phrase.

    A null language is 'und'; null and empty texts have no words, repeated rows
    count each time, other columns are ignored.  A language without such phrases,
    or an empty table, has no rows.  Columns: lang, rank, phrase, a, l, r, n, score.
    """
    spark = documents.sparkSession
    ship_package(spark)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE))
    transducers = written(corpus_transducers(documents, least, parts), "transducers")
    found = written(_composed(_lookups(transducers, parts), transducers), "phrase-parts")

    def part(which: int, column: str = "count") -> Column:
        return F.max(F.when(F.col("part") == which, F.col(column)))

    counts = {which: part(which) for which in range(5)}
    scored = found.groupBy("lang", "phrase", "size", "a").agg(
        F.concat_ws(" ", *[part(w, "text") for w in (FIRST, SECOND, THIRD)]).alias("text"),
        counts[FIRST].alias("l1"), F.coalesce(counts[TAIL], counts[SECOND]).alias("r1"),
        counts[HEAD].alias("l2"), counts[THIRD].alias("r2"))
    longer = found.where(F.col("part") > THIRD).groupBy("lang", F.col("key").alias("phrase")).agg(F.max("a").alias("longer")) \
        .withColumn("size", F.lit(2))
    scored = scored.join(longer, ["lang", "phrase", "size"], "left").where(F.expr(f"longer is null or 100 * longer < {within} * a")) \
        .select("lang", "phrase", "text", "a", "l1", "r1", "l2", "r2", _score(F.col("a"), F.col("l1"), F.col("r1")).alias("s1"),
                _score(F.col("a"), F.col("l2"), F.col("r2")).alias("s2"))
    later = F.coalesce(F.col("s2") < F.col("s1"), F.lit(False))
    best = scored.select("lang", "phrase", "text", "a", *[F.when(later, F.col(f"{c}2")).otherwise(F.col(f"{c}1")).alias(name)
                                                          for c, name in (("l", "l"), ("r", "r"), ("s", "score"))])
    order = [F.desc("score"), F.desc("a"), F.asc("text")]
    # What is not among the first of a part of its language is not among the first of all.
    near = best.withColumn("near", F.row_number().over(Window.partitionBy("lang", F.pmod("phrase", F.lit(RANK_PARTS))).orderBy(*order))) \
        .where(F.col("near") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    totals = transducers.groupBy("lang").agg(F.sum("total").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collocations of every language of the corpus."""
    return collocations(read_corpus(spark, source_dir, "documents"))
