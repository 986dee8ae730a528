"""Packing of documents into sequences, on small rows made up here."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesframe.llm import packing

SCHEMA = "doc_id bigint, text string, row string, piece string, sequence string"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def gapless(rows, capacity) -> int:
    """The number of sequences, all of which must be filled without gaps or overlaps."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_are_encoded_as_a_whole(spark, vocabulary):
    rng = random.Random(6)
    odd = ["don't", "DON'T", "ΟΔΟΣ", "é", "́x", "a\x1cb", "!\x1c!", " ", "x y", "<|endoftext|>", "12a", "#*$", "naïve", "\u0085", "'s"]
    texts = [None, "", " \n ", "plain"] + ["".join(rng.choice(odd) + rng.choice([" ", "\n", "", "\t"]) for _ in range(n)) for n in (1, 5, 60, 60, 900)]
    texts += ["word " * 9000, "no<|startoftext|>space", "many different words " * 70_000, "plain"]
    table = spark.createDataFrame([(i if i % 5 else None, t, "r", "p", "s") for i, t in enumerate(texts)], SCHEMA)
    tokenizer = Tokenizer.from_str(vocabulary)
    want = []
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END], "<u4")
        want += [(i if i % 5 else None, low // 512, low, len(ids[low:low + 512]), crc32(ids[low:low + 512].tobytes())) for low in range(0, len(ids), 512)]
    pieces = packing.written(packing.document_pieces(table, vocabulary, 512), "test-pieces")
    got = pieces.collect()
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    packed = packing.pack(pieces, 512).collect()
    assert sorted((r.row, r.piece) for r in packed) == sorted((r.row, r.piece) for r in got)
    assert gapless(packed, 512) == -(-sum(r.length for r in got) // 512)


def test_new_words_are_encoded_together(vocabulary):
    class Counting:
        """A tokenizer that counts the texts it is given."""
        texts = 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer = Tokenizer.from_str(vocabulary)
    own = packing.Encoder(vocabulary)
    own.tokenizer = Counting()
    # Made-up words, two of them with the control character that separates words.
    text = " ".join([f"word{i}, Naïve{i}" for i in range(1000)] + ["a\x01b", "\x01", "end"])
    assert own.encode([text.encode()])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert own.tokenizer.texts < 20


def test_many_groups_are_packed_like_one(spark):
    rng = random.Random(7)
    lengths = [rng.choice([rng.randrange(1, 100), rng.randrange(1, 100), rng.randrange(30, 70)]) for _ in range(3 * packing.GROUP)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "row bigint, piece int, length bigint")
    packed = packing.pack(pieces, 100).collect()
    assert sorted((r.row, r.length) for r in packed) == list(enumerate(lengths))
    one_group = packing.best_fit(sorted(lengths, reverse=True), [], list(range(len(lengths))), 100)
    assert gapless(packed, 100) <= len(one_group) * 1.002


def test_evolution_improves_on_best_fit():
    # Triples that fill a sequence exactly: best fit by falling length misses many of them.
    rng = random.Random(1)
    lengths = []
    for _ in range(60):
        first, second = rng.randrange(260, 490), rng.randrange(260, 370)
        lengths += [first, second, 1000 - first - second]
    lengths.sort(reverse=True)
    plain = packing.best_fit(lengths, [], list(range(len(lengths))), 1000)
    best = packing.evolve(lengths, [plain], 1000, random.Random(2))
    assert 60 <= len(best) <= len(plain) and packing.cost(lengths, best) < packing.cost(lengths, plain)
    assert sorted(p for own in best for p in own) == list(range(len(lengths)))


def test_no_pieces(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack(packing.document_pieces(none, vocabulary)).collect() == []
