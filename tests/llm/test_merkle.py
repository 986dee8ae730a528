"""The Merkle manifest against one built in plain Python, on small rows made up here."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from salesframe.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, node string, position string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def expected(rows):
    """(leaf, subroot, root, proof, folded root of the changed row) of rows (doc_id, source, lang, n_chars, text)."""
    trees = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees[row[2]].append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    own = {n: levels([leaf(r) for r in trees[n]]) for n in names}
    top = levels([own[n][-1][0] for n in names])
    for at_name, name in enumerate(names):
        for at_row, row in enumerate(trees[name]):
            changed = row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            fold, siblings = leaf((*row[:3], row[3] + 1, row[4]) if changed else row), []
            for tree, at in ((own[name], at_row), (top, at_name)):
                for level in tree[:-1]:
                    siblings.append(level[at ^ 1] if at ^ 1 < len(level) else "")
                    fold = hashed(siblings[-1], fold) if at & 1 else hashed(fold, siblings[-1])
                    at >>= 1
            yield leaf(row), own[name][-1][0], top[-1][0], hashed(*siblings), fold


def manifest(spark, rows, tmp_path):
    table = spark.createDataFrame([(i, text, lang, source, n, "t", "n", "p") for i, source, lang, n, text in rows], SCHEMA)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    return merkle.dataset_manifest(spark, str(tmp_path)).collect()


def test_manifest_matches_plain_trees(spark, tmp_path):
    # One language of more than a superblock, one of a single row, odd values, repeated rows and ids.
    rows = [(i, f"s{i % 3}", "en", i, f"text é {i}") for i in range(merkle.BLOCK + 37)]
    rows += [(i, None, ["", "é", "fr", None][i % 4], None if i % 5 == 0 else i, [None, "", "x", "1:x"][i % 4]) for i in range(21)]
    rows += [(5, "s", "fr", 3, "again"), (5, "s", "fr", 3, "again"), (None, "s", "de", 1, "alone")]
    got = manifest(spark, rows, tmp_path)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got) == sorted(expected(rows))
    assert {r.verified for r in got} == {True, False} and all(r.verified == (r.folded_root == r.root) for r in got)


def test_manifest_of_no_rows(spark, tmp_path):
    assert manifest(spark, [], tmp_path) == []


def test_proofs_verify_by_themselves(spark):
    rows = spark.range(11).withColumn("hash", merkle.row_hash(F.col("id")))
    for row in merkle.merkle_proofs(rows, F.lit(None), F.col("id"), F.col("hash"), F.col("hash")).collect():
        assert merkle.folded(row.leaf, row.proof, row.sides) == row.root == row.folded_root
