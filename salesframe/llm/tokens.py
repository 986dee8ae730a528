"""Token counts per section of a document, attributed by character offsets.

A document is encoded once as a whole, since cutting it first would change the
tokens at the cuts.  The byte span of every token is then joined to the spans of
the sections.  A token that crosses a boundary belongs to the section that holds
most of its bytes, and to the earlier one where that is even.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus
from salesframe.session import ship_package

# How the tokenizer of the rank files cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
# Sections of a document by line: the first that matches names the line.
SECTIONS = (("license", r"(?i)\blicen[sc]ed?\b|\ball rights reserved\b|\bcopyright\b"),
            ("table", r"\s\|\s.*\s\|\s"), ("body", ""))


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file's content, and the bytes of each of its tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = list(map(len, ranks))
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def tokens_by_span(token_bytes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Tokens in each of the adjoining spans [bounds[i], bounds[i + 1])."""
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.searchsorted(bounds, ends - 1, "right") - 1
    for i in np.flatnonzero(first != last):
        held = np.minimum(ends[i], bounds[first[i] + 1:last[i] + 2]) - np.maximum(starts[i], bounds[first[i]:last[i] + 1])
        first[i] += int(np.argmax(held))
    return np.bincount(first, minlength=len(bounds) - 1)


def section_tokens(documents: DataFrame, ranks_path: str, sections: tuple[tuple[str, str], ...] = SECTIONS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document and section that it has: n_lines, n_chars and n_tokens.

    The lines of a text, each with its line break, belong to the first section
    of ``sections`` whose pattern they match, or to none (null).  The n_tokens of
    a document add up to the tokens of its whole text.  A null or empty text has
    one empty line.  Repeated rows repeat in the result; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    patterns = [re.compile(p) for _, p in sections]
    with open(ranks_path, "rb") as file:  # workers get its content with the job
        rank_file = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("array<struct<section: int, n_lines: bigint, n_chars: bigint, n_tokens: bigint>>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding, lengths = tokenizer(rank_file.value)
        for batch in batches:
            found = []
            for text in batch:
                lines = re.findall(r"[^\n]*\n|[^\n]+", text or "") or [""]
                kind = np.array([next((i for i, p in enumerate(patterns) if p.search(line)), len(patterns)) for line in lines])
                bounds = np.concatenate(([0], np.cumsum([len(line.encode()) for line in lines])))
                ids = np.array(encoding.encode_ordinary(text or ""), np.int64)
                tokens = tokens_by_span(lengths[ids], bounds)
                chars = np.fromiter(map(len, lines), np.int64, len(lines))
                found.append([(int(k), int((kind == k).sum()), int(chars[kind == k].sum()), int(tokens[kind == k].sum()))
                              for k in np.unique(kind)])
            yield pd.Series(found)

    names = F.array(*[F.lit(name) for name, _ in sections])
    return documents.select(F.col(id_column), F.explode(count(F.col(text_column))).alias("part")) \
        .select(id_column, F.get(names, F.col("part.section")).alias("section"), "part.n_lines", "part.n_chars", "part.n_tokens")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens per section of every document, by the tokenizer in TOKENIZER_DIR."""
    return section_tokens(read_corpus(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
