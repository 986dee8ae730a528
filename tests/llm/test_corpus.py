"""The corpus operators against brute-force versions, on small rows made up here.

Every table has odd rows: null and empty texts, repeated rows, null ids, and
extra columns whose names clash with those that the operators use inside.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
import xxhash

from salesframe.llm import (decontamination, html_text, licenses, linededup, mixing, quality, quotes, simhash, suffixes,
                            tokens)
from salesframe.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, key_id string, row string"
WORDS = [a + b for a in ("ba", "co", "du", "fi", "go", "lé") for b in ("n", "rt", "ssa", "mbel", "ß", "no")]


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", " the", " of", "\n"]) for _ in range(words))


def corpus(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, ["en", None][(i or 0) % 9 == 8], f"s{(i or 0) % 3}", 1, "w", "k", "r")
                                  for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    found = [made_up_text(rng, rng.choice([1, 20, 90, 250])) for _ in range(40)]
    passage = made_up_text(rng, 120)
    found += [made_up_text(rng, 60) + passage + made_up_text(rng, 30) for _ in range(3)]
    found += [found[2], found[3] + " more", passage * 3, None, "", " \n\t ", "x", "one two", "aaaa" * 300, "é" * 500]
    return found


def test_quality_counts(spark, texts):
    got = {r.doc_id: r for r in quality.quality_columns(corpus(spark, texts)).collect()}
    space = re.compile(r"[^\x20\x09-\x0D]+")
    for i, text in enumerate(texts):
        words = space.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if space.search(line)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    kept = quality.keep_good(corpus(spark, texts))
    assert kept.columns == corpus(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_simhash_groups(spark, texts):
    def slow_print(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [*texts, texts[0], texts[1]]
    ids = [*range(len(texts)), 0, None]
    got = simhash.near_duplicates(corpus(spark, rows, ids)).collect()
    assert len(got) == len(rows)
    prints = {i: slow_print(t) for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    for row in got:
        if row.doc_id is not None:
            assert row.fingerprint % 2**64 == prints[row.doc_id] and row.component_id == root[row.doc_id]
    kept = [r.doc_id for r in simhash.keep_one_of_each(corpus(spark, rows, ids)).collect()]
    assert sorted(kept) == sorted(set(root.values()))


def test_simhash_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(1)
    near = {0}
    while len(near) < 120:
        near.add(rng.choice(sorted(near)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in near], "fingerprint bigint"))
    assert connected_components(links).select("root").distinct().count() == 1
    assert connected_components(links).count() == len(near)


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(200) if i != 99] + [(5, 5), (None, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert len({found[i] for i in range(100)}) == len({found[i] for i in range(100, 201)}) == 1 and found[0] != found[150]


def test_repeated_passages(spark, texts):
    got = suffixes.repeated_spans(corpus(spark, texts)).collect()
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for row in got:
        text = data[row.doc_id]
        gone = {i + k for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for k in range(400)}
        spans = [] if row.repeats is None else suffixes.merged(*[suffixes.np.array([r[c] for r in row.repeats]) for c in ("start", "windows")])
        assert {i for a, b in spans for i in range(a, b)} == gone
    assert sum(r.repeats is not None for r in got) > 5


def test_line_dedup(spark):
    rng = random.Random(3)
    line = made_up_text(rng, 60).replace("\n", " ")
    near, other = line.replace(line.split()[20], "changed", 1), made_up_text(rng, 60).replace("\n", " ")
    rows = [f"{line}\nfirst", f"{other}\n  {line} \n\n{near}", None, "", "short", "short\nfirst", f"{near}\nnew"]
    assert linededup.similar_links([line, other, near]) == [(2, 0)]
    got = {r.doc_id: r for r in linededup.without_repeated_lines(corpus(spark, rows)).collect()}
    assert [got[i].text for i in range(7)] == [rows[0], f"{other}\n", None, "", "short", "", "new"]
    assert got[6].n_chars == 3 and got[6].words == "w"


def test_line_dedup_finds_short_lines_that_differ_in_a_word(spark):
    # Lines made up for the test: 40 of 110 characters with another word, 40 of 60 with another character.
    rng = random.Random(4)
    long, short = (["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for _ in range(40)] for n in (110, 60))
    rows = [*long, *short, *(x[:50] + "WORD" + x[54:] for x in long), *(x[:30] + "#" + x[31:] for x in short)]
    kept = linededup.without_repeated_lines(corpus(spark, rows)).where("text <> ''").collect()
    assert {r.doc_id for r in kept} == set(range(80))


def test_similar_lines_match_brute_force():
    rng = random.Random(8)
    base = made_up_text(rng, 80).replace("\n", " ")
    lines = [base[:i * 9] + "#" * (i % 4) + base[i * 9:] for i in range(12)] + [made_up_text(rng, 30) for _ in range(6)] + ["", "a"]
    sets = [linededup.shingle_set(x) for x in lines]
    root = list(range(len(lines)))
    for _ in lines:
        root = [min(root[j] for j in range(len(lines)) if len(a & sets[j]) >= 0.8 * len(a | sets[j])) for a in sets]
    found = list(range(len(lines)))
    for i, j in linededup.similar_links(lines):
        found[i] = j
    assert found == root


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_decontamination(spark, texts, block_bytes):
    items = [(1, " ".join(texts[3].split()[2:16]).encode().upper().decode()), (2, "one two"), (3, None), (4, ""), (10, "never seen here")]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    got = {r.doc_id: r.hits for r in decontamination.benchmark_hits(corpus(spark, texts), benchmark, 10, block_bytes).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, wanted in items:
            wanted = words(wanted)
            n = min(10, len(wanted))
            for w in {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if wanted else ():
                for k in range(len(own) - n + 1):
                    if tuple(own[k:k + n]) == w:
                        hit.update(range(k, k + n))
                        found.add(str(item))
        assert (got[i].n_words, got[i]["items"]) == (len(own), sorted(found))
        assert {k for a, b in got[i].spans for k in range(a, b)} == hit
    kept = {r.doc_id for r in decontamination.without_contaminated(corpus(spark, texts), benchmark).collect()}
    assert kept == {i for i in got if not got[i]["items"]} and 3 not in kept


def test_mixture_shares_shortage_among_siblings_first(spark):
    # Tokens: big/en/a 100, big/en/b 900, big/fr/c 1000, small/en/d 2000; one word each.
    leaves = [("big", "en", "a", 100), ("big", "en", "b", 900), ("big", "fr", "c", 1000), ("small", "en", "d", 2000)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens bigint")
    plan = mixing.Mixture(budget_share=0.5, max_epochs=1)
    got = {r.source: round(r.budget) for r in mixing.leaf_budgets(table, plan).collect()}
    assert got == {"a": 100, "b": 400, "c": 500, "d": 1000}  # b takes what a lacks
    scarce = mixing.Mixture(weights={"domain": {"big": 9, "small": 1}}, budget_share=0.75, max_epochs=1)
    got = {r.source: round(r.budget) for r in mixing.leaf_budgets(table, scarce).collect()}
    assert got == {"a": 100, "b": 900, "c": 1000, "d": 1000}


def test_mixture_draws_whole_epochs_and_a_prefix(spark):
    docs = corpus(spark, ["word " * 10] * 300 + [None, ""]).withColumns({"lang": mixing.F.lit(None), "source": mixing.F.lit("s")})
    one = mixing.mix(docs, mixing.F.lit("all"), mixing.Mixture(budget_share=2.5, max_epochs=4, seed=1))
    times = Counter(r.doc_id for r in one.collect())
    assert set(times.values()) <= {2, 3} and 2.45 <= sum(times[i] for i in range(300)) / 300 <= 2.5
    again = Counter(r.doc_id for r in mixing.mix(docs, mixing.F.lit("all"), mixing.Mixture(budget_share=2.5, seed=1)).collect())
    assert times == again


def test_mixture_comes_as_close_to_each_budget_as_documents_allow(spark):
    rng = random.Random(9)
    texts = ["word " * rng.choice([1, 5, 40, 300]) for _ in range(400)]
    docs = corpus(spark, texts).withColumn("mix_epoch", mixing.F.lit(7))
    plan = mixing.Mixture(weights={"source": {"s0": 3, "s1": 1}}, budget_share=0.7, max_epochs=3)
    drawn = mixing.mix(docs, mixing.F.lit("all"), plan)
    assert drawn.columns.count("mix_epoch") == 1
    tokens = Counter()
    for row in drawn.collect():
        tokens[row.lang or "", row.source] += len(row.text.split())
    sizes = Counter()
    for row in docs.collect():
        sizes[row.lang or "", row.source] += len(row.text.split())
    leaves = spark.createDataFrame([("all", *leaf, n) for leaf, n in sizes.items()], "domain string, lang string, source string, tokens bigint")
    for leaf in mixing.leaf_budgets(leaves, plan).collect():
        assert abs(tokens[leaf.lang, leaf.source] - leaf.budget) <= 150  # half of the longest document


def test_main_text():
    page = """<!DOCTYPE html><html><head><title>No</title><script>var a="<p>no</p>"</script></head><body>
      <header><h2>Site</h2></header><nav><a href=/>Menu</a></nav><div class="cookie-notice">Accept</div>
      <div id=content><h1>Head &amp; line</h1><p><b>First  part<br>goes on <p>Second <i>in</i>line.<!-- no --></p>
      <ul><li>point one<li>point two</ul><blockquote>Quoted &lt;text&gt; with some length to it.</blockquote></div>
      <div class="sidebar">Other</div><div class="comments"><p>I disagree with all of this, at length.</p></div>
      <form>Search</form><footer>&copy; Me</footer></body></html>"""
    assert html_text.main_text(page) == ("Head & line\nFirst part goes on\nSecond inline.\npoint one\npoint two\n"
                                         "Quoted <text> with some length to it.")
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain", "a < b")] == ["", "", "", "plain", "a < b"]
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_with_title_and_lead_outside_the_container():
    many = "".join(f"<p>{'Some words of the text. ' * 9}{i}</p>" for i in range(8))
    menu = "<ul>" + "<li><a href=/>Another page</a>" * 9 + "</ul>"
    for lead in ("Lead", "A lead that is longer than all paragraphs. " * 9):
        page = f"<body>{menu}<div><h1>Title</h1><p>{lead}</p><div>{many}</div></div></body>"
        lines = html_text.main_text(page).split("\n")
        assert lines[:2] == ["Title", lead.strip()] and len(lines) == 10
    dense = "A closing part as long as the text. " * 90
    assert html_text.main_text(f"<body><div><div>{many}</div><p>{dense}</p></div></body>").endswith(dense.strip())


def test_main_text_within_marked_elements():
    text = "".join(f"<p>{'Some words of the text. ' * 9}{i}</p>" for i in range(4))
    plain = html_text.main_text(f"<body><div>{text}</div></body>")
    side, talk = "<div class=sidebar><p>Other pages</p></div>", f"<div id=comments>{'<article><p>I disagree, at length.</p></article>' * 90}</div>"
    for page in (f"<div class='site-content has-sidebar'><div>{text}</div>{side}</div><p>Imprint</p>",
                 f"<div class='site-content has-sidebar'><article>{text}</article>{side}</div>{talk}",
                 f"<form id=page>{text}</form>", f"<div>{text}</div>{talk}",
                 f"<div><p class='notice'>Accept this{text}</div>", f"<ul><li class=share>Share</ul><div>{text}</div>",
                 f"<div><div class=banner><nav>Menu</div></div><div>{text}</div>"):
        assert html_text.main_text(f"<html><head><meta charset=utf-8><body>{page}</body></html>") == plain, page


def test_section_tokens(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS)
    rows = [*texts, "Licensed under X.\n\n\n  body | a | b\nend"]
    got = tokens.section_tokens(corpus(spark, rows), path).collect()
    encoding: tiktoken.Encoding = tokens.tokenizer(Path(path).read_bytes())[0]
    for i, text in enumerate(rows):
        own = [r for r in got if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(text or ""))
        assert sum(r.n_chars for r in own) == len(text or "")
    assert {r.section for r in got if r.doc_id == len(texts)} == {"license", "table", "body"}
    # A token of bytes 2 to 5 over bounds at 3 goes to the later span, over 4 and evenly cut to the earlier.
    assert tokens.tokens_by_span(tokens.np.array([2, 4]), tokens.np.array([0, 3, 6])).tolist() == [1, 1]
    assert tokens.tokens_by_span(tokens.np.array([2, 4]), tokens.np.array([0, 4, 6])).tolist() == [2, 0]


def test_license_inheritance(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "code"), ("a/b/y.py", "Licensed under CC BY-NC 4.0.\ncode"),
             ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("z.py", "driving licence lost"),
             ("a/q.py", None), (None, ""), ("a/q.py", None)]
    got = sorted({(str(r.path), r.license, r.inherited_from) for r in
                  licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}, key=str)
    assert got == sorted([("a/LICENSE", "MIT", None), ("a/b/c/x.py", "GPL-3.0", "a/b"), ("a/b/y.py", "CC-BY-NC-4.0", None),
                          ("a/b/COPYING", "GPL-3.0", None), ("z.py", None, None), ("a/q.py", "MIT", "a"), ("None", None, None)], key=str)


def test_unknown_licence_file_hides_those_above(spark):
    files = [("LICENSE", "Released under the MIT License."), ("vendor/x/LICENSE", "You may look at it on Sundays."), ("vendor/x/a/b.c", "code"),
             ("vendor/c.c", "code"), ("vendor/y/license_utils.py", "code"), ("vendor/z/LICENSE", None), ("vendor/z/d.c", "code")]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"LICENSE": ("MIT", None), "vendor/x/LICENSE": (None, "vendor/x"), "vendor/x/a/b.c": (None, "vendor/x"), "vendor/c.c": ("MIT", ""),
                   "vendor/y/license_utils.py": ("MIT", ""), "vendor/z/LICENSE": (None, "vendor/z"), "vendor/z/d.c": (None, "vendor/z")}


def test_license_texts_headers_and_identifiers(spark):
    texts = {path.stem: path.read_text() for path in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    files = [(f"{name}/LICENSE", text, name) for name, text in texts.items()]
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "Apache-2.0"):
        header = "\n\n".join(textwrap.fill(part, 70) for part in licenses.HEADERS[name])
        files += [(f"h/{name}.py", textwrap.indent("Copyright (C) 2020 Ann\n\n" + header, "# ", lambda _: True) + "\nimport os\n", name),
                  (f"h/{name}.c", f"/*\n{header}\n*/\nint x;", name)]
    files += [(f"b/{n}.c", textwrap.indent(texts[n], " * ", lambda _: True), n) for n in ("BSD-2-Clause", "BSD-3-Clause", "MIT")]
    files += [("s/a.c", "/* SPDX-License-Identifier: Apache-2.0 */", "Apache-2.0"), ("s/b.c", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", "GPL-2.0"),
              ("s/c.c", "// SPDX-License-Identifier: ISC OR MIT", "ISC OR MIT"),
              ("t/LICENSE", "The terms of the house and of the garden are that the guests may use it with the permission of the owner. " * 5, None)]
    got = licenses.scan_licenses(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, _, name in files}


def test_quoted_conversations(spark):
    # Mails made up for the test.
    mails = [(1, 1, "ann", "Shall we meet?\nAt noon?"), (1, 2, "bob", "> Shall we  MEET?\nYes."), (1, 3, "ann", ">> Shall we meet?\n> Yes.\nGood."),
             (1, 4, "cid", "> At noon?\nNo."), (1, 5, "dee", "> never written\nHello"), (2, 6, "eve", "> Yes.\nOther list"), (1, 7, "fay", None),
             (None, None, "gus", "alone")]
    table = spark.createDataFrame(mails, "thread bigint, message bigint, role string, text string")
    got = {r.role + str(r.message): (r.conversation, r.depth, r.parent, r.text) for r in quotes.conversations(table).collect()}
    assert got == {"ann1": (1, 0, None, "Shall we meet?\nAt noon?"), "bob2": (1, 1, 1, "Yes."), "ann3": (1, 2, 2, "Good."), "cid4": (1, 1, 1, "No."),
                   "dee5": (5, 0, None, "Hello"), "eve6": (6, 0, None, "Other list"), "fay7": (7, 0, None, ""), "gusNone": (None, 0, None, "alone")}


def test_greetings_do_not_outvote_a_quoted_sentence(spark):
    # Mails made up for the test; per message the one it answers.
    mails = [("Hi all,\nFirst thing.\nRegards,", None), ("Hi all,\nSecond thing.\nRegards,", None), ("> Hi all,\n> Second thing.\n> Regards,\nYes.", 2),
             ("Hi all,\nThird thing.\nRegards,", None), ("> Hi all,\n> ...\n> Second thing.\n> ...\n> Regards,\nNo.", 2), ("> Hi all,\nHello.", 4),
             ("Regards,\nHi all,", None), ("Hi all,", None), ("Regards,", None), ("> Regards,\n> Hi all,\nOdd.", 7)]
    table = spark.createDataFrame([(1, i, "r", text) for i, (text, _) in enumerate(mails, 1)], "thread bigint, message bigint, role string, text string")
    assert {r.message: r.parent for r in quotes.conversations(table).collect()} == {i: parent for i, (_, parent) in enumerate(mails, 1)}


def test_empty_tables(spark):
    none = corpus(spark, [])
    bench = spark.createDataFrame([], "item_id bigint, text string")
    for found in (quality.keep_good(none), simhash.keep_one_of_each(none), linededup.without_repeated_lines(none),
                  decontamination.without_contaminated(none, bench), mixing.mix(none, mixing.F.lit("x")), suffixes.repeated_spans(none),
                  licenses.scan_licenses(none.withColumnRenamed("source", "path"))):
        assert found.collect() == []
    assert decontamination.without_contaminated(corpus(spark, ["a"]), bench).count() == 1


def test_digest_of_kept_bytes(spark, small_dir):
    rows = suffixes.without_repeats(spark, small_dir).where("n_removed = 0").limit(3).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert all(r.kept_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
