"""Operators on texts, compared with plain Python on small and odd rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from loanbook.llm import jobs, repeated_passages
from loanbook.llm.automata import infer
from loanbook.llm.decontamination import benchmark_hits, without_benchmark
from loanbook.llm.language_id import with_known_language
from loanbook.llm.line_dedup import keep_bitmaps, keep_lines, without_shared_lines
from loanbook.llm.mixing import mix_sources, mixed_documents
from loanbook.llm.near_duplicates import without_near_duplicates
from loanbook.llm.quality import judge_quality
from loanbook.llm.repeated_passages import repeated_spans, without_spans
from loanbook.llm.secret_scan import find_secrets
from loanbook.llm.token_counts import PIECES, count_tokens, default_vocabulary, joined_fields, read_ranks

DOCS = "doc_id long, text string, source string, n_words string"
LOWER = {c: c + 32 for c in range(65, 91)}
SPACE = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(spark, folder):
    return [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def make(spark, texts, **columns):
    rows = [(i, t, columns.get("source", ["s"] * len(texts))[i], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# --- token counts


def test_lines_hold_all_tokens_and_long_gaps_encode(spark):
    texts = ["one two\nthree", "", None, " " * 100_000 + "x", "é\n日本\n\n", "word " * 20_000]
    got = {r.doc_id: r for r in count_tokens(make(spark, texts)).collect()}
    assert [sum(got[i].section_tokens) for i in range(len(texts))] == [got[i].n_tokens for i in range(len(texts))]
    assert [len(got[i].section_tokens) for i in range(5)] == [2, 1, 1, 1, 4]
    assert got[1].n_tokens == got[2].n_tokens == 0


def test_token_counts_of_a_table(spark, small):
    """Each text encoded as it is, its tokens given to lines one by one."""
    plain = tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=read_ranks(default_vocabulary()), special_tokens={})
    got = {r.doc_id: (r.n_tokens, r.section_tokens) for r in jobs.token_counts(spark, small).collect()}
    for doc_id, text, _ in (given := rows_of(spark, small)):
        tokens, line, lines = plain.encode_ordinary(text or ""), 0, [0] * ((text or "").count("\n") + 1)
        for token in tokens:
            lines[line] += 1
            line += plain.decode_single_token_bytes(token).count(b"\n")
        assert got[doc_id] == (len(tokens), lines)
    assert len(got) == len(given)


def test_boundary_tokens_go_to_the_named_side(spark):
    docs = make(spark, ["hello"]).withColumn("cut", F.expr("array(struct(0 as start, 2 as end), struct(2 as start, 5 as end), null)"))
    first, last = (count_tokens(docs, sections="cut", boundary=b).first() for b in ("first", "last"))
    assert (first.n_tokens, first.section_tokens[:2], last.section_tokens[:2]) == (1, [1, 0], [0, 1])


def test_fields_become_sections(spark):
    docs = spark.createDataFrame([(1, "a title", None, "the body of it")], "doc_id long, title string, note string, body string")
    text, sections = joined_fields(["title", "note", "body"])
    row = count_tokens(docs.withColumns({"text": text, "cut": sections}), sections="cut").first()
    assert row.section_tokens[1] == 0 and row.section_tokens[0] == 2 and sum(row.section_tokens) <= row.n_tokens


def test_empty_table(spark):
    empty = make(spark, [])
    assert count_tokens(empty).count() == find_secrets(empty).count() == mix_sources(empty).count() == 0
    assert keep_lines(empty, keep_bitmaps(empty)).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(empty, items).count() == 0 and without_benchmark(make(spark, ["a"]), items).count() == 1


# --- lines shared between documents


def expected_lines(docs):
    """{doc_id: (lines, dropped, text left)} for rows with one text for each id."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(float("inf") if i is None else i)
    out = {}
    for i, text, *_ in docs:
        lines = (text or "").split("\n")
        own = float("inf") if i is None else i
        left = [x for x in lines if key(x) not in holders or min(holders[key(x)]) == own]
        out[i] = (len(lines), len(lines) - len(left), "\n".join(left))
    return out


def test_shared_lines_of_a_table(spark, small):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.shared_lines(spark, small).collect()}
    want = {i: (n, d, sha(t)) for i, (n, d, t) in expected_lines(rows_of(spark, small)).items()}
    assert got == want and any(d for _, d, _ in got.values())


def test_one_line_in_most_documents(spark):
    """The line fills several ranges, which have to agree on its first holder."""
    texts = [f"own line number {i}\nA  very common line {SPACE[i % 2]}\nshort\nlast own {i:09d}" for i in range(3000)]
    rows = [(i + 5 if i else None, t) for i, t in enumerate(texts)] + [(6, texts[1]), (4, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in keep_lines(docs, keep_bitmaps(docs)).collect()}
    want = expected_lines([(i, t) for i, t in rows])
    assert {i: t or "" for i, t in kept.items()} == {i: t for i, (_, _, t) in want.items()}
    assert keep_lines(docs, keep_bitmaps(docs)).count() == len(rows)


def test_bitmaps_are_compressed_bits(spark):
    docs = make(spark, ["a shared line\nown", "own too\na shared line\nx"])
    (row,) = keep_bitmaps(docs).collect()
    assert row.doc_id == 1 and zlib.decompress(bytes(row.keep)) == bytes([0b10111111])


# --- mix of sources


def expected_targets(sizes, weights=(5, 2, 1), cap=3):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(full.values())) / (sum(weight[s] for s in rest) or 1)
        above = {s: cap * sizes[s] for s in rest if level * weight[s] > cap * sizes[s]}
        if not above:
            return {s: full.get(s, level * weight[s]) for s in names}
        full |= above


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_mix_meets_its_targets(spark, data_root, folder):
    rows = jobs.source_mix(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(str, rows)) == sorted(map(str, jobs.source_mix(spark, f"{data_root}/{folder}").collect()))
    check_mix(rows)


def check_mix(rows):
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] / 2 + 1e-6


def test_mix_of_odd_rows(spark):
    rows = [(None, f"{'w ' * (i % 7)}{i}", "b") for i in range(300)] + [(i, "a b c", None) for i in range(50)]
    rows += [(1000, None, "empty"), (1001, "", "empty"), (1002, "one", "Z"), (1003, "long " * 5000, "a"), (1004, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("number", F.lit("clash"))
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    check_mix(got)


# --- quality


def expected_quality(text):
    text = text or ""
    w = words(text)
    windows = Counter(zip(w, w[1:], w[2:], strict=False))
    repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if words(x)]
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return len(w), len("".join(w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_quality_figures_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {i: t for i, t, _ in rows_of(spark, folder)}
    rows = jobs.document_quality(spark, folder).collect()
    assert {r.doc_id: tuple(r[c] for c in FIGURES) for r in rows} == {i: expected_quality(t) for i, t in texts.items()}
    assert all(r.kept for r in rows if not r.base_failed and not r.n_host_words)


def test_quality_of_odd_texts_and_host_lines(spark):
    own = lambda i: " ".join(f"word{i}x{j}" for j in range(60))
    menu = " ".join(f"menu{j}" for j in range(60))
    texts = [None, "", " \t\n", "a b c a b c", "\x0b#é&\n\n", "x " * 30_000]
    texts += [f"{own(i)}\n{menu}" if i % 2 else own(i) for i in range(40)] + [f"{menu.upper()}\n MENU0\n{menu}"]
    rows = judge_quality(make(spark, texts), min_documents=10).collect()
    assert {r.doc_id: tuple(r[c] for c in FIGURES) for r in rows} == {i: expected_quality(t) for i, t in enumerate(texts)}
    by_id = {r.doc_id: r for r in rows}
    assert by_id[7].n_host_words == 60 and by_id[7].kept and by_id[6].n_host_words == 0
    assert by_id[46].n_host_words == 120 and not by_id[46].kept
    assert judge_quality(make(spark, [])).count() == 0


# --- repeated passages


def expected_passages(texts, size):
    windows = Counter(tuple(w[i : i + size]) for t in texts if (w := words(t)) for i in range(len(w) - size + 1))
    out = []
    for t in texts:
        w = words(t)
        gone = {j for i in range(len(w) - size + 1) if windows[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_repeated_passages_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = rows_of(spark, folder)
    want = {i: (n, gone, sha(left)) for (i, *_), (n, gone, left) in zip(docs, expected_passages([t for _, t, _ in docs], 35), strict=True)}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, folder).collect()}
    assert got == want and any(gone for _, gone, _ in got.values())


def test_repeated_passages_in_odd_rows(spark):
    texts = [None, "", "a b c d", "x a b c y", "a\nb\tc", "q q q q q q", "A b c", "one two three four one two three", "z " * 70_000, "k l m", "k l m"]
    rows = [(None if i in (3, 4) else i, t) for i, t in enumerate(texts)] + [(2, "other a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed, r.text) for r in without_spans(docs, repeated_spans(docs, 3)).collect())
    want = expected_passages([t for _, t in rows], 3)
    assert got == sorted((i or -1, *w) for (i, _), w in zip(rows, want, strict=True))
    assert repeated_spans(docs.limit(0)).count() == 0


def test_passages_in_many_small_parts(spark, monkeypatch):
    """More parts than tasks, and a second hash as long as the first."""
    texts = [" ".join(f"{n % 2}w{i}" for i in range(n, n + 60)) for n in range(0, 900, 15)] + ["a b c d"] * 3 + [None]
    docs = make(spark, texts)
    want = {(r.doc_id, str(r.spans)) for r in repeated_spans(docs, 3).collect()}
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 100)
    monkeypatch.setattr(repeated_passages, "FALSE_MATCHES", 1e-40)
    assert {(r.doc_id, str(r.spans)) for r in repeated_spans(docs, 3).collect()} == want and len(want) > 3


def test_a_second_hash_tells_windows_apart():
    first, second = np.array([5, 9, 5, 5, 7, 9], np.uint64), np.array([1, 2, 3, 1, 4, 8], np.uint64)
    assert repeated_passages._seen_again(first, second).tolist() == [True, False, False, True, False, False]
    assert not repeated_passages._seen_again(first[:1], second[:1]).any()
    assert [repeated_passages.second_bytes(10**n, 200) for n in (6, 9, 12, 14)] == [0, 1, 3, 5]


# --- benchmark passages


def expected_hits(docs, items, window=10):
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    patterns = defaultdict(set)
    for i, text in items:
        w = find(text)
        k = min(window, len(w))
        for a in range(len(w) - k + 1 if k else 0):
            patterns[tuple(w[a : a + k])].add(str(i))
    out = []
    for i, text, *_ in docs:
        w, hit, found = find(text), set(), set()
        for k in {len(p) for p in patterns}:
            for a in range(len(w) - k + 1):
                if (p := tuple(w[a : a + k])) in patterns:
                    hit |= set(range(a, a + k))
                    found |= patterns[p]
        out.append((i, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    return out


def test_benchmark_hits_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted(tuple(r) for r in jobs.benchmark_hits(spark, folder).collect())
    assert got == sorted(expected_hits(rows_of(spark, folder), items)) and any(r[-1] for r in got)


def test_short_items_repeats_and_passes(spark):
    items = [(1, "Alpha beta gamma"), (2, "é"), (3, " ".join(f"w{i}" for i in range(14))), (3, "again é"), (4, None), (5, "--"), (6, "x y")]
    texts = ["alpha, BETA-gamma é", " ".join(f"w{i}" for i in range(2, 20)), "w1 w2 alpha beta", None, "", "x", "y", "x y x y", "again é again é"]
    docs, bench = make(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    want = expected_hits([(i, t) for i, t in enumerate(texts)], items)
    for size in (1 << 20, 40):  # the small one takes several passes
        rows = benchmark_hits(docs, bench, pattern_bytes=size).orderBy("doc_id").collect()
        assert [(r.doc_id, r.benchmark.n_words, len(r.benchmark.hit_words), len(r.benchmark.hit_items)) for r in rows] == [w[:4] for w in want]
        assert rows[0].n_words == "x"
    assert {r.doc_id for r in without_benchmark(docs, bench).collect()} == {i for i, *_, hit in want if not hit}


# --- credentials (all made up for these tests)


def expected_secrets(text):
    text, found = text or "", []
    patterns = (
        ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, re.I | re.A),
        ("access", r"AKIA[A-Z0-9]+", 0, 16, 0),
        ("hex", r"[0-9a-f]+", 0, 32, 0),
    )
    for order, (kind, pattern, group, least, flags) in enumerate(patterns):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    return [s for *_, s in sorted(found)]


def test_pattern_secrets_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {i: t for i, t, _ in rows_of(spark, folder)}
    for r in jobs.secrets(spark, folder).collect():
        want = expected_secrets(texts[r.doc_id])
        assert r.base_sha256 == sha(",".join(want))
        assert set(want) <= set(r.spans.split(",")) | {""}
        assert r.n_assign + r.n_access + r.n_hex == len(want)


def test_secrets_in_odd_texts(spark):
    texts = ['secret: api_key: abcdefgh1234', 'é TOKEN = "abcdefgh"', "AKIAAKIA1", "token=" + "0a" * 20, None, "", "paſſword=12345678", "x" * 200_000]
    for r in find_secrets(make(spark, texts)).collect():
        got = [f"{s.kind}:{s.start}:{s.end}" for s in r.secrets if s.kind != "format"]
        assert got == expected_secrets(texts[r.doc_id])


def test_format_finds_a_key_without_its_keyword(spark):
    keys = [f"password={hashlib.md5(str(i).encode()).hexdigest()[:18]}" for i in range(200)]
    plain = [f"averyordinary{'lower' * (1 + i % 3)}word" + "abcdefgh"[i % 8] for i in range(200)]
    alone = hashlib.md5(b"another").hexdigest()[:18]
    rows = find_secrets(make(spark, [*keys, *plain, f"see {alone} there"])).collect()
    found = {r.doc_id: [s.value for s in r.secrets if s.kind == "format"] for r in rows}
    assert found[400] == [alone] and not any(found[i] for i in range(400))


def test_format_of_short_keys(spark):
    """Keys and words are made up; the keys have 12 characters."""
    key = lambda i: base64.b64encode(hashlib.md5(str(i).encode()).digest()).decode()[:12]
    words = [f"In{'terest' * (1 + i % 2)}ing notes of 2024-01-{10 + i % 20}, see page-{i} and state-wide." for i in range(200)]
    rows = find_secrets(make(spark, [*[f"token: {key(i)}" for i in range(200)], *words, f"use {key('another')} here"])).collect()
    found = {r.doc_id: [s.value for s in r.secrets if s.kind == "format"] for r in rows}
    assert found[400] == [key("another")] and not any(found[i] for i in range(400))


def test_users_columns_stay(spark):
    """Tables may have columns with any names."""
    line = "a line that all of the documents share"
    docs = make(spark, [f"{line}\nown text {i} of this document here" for i in range(6)])
    names = ["_id", "_key", "_source", "_keep", "keep", "spans", "_spans", "n_lines", "n_dropped", "n_words", "repeats_", "language", "_kept"]
    docs = docs.drop("n_words").withColumns({name: F.lit(name) for name in names}).withColumn("lang", F.lit("en"))
    mine = lambda df, names: {tuple(r) for r in df.select(*names).collect()} == {tuple(names)}
    shared = without_shared_lines(docs)
    assert shared.columns == docs.columns and mine(shared, names) and shared.filter(F.col("text").contains(line)).count() == 1
    assert mine(without_near_duplicates(docs), names) and mine(mixed_documents(docs), names)
    assert mine(with_known_language(docs, min_score=0), names)
    assert mine(without_spans(docs, repeated_spans(docs, 5)), [n for n in names if n != "n_words"])


def test_automaton_merges_and_generalises():
    automaton = infer([hashlib.md5(str(i).encode()).hexdigest() for i in range(300)])
    assert len(automaton.steps) < 60
    assert automaton.log_likelihood(hashlib.md5(b"new").hexdigest()) > automaton.log_likelihood("thisisanordinarywordofnoformat!!") + 20
