"""Groups of near duplicates, compared with all pairs of full sets."""

from __future__ import annotations

import random
import re

import numpy as np

from loanbook.llm import jobs
from loanbook.llm.components import connected_components
from loanbook.llm.near_duplicates import near_duplicate_groups, signatures, without_near_duplicates
from loanbook.sources.storage import ensure_checkpoint_dir

LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def expected(docs):
    """Rows (doc_id, set size, component, kept) by union-find over every pair."""
    sets = [shingles(t) for _, t in docs]
    parent = list(range(len(docs)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in holders[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= 75 * (len(s) + len(sets[j]) - common):
                parent[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        if doc_id is not None:
            least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted([(d, len(s), least.get(top(i)), d == least.get(top(i))) for i, ((d, _), s) in enumerate(zip(docs, sets, strict=True))], key=str)


def test_groups_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted((tuple(r) for r in jobs.near_duplicates(spark, folder).collect()), key=str) == expected(docs)


def test_chains_copies_and_odd_rows(spark):
    """Each text differs a little from the one before, so groups are chains."""
    dice = random.Random(3)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "Few words"), (904, "few  WORDS"), (905, "few"), (None, "few words"), (903, "Few words")]
    for group in range(6):
        words = [f"w{dice.randrange(5000)}" for _ in range(200)]
        for i in range(40):
            words = list(words)
            for _ in range(group):
                words[dice.randrange(200)] = f"n{dice.randrange(10**6)}"
            rows.append((group * 100 + i, " ".join(words)))
    dice.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    got = sorted((tuple(r) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == expected(rows)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {d for d, *_, kept in got if kept}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_without_ids_stays(spark):
    a, b = "some words that make up a text of their own", "quite another text with words that differ from it"
    rows = [(None, a), (None, a), (None, a.upper()), (None, b), (7, b), (None, ""), (None, None)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, (r.text or "").lower()) for r in left), key=str) == sorted([(None, a), (7, b), (None, ""), (None, "")], key=str)


def test_repeated_rows_are_compared_once(spark):
    """Two near duplicates and a long text, each row repeated, some without an id."""
    a = " ".join(f"w{i}" for i in range(200))
    long = " ".join(f"v{i * i}" for i in range(300_000))
    rows = [(5, a), (6, a + " end"), (None, a + " close"), (7, long), (8, "start " + long)]
    got = near_duplicate_groups(spark.createDataFrame(rows[:3] * 1500 + rows[3:] * 2, "doc_id long, text string"))
    assert {tuple(r): n for *r, n in got.groupBy(got.columns).count().collect()} == {
        (5, 196, 5, True): 1500,
        (6, 197, 5, False): 1500,
        (None, 197, 5, False): 1500,
        (7, 299_996, 7, True): 2,
        (8, 299_997, 7, False): 2,
    }


def test_signatures_estimate_similarity():
    dice = np.random.default_rng(1)
    values = dice.integers(0, 2**63, 1500).astype(np.uint64)
    both = np.concatenate([values[:1000], values[250:1250]])  # 750 of 1250 in common
    a, b = signatures(both, np.array([0, 1000]), 2000).T
    assert abs((a == b).mean() - 0.6) < 0.05


def test_components_of_paths_and_stars(spark):
    ensure_checkpoint_dir(spark)
    pairs = [(i, i + 1) for i in range(50)] + [(200, i) for i in range(100, 180)] + [(300, 300), (401, 400), (400, 401)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {i: 100 for i in [*range(101, 180), 200]} | {401: 400}
