"""Languages are checked on documents that the network hasn't learned from."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.byte_gru import PIECE, Labeller, Layer, train
from loanbook.llm.language_id import learn_languages, predict_languages, with_known_language


def test_held_out_documents_of_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.languages(spark, folder).collect()
    assert len(rows) == len(lang) and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out and lang[r.doc_id]]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in held]) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_labels(spark):
    one, other = "le chat noir et la table ronde " * 9, "the black cat and a round table " * 9
    rows = [(i, one if i % 2 else other, "fr" if i % 2 else "en") for i in range(60)]
    rows += [(100, None, "en"), (101, "", None), (102, "12 + 3\n", "fr"), (None, other, None), (103, one * 2000, None), (103, one, None), (104, "z", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs)
    got = [(r.doc_id, r.language.lang, r.language.score) for r in predict_languages(docs, model).collect()]
    assert len(got) == len(rows) and [g[1] for g in got[60:66]] == ["und", "und", "und", "en", "fr", "fr"]
    assert all(g[1] == r[2] for g, r in zip(got[:60], rows, strict=False)) and got[60][2] == 0
    assert with_known_language(docs).count() == len(rows) - 3 and with_known_language(docs).columns == docs.columns
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.language.lang for r in predict_languages(unlabelled, learn_languages(unlabelled)).collect()} == {"und"}
    assert predict_languages(docs.limit(0), model).count() == 0


def test_short_texts_are_learned_from(spark):
    say = {"en": ["the cat and the hat", "a dog in the fog", "this is the house"], "fr": ["le chat et la souris", "une maison au bord", "je suis dans la rue"]}
    rows = [(i, say[x][i % 3], x) for i in range(200) for x in say]
    docs = spark.createDataFrame([(n, t, x) for n, (_, t, x) in enumerate(rows)], "doc_id long, text string, lang string")
    assert all(r.language.lang == r.lang for r in predict_languages(docs, learn_languages(docs)).collect())


def test_pooling_covers_every_byte():
    """As computed byte by byte, piece by piece."""
    model = train([b"ab" * 50, b"xyz" * 40], ["a", "x"], steps=3)
    texts = [b"", b"abx", b"ab" * 200 + b"z", b"q" * PIECE]
    got = model.pooled(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts]))
    for text, row in zip(texts, got, strict=True):
        total = np.zeros(2)
        for at in range(0, len(text), PIECE):
            piece = np.frombuffer(text[at : at + PIECE], np.uint8)[:, None]
            one_each = np.ones(len(piece), int)
            ahead, behind = model.forward.run(piece, one_each)[0], model.backward.run(piece[::-1], one_each)[0]
            total += model.probabilities(ahead[1:], behind[:0:-1]).sum(axis=(0, 2))
        assert np.allclose(row, total / max(1, len(text)), atol=1e-5)


def test_gradients_match_differences():
    dice = np.random.default_rng(0)
    layer = Layer(*(dice.normal(0, 0.5, s) for s in ((256, 24), (24, 8))))
    steps, wanted, reading = dice.integers(0, 5, (7, 3)), dice.normal(size=(7, 8, 3)), np.full(7, 3)
    loss = lambda: float((layer.run(steps, reading)[0][1:].astype(float) * wanted).sum())
    found = layer.gradients(steps, *layer.run(steps, reading, keep=True), wanted)
    for parameter, gradient in zip((layer.inputs, layer.weights), found, strict=True):
        for _ in range(5):
            at = tuple(dice.integers(0, n if n != 256 else 5) for n in parameter.shape)
            parameter[at] += 1e-2
            up = loss()
            parameter[at] -= 2e-2
            down = loss()
            parameter[at] += 1e-2
            assert abs((up - down) / 2e-2 - gradient[at]) < 1e-2 * max(1, abs(gradient[at]))


def test_labeller_is_reproducible():
    make = lambda: train([b"ab" * 50, b"xyz" * 40], ["a", "x"], steps=2)
    assert isinstance(make(), Labeller) and all(np.array_equal(a, b) for a, b in zip(make().parameters(), make().parameters(), strict=True))
