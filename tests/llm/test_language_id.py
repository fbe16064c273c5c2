"""Language identification: the filter against exact sets, held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from panelcast.llm import language_id

# Made-up syllables stand for three languages.
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "sch ür ent ach ka", "cc": "да не ви ст ро"}


def sentence(language, rng, words=12):
    parts = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(words))


def test_filter_holds_every_ngram_of_each_language():
    rng = np.random.default_rng(0)
    grams, owner = rng.integers(0, 2**63, 3000).astype(np.uint64), np.arange(3000) % 70
    known = language_id.LanguageFilter.build([f"l{i}" for i in range(70)], grams, owner)
    for i in (0, 63, 64, 69):
        held = np.bitwise_and.reduce([known.slots[i // 64, at] for at in language_id._places(grams, known.slots.shape[1])])
        inside = (held >> np.uint64(i % 64)) & np.uint64(1) > 0
        assert inside[owner == i].all() and inside.mean() < 0.05


def test_ngrams_of_long_texts_are_not_cut(monkeypatch):
    text = "Ünder one two three four five " * 20
    whole = sorted(np.concatenate([c for c, _ in language_id._grams([text, "", "x1y"])]).tolist())
    monkeypatch.setattr(language_id, "BLOCK", 40)
    assert sorted(np.concatenate([c for c, _ in language_id._grams([text, "", "x1y"])]).tolist()) == whole


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    known = [(sentence(name, rng), name, "clash", 1.0) for name in SYLLABLES for _ in range(40)]
    schema = "text string, lang string, language string, score double"
    model = language_id.learn(spark.createDataFrame([*known, (None, "aa", "", 0.0), ("", "bb", "", 0.0), ("x", None, "", 0.0)], schema))
    assert sorted(model.languages) == ["aa", "bb", "cc"]
    new = [(name, sentence(name, rng)) for name in SYLLABLES for _ in range(30)]
    odd = [("und", None), ("und", ""), ("und", "12 !? ²"), ("cc", "ДАНЕВИ " * 50_000)]
    docs = spark.createDataFrame([(i, t, "clash", 0.5) for i, (_, t) in enumerate([*new, *odd])], "doc_id int, text string, language string, score double")
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i]["language"] == name and 0 <= found[i]["score"] <= 1 for i, (name, _) in enumerate([*new, *odd]))
    assert language_id.identify(docs.limit(0), model).count() == 0
    nothing = language_id.learn(spark.createDataFrame([], schema))
    assert {r["language"] for r in language_id.identify(docs, nothing).collect()} == {"und"}
