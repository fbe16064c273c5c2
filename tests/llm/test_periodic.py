"""Periodic runs against brute force, on random sequences with few symbols and on small odd texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from panelcast.llm import periodic, queries


def brute_lyndon(s):
    def is_lyndon(w):
        return all(w < w[i:] for i in range(1, len(w)))

    return [max(n for n in range(1, len(s) - i + 1) if is_lyndon(s[i : i + n])) for i in range(len(s))]


def brute_runs(s, least, times):
    found = {}
    for p in range(1, len(s) // times + 1):
        i = 0
        while i + p < len(s):
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            if j + p - i >= max(least, times * p):
                found.setdefault((i, j + p - i), p)  # the smallest period comes first
            i = j + 1
    return sorted(((i, n, p) for (i, n), p in found.items()), key=lambda r: (r[0], r[2]))


def sequences(seed, count, longest):
    rng = random.Random(seed)
    for _ in range(count):
        parts = []
        while len(parts) < rng.randrange(1, longest):
            root = [rng.randrange(3) for _ in range(rng.randrange(1, 9))]
            parts += root * rng.randrange(1, 7)
        yield parts


def test_grouping_gives_the_lyndon_words():
    for s in sequences(1, 300, 24):
        assert periodic.lyndon_lengths(s) == brute_lyndon(s)
    assert periodic.lyndon_lengths([]) == []


def test_all_runs_are_found():
    for s in sequences(2, 400, 60):
        words = [b"w%d" % x for x in s]
        for least, times in ((24, 3), (6, 3), (4, 2)):
            assert periodic.word_runs(words, least, times) == brute_runs(s, least, times)
            assert sorted(periodic.sequence_runs(np.array(s), least, times)) == sorted(brute_runs(s, least, times))


def test_digests_of_odd_texts(spark):
    loop = " ".join(["spam", "and", "eggs"] * 10)
    texts = [None, "", " \n ", "one two", loop, "x " + loop + "\tend", "no " * 23, "no " * 24, "a\xa0b " * 30, "long" * 5000 + " é" * 100]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, best int")
    found = {r["doc_id"]: r for r in queries.run_digests(docs).collect()}
    assert found[5].asDict() | {"runs_sha256": "", "collapsed_sha256": ""} == {
        "doc_id": 5, "n_runs": 1, "start": 1, "length": 30, "period": 3, "exponent_milli": 10000, "runs_sha256": "", "collapsed_sha256": ""
    }
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words, 24, 3)
        dropped = {j for s, n, p in runs for j in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2])) if runs else (None,) * 3
        assert tuple(found[i])[1:5] == (len(runs), *best)
        assert found[i]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert found[i]["collapsed_sha256"] == hashlib.sha256(b" ".join(w for j, w in enumerate(words) if j not in dropped)).hexdigest()
    assert queries.run_digests(docs.limit(0)).count() == 0
