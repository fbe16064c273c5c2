"""Groups of near duplicates against a comparison of all pairs."""

import random

import numpy as np
import pytest

from panelcast.llm import near_duplicates


def clusters(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts: originals with copies changed a little or just too much, and copies of copies."""
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", "  ", "one", "One", "one two"]
    for _ in range(4):
        family = [[f"w{draw.randrange(10**6)}" for _ in range(150)]]
        for _ in range(40):
            words = list(draw.choice(family[:6]))
            for _ in range(draw.randrange(12)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
            family.append(words[: draw.choice([150, 150, 130])])
        texts += [" ".join(words) for words in family]
    draw.shuffle(texts)
    return list(enumerate(texts))


def all_pairs(rows: list[tuple[int, str | None]], size: int) -> dict[int, int]:
    """The least identifier that links reach from each text."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        k = min(size, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


@pytest.mark.parametrize("part", [2_000, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "BUCKET_PART", part)
    rows = clusters(part)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == all_pairs(rows, 4)


def test_parities_bound_the_difference():
    draw = np.random.default_rng(1)
    for shared, own in [(0, 1), (300, 40), (5000, 900)]:
        a, b = (draw.integers(0, 1 << 63, own, dtype=np.uint64) for _ in range(2))
        both = draw.integers(0, 1 << 63, shared, dtype=np.uint64)
        pa, pb = (near_duplicates.parities(np.concatenate([both, x])) for x in (a, b))
        assert sum(int(x).bit_count() for x in (pa ^ pb).view(np.uint64)) <= 2 * own
