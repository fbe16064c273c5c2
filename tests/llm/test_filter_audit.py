"""The filter audit against a loop over all orders, on small rows with odd ones among them."""

from __future__ import annotations

import re
from itertools import permutations

from panelcast.llm import filter_audit, queries

PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    PROSE, PROSE, "too short", "", None, " \t", "again and " * 40, "LOUD " * 70, PROSE + " 5% off", "#", PROSE.upper(),
    "x\x0b" * 50, "é " * 55, PROSE, "too short",
]


def failed(i, texts):
    text = texts[i][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [
        len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        bool(re.search(r"[#$%&*|]", text)), any((t or "") == text and d < texts[i][0] for d, t, _ in texts),
    ]


def brute_force(texts, good, toxic):
    out = {}
    for part in {s or "" for _, _, s in texts}:
        own = [(failed(i, texts), d) for i, (d, _, s) in enumerate(texts) if (s or "") == part]
        removed_by = dict.fromkeys(range(5), 0)
        for order in permutations(range(5)):
            left = own
            for step, f in enumerate(order):
                gone = [x for x in left if x[0][f]]
                left = [x for x in left if not x[0][f]]
                removed_by[f] += len(gone)
                fails = sum(x[0][f] for x in own)
                only = sum(x[0][f] and sum(x[0]) == 1 for x in own)
                row = [len(left), len(gone), fails - len(gone), only, sum(d in good for _, d in gone), sum(d in toxic for _, d in gone)]
                out[part, "".join("ABCDE"[i] for i in order), step + 1] = (row, f)
        for key, value in out.items():
            if key[0] == part:
                out[key] = (*value[0], removed_by[value[1]])
    return out


def test_audit_equals_a_loop_over_all_orders(spark, tmp_path):
    texts = [(90 - i, t, (None, "web", "", "news")[i % 4]) for i, t in enumerate(TEXTS)]
    labels = [(90 - i, i % 2 if i % 5 else None, int(i % 3 == 0)) for i in range(0, len(TEXTS), 2)]
    spark.createDataFrame(texts, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = queries.filter_interactions(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert rows == brute_force(texts, good, toxic) and len(rows) == 3 * 600


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, source string, words string, digest string, first int, id int"
    assert filter_audit.text_failures(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a", None, "", "", 0, 0), (1, "a", "s", "", "", 0, 0), (None, "a", "s", "", "", 0, 0), (2, "a", "s", "", "", 0, 0)]
    judged = filter_audit.text_failures(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["copy"]) for r in judged) == [(0, False), (1, False), (1, False), (2, True)]
