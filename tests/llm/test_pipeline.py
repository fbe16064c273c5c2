"""The corpus pipeline's stages on rows without identifiers and with shared ones."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def text(topic: str, changed: str = "") -> str:
    return " ".join([*(f"{topic}{i}" for i in range(60)), changed]).strip()


def kept(df):
    return sorted(r["text"] for r in df.collect())


def test_only_near_copies_are_removed_whatever_the_identifiers(spark):
    different = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (8, text("e"))]
    copies = [(None, text("a", "more")), (9, text("c", "more")), (7, text("e")), (None, text("e"))]
    found = corpus_pipeline.near_dedup(spark, spark.createDataFrame(different + copies, SCHEMA), "")
    assert found.columns == ["doc_id", "text"]
    assert [t.split()[0] for t in kept(found)] == ["a0", "b0", "c0", "d0", "e0"]
    assert found.where("doc_id = 7").count() == 3


def test_contaminated_rows_go_and_others_with_their_identifier_stay(spark, tmp_path):
    spark.createDataFrame([(1, text("q"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, text("a")), (None, text("q")), (7, text("q")), (7, text("b"))], SCHEMA)
    assert kept(corpus_pipeline.benchmark_decontamination(spark, docs, str(tmp_path))) == [text("a"), text("b")]


def test_short_passages_are_cut_out_of_long_documents(spark, tmp_path):
    spark.createDataFrame([(1, text("q"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    passage = "Q7, q8 (q9) q10 q11 q12 q13 q14 q15 q16 q17 q18 q19!"
    own = " ".join(f"é{i}" for i in range(400))
    rows = [(1, f"{own} {passage} the end", 5), (2, f"- {passage}\n{own}", 5), (3, f"{own} q1 q2 q3", 5), (4, None, 5), (5, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = corpus_pipeline.benchmark_decontamination(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {1: f"{own} the end", 2: f"- {own}", 3: f"{own} q1 q2 q3", 4: None, 5: ""}


def test_columns_named_like_the_stages_own_ones_stay(spark):
    key = "AKIA" + "A1B2" * 4  # made up for the test
    docs = spark.createDataFrame([(1, f"{text('a')} {key}", "mine", 7), (2, None, "too", 8)], "doc_id long, text string, secrets string, row_number int")
    clean = corpus_pipeline.secret_redaction(spark, corpus_pipeline.near_dedup(spark, docs, ""), "")
    assert clean.columns == docs.columns
    assert [tuple(r) for r in clean.orderBy("doc_id").collect()] == [(1, f"{text('a')} [secret]", "mine", 7), (2, None, "too", 8)]
