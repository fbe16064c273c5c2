"""Queries that apply the corpus operators to the tables of a data folder and return digests of their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, decontaminate, filter_audit, html_text, language_id, language_model, licenses, near_duplicates, periodic, quality, records, repeats, secrets
from panelcast.llm.texts import vocabulary_file


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and return digests of both."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    decoded = bpe.encode(_table(spark, data_dir, "documents"), ranks, decoded=True)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids as binary records, read them back, and return their places and checksums."""
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    index = records.write_records(
        _table(spark, data_dir, "documents"), vocabulary, records.shared_folder(spark, "token-records")
    )
    return records.read_records(index, vocabulary).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence phrases, notices and texts in every document."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"), {**licenses.PHRASES, **licenses.TEMPLATES})
    base = F.filter("matches", lambda m: m["label"].isin(*licenses.PHRASES))
    starts = F.transform(base, lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(F.transform(base, lambda m: m["label"])).alias("base_labels"),
        _joined(F.col("matches.label")).alias("labels"),
        F.col("share").alias("score"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of every document repeats passages of the benchmark's items."""
    passages = decontaminate.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return decontaminate.contamination(passages).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by counts and by the share of content lines, learned from labelled documents."""
    docs = _table(spark, data_dir, "documents")
    model = quality.fit_line_model(*quality.labelled_sample(docs, _table(spark, data_dir, "labels")))
    return quality.verdicts(quality.assess(docs, model))


def near_duplicates_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word shingles; the first of each group is kept."""
    found = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document and return their places."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    general = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in secrets.RULES]))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[number(r.kind) for r in secrets.RULES], F.sha2(_spans(general), 256).alias("base_sha256"),
        _spans(F.col("secrets")).alias("spans"),
    )


def _spans(places: Column) -> Column:
    return F.array_join(F.transform(places, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, data_dir, "documents"), held_out, vocabulary_file("byte_bpe_50k.json"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long strings that an earlier document has, and return what remains of every document as a digest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for each source what five text filters remove in all their orders, and what good and toxic texts go with it."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = filter_audit.text_failures(_table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    filters = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "symbols", "copy"))))
    return filter_audit.audit(judged, filters, F.col("source"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document the number of its periodic runs, the run with most periods, and digests of all runs and of what stays."""
    found = periodic.find_runs(docs)
    # Exponents are compared as exact fractions: lengths over periods, multiplied crosswise.
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell the language of every document, having learned from four fifths of those with a known one."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.identify(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
