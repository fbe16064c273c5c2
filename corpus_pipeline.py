"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes (spark, docs, data_dir), works on all documents that its predecessor kept, and returns a
DataFrame. `run` writes every stage's result to the cluster's shared folder, so a lost executor or a restart costs
one stage at most. All but the last stage return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, decontaminate, near_duplicates, quality, secrets
from panelcast.llm.records import shared_folder
from panelcast.llm.texts import vocabulary_file


def _rows(docs: DataFrame) -> DataFrame:
    """Each whole row in one column beside its text, so that a judgement stays with its row whatever the identifier."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name in docs.columns:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the count limits and consist mostly of content lines; null and empty texts don't."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.fit_line_model(*quality.labelled_sample(docs, labels))
    return quality.verdicts(quality.assess(_rows(docs), model, id_col="row")).where("kept").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest identifier.

    Rows are told apart by a number of their own: identifiers may be null or shared by different texts.
    """
    path, number = shared_folder(spark, "numbered-documents"), _unused(docs, "row_number")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_duplicates.near_duplicate_groups(numbered, id_col=number).join(numbered.select(number, "doc_id"), number)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number))[number]
    kept = groups.groupBy("component_id").agg(first.alias(number)).select(number)
    return numbered.join(kept, number, "left_semi").drop(number)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages; the passages that the others hold are cut out.

    Null and empty texts stay as they are.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    passages = decontaminate.find_benchmark_passages(_rows(docs), benchmark, id_col="row")
    clean = decontaminate.remove_passages(decontaminate.contamination(passages).where("not contaminated"))
    text = F.when(F.size("spans") > 0, F.col("text")).otherwise(F.col("row.text"))
    return clean.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret; null and empty texts stay as they are."""
    found = _unused(docs, "secrets")
    return secrets.redact(secrets.find_secrets(docs, out=found), found=found)


def tokenization(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to; a null text becomes an empty one."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    decoded = bpe.encode(docs, ranks, decoded=True)
    return decoded.select("doc_id", "n_tokens", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret redaction", secret_redaction),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder and return the last one's result."""
    folder = shared_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
