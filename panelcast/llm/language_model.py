"""Score documents with a language model: a causal self-attention model over subword ids, beside word frequencies.

Counts, the classes of ids and the attention weights are learned from every training document. The weights are fitted
in rounds: each task goes on from the common weights over its share of the texts, and the results are averaged.
A text's score is the sum over its ids, and one end, of the probability of the id's class
given up to 15 earlier ids and of the id's share of its class.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.attention import PROFILE, AttentionModel, Vocabulary, group_ids, profile_columns, windows
from panelcast.llm.records import encoder
from panelcast.llm.texts import slices

#: Shares of the training documents after each of which the tasks' weights are averaged.
ROUNDS = 8
#: Frequent words whose counts are sent to every task; counts of the others are joined.
FREQUENT_WORDS = 100_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
_BATCH = 1024
#: Weights are added up as whole multiples of this part, so that the order of the tasks makes no difference.
_PART = 2.0**-24


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (binary `word`, A-Z in lower case) occurs in the texts; the empty word stands for ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                found.update(text.encode().lower().split())
            found[b""] += part.num_rows
            if len(found) > COUNTED:
                yield _counts(found)
                found = Counter()
        yield _counts(found)

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})


def _encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Adds `ids` in the vocabulary's own width to the columns id and held_out."""
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = encoder(vocabulary).encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(ids, pa.binary())], names=["id", "held_out", "ids"])

    return docs.mapInArrow(run, f"id {kind}, held_out boolean, ids binary")


def _id_counts(encoded: DataFrame, width: str, size: int) -> np.ndarray:
    """Counts of every id, and of ends at the last place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for part in slices(batches, "ids"):
            total[:size] += np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), width), minlength=size)
            total[size] += part.num_rows
        yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(size + 1)
    # At most one row for each id of the vocabulary reaches the driver.
    for row in encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row["id"]] = row["n"]
    return out


def _sequences(ids: list[bytes], width: str, end: int) -> list[np.ndarray]:
    return [np.append(np.frombuffer(x, width).astype(np.int64), end) for x in ids]


def _profiles(encoded: DataFrame, width: str, size: int, columns: np.ndarray) -> np.ndarray:
    """How often an id of each column precedes each id or end, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1) * PROFILE, np.int64)
        for part in slices(batches, "ids", 1 << 20):
            ids = np.concatenate(_sequences(part.column("ids").to_pylist(), width, size))
            np.add.at(total, ids * PROFILE + columns[np.append(size, ids[:-1])], 1)
        cells = np.flatnonzero(total)
        for at in range(0, len(cells), 100_000):
            yield pa.RecordBatch.from_pydict({"cell": cells[at : at + 100_000], "n": total[cells[at : at + 100_000]]})

    # At most one row for each cell of the table reaches the driver.
    found = encoded.select("ids").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((size + 1) * PROFILE, np.float32)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size + 1, PROFILE)


def _fitted(encoded: DataFrame, width: str, size: int, groups: Vocabulary) -> AttentionModel:
    """The attention model after one pass over all texts."""
    model = AttentionModel()
    for turn in range(ROUNDS):

        def run(batches: Iterator[pa.RecordBatch], rate: float = 0.01 * (1 - 0.9 * turn / ROUNDS)) -> Iterator[pa.RecordBatch]:
            parts = (_sequences(x.column("ids").to_pylist(), width, size) for x in slices(batches, "ids", 1 << 20))
            steps = model.fit((windows(x, groups)[:2] for x in parts), rate=rate)
            if steps:
                values = np.concatenate([*(w.ravel() for w in model.weights.values()), np.ones(1)]).astype(float)
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "total": np.rint(values * steps / _PART).astype(np.int64)})

        share = encoded.where(F.pmod(F.xxhash64("id", "ids"), F.lit(ROUNDS)) == turn).select("ids")
        found = share.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        if found.num_rows:
            total = np.empty(found.num_rows)
            total[found["place"].to_numpy()] = found["total"].to_numpy()
            ends = np.cumsum([w.size for w in model.weights.values()])
            means = np.split((total / total[-1]).astype(np.float32), ends)
            model.weights = {k: x.reshape(w.shape) for (k, w), x in zip(model.weights.items(), means)}
    return model


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, learning from those for which `held_out` is false.

    Returns one row per identifier: the identifier, `held_out`, `n_tokens` (words and one end), `n_known` (of them
    seen in training), `train_tokens`, `base_score` (word frequencies with one added to each count) and `score`, both
    the base-10 logarithm of the text's probability. A null or empty text is an end alone. Repeated rows count once
    in the result. Identifiers must not be null.
    """
    given = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    tool = encoder(vocabulary)
    width, size = tool.kind, tool.tokenizer.get_vocab_size()

    counts = word_counts(given.where("not held_out")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {bytes(r["word"]): r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()}

    encoded = _encoded(given, vocabulary).checkpoint()
    training = encoded.where("not held_out")
    id_counts = _id_counts(training, width, size)
    groups = group_ids(id_counts, _profiles(training, width, size, profile_columns(id_counts)))
    model = _fitted(training, width, size, groups)
    id_counts += 0.1
    share = np.log10(id_counts / np.bincount(groups.classes, id_counts)[groups.classes])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = {w: math.log10(n + 1) for w, n in frequent.items()}
        for part in slices(batches):
            ids, rare, times, n_tokens, n_known, known = [], [], [], [], [], []
            for key, text in zip(part.column(0).to_pylist(), part.column("text").to_pylist()):
                tokens = text.encode().lower().split()
                tokens.append(b"")
                seen = [value[w] for w in tokens if w in value]
                rest = Counter([w for w in tokens if w not in value]) if len(seen) < len(tokens) else {}
                ids += [key] * (1 + len(rest))
                rare += [None, *rest]
                times += [0, *rest.values()]
                n_tokens += [len(tokens), *[0] * len(rest)]
                n_known += [len(seen), *[0] * len(rest)]
                known += [math.fsum(seen), *[0.0] * len(rest)]
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(ids, part.schema.field(0).type), "word": pa.array(rare, pa.binary()), "times": pa.array(times, pa.int64()),
                "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()), "known": pa.array(known, pa.float64()),
            })

    def attention(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", 1 << 20):
            texts = _sequences(part.column("ids").to_pylist(), width, size)
            seen, target, text = windows(texts, groups)
            each = [model.log_probabilities(seen[i : i + _BATCH], target[i : i + _BATCH]).sum(1) for i in range(0, len(seen), _BATCH)]
            score = np.bincount(text, np.concatenate(each), len(texts)) / math.log(10) + [share[x].sum() for x in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(score)], names=["id", "held_out", "score"])

    # The row without a word holds what the frequent words add; repeated rows of a document have several.
    parts = given.select("id", "text").mapInArrow(words, f"id {kind}, word binary, times long, n_tokens long, n_known long, known double")
    n = F.coalesce("n", F.lit(0))
    base = parts.join(counts, "word", "left").groupBy("id").agg(
        F.sum(F.when(F.col("word").isNull(), 1)).alias("copies"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("known") + F.col("times") * F.log10(n + 1)).alias("known"),
    )
    scored = encoded.select("id", "held_out", "ids").mapInArrow(attention, f"id {kind}, held_out boolean, score double")
    scored = scored.groupBy("id").agg(F.first("held_out").alias("held_out"), F.avg("score").alias("score"))
    return scored.join(base, "id").select(
        F.col("id").alias(id_col), "held_out",
        *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(total).cast("long").alias("train_tokens"),
        ((F.col("known") - F.col("n_tokens") * math.log10(total + distinct + 1)) / F.col("copies")).alias("base_score"),
        "score",
    )
