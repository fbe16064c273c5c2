"""Quality rules: count-based limits and a line labeller.

A linear-chain conditional random field labels every line of a text as content or boilerplate; Viterbi decoding
finds the likeliest sequence, and the share of text in content lines decides whether the text is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import id_and_text, slices

SYMBOLS = "#*$%&|<>"
#: Labelled documents that the labeller is fitted on, and lines in one training sequence.
SAMPLE_ROWS, SEQUENCE = 1_000, 64
#: Content share that a text needs.
MIN_CONTENT = 0.5
_SENTENCE_END = re.compile(r"[.!?:;…\"'”»)]$")
FEATURES = 9


def counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, and words in repeated five-word windows."""
    words = text.encode().split()
    space = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 5 - max(i, covered)
                covered = i + 5
    return len(words), len(text) - space, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that has a word, and the number of characters of each."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(words)
        rows.append((
            1.0, min(n, 50) / 50, min(len(line) / n, 30) / 10, min(1.0, sum(map(line.count, "#*$%&<>")) / n),
            min(1.0, line.count("|") / n), 1 - len(set(words)) / n, line in seen,
            min(1.0, sum(map(line.count, "0123456789")) / n / 5), _SENTENCE_END.search(words[-1]) is not None,
        ))
        sizes.append(len(line))
        seen.add(line)
    return np.array(rows, float).reshape(-1, FEATURES), np.array(sizes, int)


@dataclass(frozen=True)
class LineModel:
    """Weights of the labels' features (features x 2) and of label changes (2 x 2); label 1 is content."""

    emit: np.ndarray
    change: np.ndarray

    def label(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each sequence, by Viterbi decoding of all of them side by side."""
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        length = np.array([len(sequences[i]) for i in order])
        if not len(length) or not length[0]:
            return [np.zeros(0, int) for _ in sequences]
        first = np.cumsum(length) - length
        scores = np.concatenate([sequences[i] for i in order]) @ self.emit
        back = np.zeros(scores.shape, int)
        best = np.zeros((len(order), 2))
        for t in range(length[0]):
            n = np.searchsorted(-length, -t, side="left")  # sequences longer than t
            at = first[:n] + t
            if t:
                paths = best[:n, :, None] + self.change
                back[at] = paths.argmax(1)
                best[:n] = paths.max(1)
            best[:n] += scores[at]
        labels = np.zeros(len(scores), int)
        last = best.argmax(1)
        for t in range(length[0] - 1, -1, -1):
            n = np.searchsorted(-length, -t, side="left")
            at = first[:n] + t
            labels[at] = last[:n]
            last[:n] = back[at, last[:n]]
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        for i, a, n in zip(order, first, length):
            out[i] = labels[a : a + n]
        return out


def fit_line_model(texts: list[str], good: list[int], steps: int = 150, penalty: float = 1e-3) -> LineModel:
    """Fit the labeller by gradient ascent on the likelihood; a text's lines take its label.

    With no text, or texts of one label only, the model labels every line as content.
    """
    sequences, labels = [], []
    for text, label in zip(texts, good):
        rows, _ = line_features(text)
        for i in range(0, len(rows), SEQUENCE):
            sequences.append(rows[i : i + SEQUENCE])
            labels.append(label)
    if len(set(labels)) < 2:
        emit = np.zeros((FEATURES, 2))
        emit[0, 1] = 1.0
        return LineModel(emit, np.zeros((2, 2)))
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    y = np.array(labels)[order]
    length = np.array([len(sequences[i]) for i in order])
    x = np.zeros((len(order), length[0], FEATURES))
    for row, i in enumerate(order):
        x[row, : length[row]] = sequences[i]
    live = np.arange(length[0]) < length[:, None]
    # Both labels count alike, whatever their share of the sample.
    weight = (len(y) / (2 * np.bincount(y, minlength=2)))[y] / length.sum()
    theta = np.zeros(FEATURES * 2 + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    truth = np.eye(2)[y]
    for step in range(1, steps + 1):
        emit, change = theta[:-4].reshape(FEATURES, 2), theta[-4:].reshape(2, 2)
        single, pair = _marginals(x @ emit, change, live)
        wanted = np.where(live[..., None], truth[:, None], 0.0)
        pairs = truth[:, :, None] * truth[:, None, :] * (length - 1)[:, None, None]
        grad = np.concatenate([
            np.einsum("n,ntf,ntk->fk", weight, x, wanted - single, optimize=True).ravel(),
            np.einsum("n,nij->ij", weight, pairs - pair).ravel(),
        ]) - penalty * theta
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-4].reshape(FEATURES, 2), theta[-4:].reshape(2, 2))


def _marginals(scores: np.ndarray, change: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each line, and expected label changes of each sequence (forward-backward)."""
    emit = np.exp(scores - scores.max(-1, keepdims=True))
    step = np.exp(change - change.max())
    ahead, behind = np.zeros_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(-1, keepdims=True)
    for t in range(1, emit.shape[1]):
        now = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] = now / now.sum(-1, keepdims=True)
    pair = np.zeros((len(emit), 2, 2))
    for t in range(emit.shape[1] - 2, -1, -1):
        on = live[:, t + 1, None]
        later = emit[:, t + 1] * behind[:, t + 1]
        joint = ahead[:, t, :, None] * step * later[:, None, :]
        pair += np.where(on[..., None], joint / joint.sum((1, 2), keepdims=True), 0.0)
        now = later @ step.T
        behind[:, t] = np.where(on, now / now.sum(-1, keepdims=True), 1.0)
    single = ahead * behind
    return np.where(live[..., None], single / single.sum(-1, keepdims=True), 0.0), pair


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str], list[int]]:
    """Texts and 0/1 qualities of at most `rows` labelled documents, chosen by a hash of their identifiers."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    found = id_and_text(docs).join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "quality", "text").limit(rows).collect()
    return [r["text"] for r in found], [r["quality"] for r in found]


def assess(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count and label the lines of every whole text.

    Returns one row per input row: the identifier, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, and `content_share` (characters in content lines; 0 for a text without words).
    Null counts as empty. Repeated rows stay; other columns are left out.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            texts = part.column(text_col).to_pylist()
            lines = [line_features(t) for t in texts]
            labels = model.label([rows for rows, _ in lines])
            share = [float(size @ label / size.sum()) if len(size) else 0.0 for (_, size), label in zip(lines, labels)]
            columns = [pa.array(c, pa.int64()) for c in zip(*map(counts, texts))]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(share, pa.float64())], names=[id_col, *names, "content_share"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {', '.join(f'{n} long' for n in names)}, content_share double"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)


def verdicts(assessed: DataFrame, min_content: float = MIN_CONTENT) -> DataFrame:
    """Add `base_failed` (under ten words, or over a fifth of them repeated) and `kept`."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return assessed.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= min_content))
