"""Language identification with n-gram filters that answer for all languages at once.

Every n-gram belongs to the languages in which it is about as common as anywhere. A bit-sliced Bloom filter keeps these
sets: a slot holds one bit for each language, and the AND of an n-gram's slots is the set of its languages. A text goes
to the language with most of its n-grams, after the hits that the filter's false positives explain are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import id_and_text, slices
from panelcast.session import stable

SIZES = (2, 3, 4)
#: An n-gram belongs to a language if it makes up this share of the language's n-grams, which bounds the filter, and if
#: its share is at least `NEAR` of that in the language where it is most common.
LEAST_SHARE, NEAR = 1e-5, 0.5
HASHES, SLOTS_PER_GRAM = 4, 16
UNKNOWN = "und"
BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _parts(text: str) -> Iterator[str]:
    """The text in blocks that end before a space, so that no n-gram is cut."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def _grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the n-grams of every text, and the number of the text of each, for one size after the other.

    N-grams consist of letters in lower case; the first or last character may be a word's border.
    """
    block: list[str] = []
    owner: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        for part in _parts(text):
            if size and size + len(part) > BLOCK:
                yield from _hashed(block, owner)
                block, owner, size = [], [], 0
            block.append(part.lower())
            owner.append(i)
            size += len(part)
    if block:
        yield from _hashed(block, owner)


def _hashed(block: list[str], owner: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    points = np.frombuffer(f" {' '.join(block)} ".encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 32).astype(np.uint64)
    text = np.repeat(np.array(owner, np.int32), [len(t) + 1 for t in block])
    for n in SIZES:
        last = len(points) - n + 1
        inner = np.logical_and.reduce([letter[k : k + last] for k in range(1, n - 1)]) if n > 2 else letter[:last] | letter[1:]
        code = np.full(last, n, np.uint64)
        for k in range(n):
            code = code * np.uint64(0x1F3D5B79A7C4E2F1) + points[k : k + last]
        code = code[inner]
        code ^= code >> np.uint64(31)
        code *= np.uint64(0x9E3779B97F4A7C15)
        yield code ^ (code >> np.uint64(32)), text[:last][inner] if last <= len(text) else np.append(text, text[-1:])[:last][inner]


@dataclass(frozen=True)
class LanguageFilter:
    """The languages, the more common first, and for each slot the bits of the languages with an n-gram there."""

    languages: list[str]
    slots: np.ndarray

    @staticmethod
    def build(languages: list[str], grams: np.ndarray, language: np.ndarray) -> LanguageFilter:
        most = int(np.bincount(language, minlength=1).max()) if len(language) else 0
        slots = np.zeros((-(-len(languages) // 64), 1 << max(10, (SLOTS_PER_GRAM * most - 1).bit_length())), np.uint64)
        for i in range(len(languages)):
            for at in _places(grams[language == i], slots.shape[1]):
                slots[i // 64, at] |= np.uint64(1 << i % 64)
        return LanguageFilter(languages, slots)

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text and language the share of the text's n-grams that the language has, without false positives."""
        hits = np.zeros((len(self.languages), len(texts)))
        total = np.zeros(len(texts))
        for code, text in _grams(texts):
            total += np.bincount(text, minlength=len(texts))
            for word, bits in enumerate(self.slots):
                sets = np.bitwise_and.reduce([bits[at] for at in _places(code, len(bits))])
                for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                    hits[i] += np.bincount(text[(sets >> np.uint64(i % 64)) & np.uint64(1) > 0], minlength=len(texts))
        false = self._false_positives[:, None]
        return np.clip((hits / np.maximum(total, 1) - false) / (1 - false), 0, 1).T

    @property
    def _false_positives(self) -> np.ndarray:
        full = [np.mean((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))]
        return np.minimum(np.array(full, float) ** HASHES, 0.99)


def _places(codes: np.ndarray, slots: int) -> list[np.ndarray]:
    step = (codes >> np.uint64(40)) | np.uint64(1)
    return [((codes + np.uint64(k) * step) & np.uint64(slots - 1)).astype(np.int64) for k in range(HASHES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams, added up over a few blocks at a time."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for name, counted in held.items():
            codes, place = np.unique(np.concatenate([c for c, _ in counted]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in counted])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes)), pa.array(codes.view(np.int64)), pa.array(n)], names=["language", "gram", "n"])
        held.clear()

    for part in slices(batches, "text"):
        names = part.column("language").to_pylist()
        texts = part.column("text").to_pylist()
        for name in dict.fromkeys(names):
            for code, _ in _grams([t for t, own in zip(texts, names) if own == name]):
                held.setdefault(name, []).append(np.unique(code, return_counts=True))
                size += len(held[name][-1][0])
        if size > 2_000_000:
            yield from flush()
            size = 0
    yield from flush()


def learn(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageFilter:
    """Learn from every row that has a language. Null texts count as empty; without rows no language is known.

    The driver gets at most `1 / LEAST_SHARE` n-grams for each language and size.
    """
    known = labelled.where(F.col(language_col).isNotNull()).select(F.col(language_col).alias("language"), F.coalesce(text_col, F.lit("")).alias("text"))
    counts = stable(known.mapInArrow(_count_grams, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n")))
    rows = known.groupBy("language").count().orderBy(F.desc("count"), "language").collect()
    languages = [r["language"] for r in rows]
    total = counts.groupBy("language").agg(F.sum("n").alias("total"))  # one row for each language
    share = counts.join(F.broadcast(total), "language").select("language", "gram", (F.col("n") / F.col("total")).alias("share"))
    common = share.where(F.col("share") >= LEAST_SHARE)
    best = F.max("share").over(Window.partitionBy("gram"))
    own = common.withColumn("best", best).where(F.col("share") >= NEAR * F.col("best")).select("language", "gram").toPandas()
    number = {name: i for i, name in enumerate(languages)}
    return LanguageFilter.build(languages, own["gram"].to_numpy(np.int64).view(np.uint64), own["language"].map(number).to_numpy(np.int64))


def identify(docs: DataFrame, known: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text, and the share of its n-grams that the language has.

    Returns one row per input row: the identifier, `language` and `score`. A null text, or one without a letter, is
    `und` with score 0, as is every text when no language is known. Equal languages: the more common one in training.
    Repeated rows stay, other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sent.value.languages
        for part in slices(batches, text_col):
            texts = part.column(text_col).to_pylist()
            shares = sent.value.shares(texts) if names else np.zeros((len(texts), 1))
            best = shares.argmax(1)
            told = [bool(names) and any(map(str.isalpha, t)) for t in texts]
            language = [names[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), told)]
            score = np.where(told, shares[np.arange(len(texts)), best], 0.0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(language, pa.string()), pa.array(score, pa.float64())], names=[id_col, "language", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, language string, score double")
