"""Near-duplicate detection by min-max hashing.

Every permutation of the shingle hashes gives two values, its minimum and its maximum, so a signature needs half
the hash evaluations. Bands of values put similar texts into common buckets. Links are confirmed on the full
shingle sets, and connected texts form a group.

Identical sets count as one text from the start. Most texts of a bucket then join one group by comparing each with a
single other, the most central one. What is left are texts outside their bucket's largest group. They are held
against all other members, but only pairs whose sets may be similar enough are passed on: the parities of a set's
hashes in 1,024 cells bound from below how many shingles two sets don't share. The bound rules out no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import id_and_text, slices

#: Bits of the 192 in two sketches that must agree before sets are compared. At similarity 0.8 they agree in 173
#: on average, and in fewer than this once in millions of pairs.
LEAST_EQUAL_BITS = 146
#: Two permutations give the four values of a band. A pair of similarity 0.8 misses all bands once in 300,000.
BANDS = 24
#: How often the texts of a bucket meet only its most central one before the outsiders meet all.
CENTRAL_ROUNDS = 2
#: Members of a bucket that one task compares with the outsiders.
BUCKET_PART = 2_000
_DRAW = np.random.default_rng(20)
_FACTOR, _SHIFT = (_DRAW.integers(0, 1 << 63, 2 * BANDS, dtype=np.uint64) for _ in range(2))
_FACTOR = _FACTOR * np.uint64(2) + np.uint64(1)
_PLACE = _DRAW.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of `size` words; of all its words if there are fewer."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed += each[k : k + n] * _PLACE[k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def extremes(values: np.ndarray) -> np.ndarray:
    """Minimum (row 0) and maximum (row 1) of the hashes under every permutation."""
    out = np.empty((2, 2 * BANDS), np.uint64)
    for i in range(2 * BANDS):
        ranked = values * _FACTOR[i] + _SHIFT[i]
        out[:, i] = ranked.min(), ranked.max()
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket key for each band: a hash of the minimum and maximum under two permutations."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for part in (signature[0, ::2], signature[1, ::2], signature[0, 1::2], signature[1, 1::2]):
        key = (key ^ part) * _PLACE[7]
        key ^= key >> np.uint64(31)
    return key.view(np.int64)


def sketch(signature: np.ndarray) -> np.ndarray:
    """Two hashed bits of each of the 96 signature values, as three integers."""
    mixed = (signature * _PLACE[9]) >> np.uint64(62)
    return np.packbits(np.stack([mixed & np.uint64(1), mixed >> np.uint64(1)]).astype(bool).ravel()).view(np.int64)


def parities(values: np.ndarray) -> np.ndarray:
    """Whether each of 1,024 cells holds an odd number of the hashes, as 16 integers.

    Two sets differ in at least as many hashes as their parities differ in cells.
    """
    cells = np.bincount(((values * _PLACE[5]) >> np.uint64(54)).astype(np.int64), minlength=1024)
    return np.packbits(cells.astype(np.uint8) & 1).view(np.int64)


def _signatures(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for part in slices(batches, text_col):
            sets = [shingles(t, size, hashes) for t in part.column(text_col).to_pylist()]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            signatures = [extremes(s) if len(s) else None for s in sets]
            bands = [None if s is None else band_keys(s) for s in signatures]
            sketches = [None if s is None else sketch(s) for s in signatures]
            parity = [parities(s) if len(s) else None for s in sets]
            lists = (pa.array(x, pa.list_(pa.int64())) for x in (bands, sketches, parity))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), *lists],
                names=["id", "n_shingles", "digest", "bands", "sketch", "parity"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"id {kind}, n_shingles long, digest binary, bands array<long>, sketch array<long>, parity array<long>")


def _sets(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for part in slices(batches, text_col):
            sets = [shingles(t, size, hashes).view(np.int64) for t in part.column(text_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "hashes"])

    kind = docs.schema[id_col].dataType.simpleString()
    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"id {kind}, hashes array<long>")


def _least_reachable(edges: DataFrame) -> DataFrame:
    """For each node of the edges (a, b), the least node of its component: (node, least)."""
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least")).checkpoint()
    while True:
        near = both.join(least, F.col("b") == F.col("node")).groupBy("a").agg(F.min("least").alias("near"))
        step = least.join(near, F.col("node") == F.col("a")).select("node", "least", F.least("least", "near").alias("new"))
        jump = step.select(F.col("node").alias("new"), F.col("new").alias("far"))
        step = step.join(jump, "new", "left").select("node", "least", F.least("new", "far").alias("new")).checkpoint()
        done = step.where("new <> least").isEmpty()
        least = step.select("node", F.col("new").alias("least"))
        if done:
            return least


def _differing(a: str, b: str, n: int) -> Column:
    """In how many bits two rows of `n` integer columns differ."""
    return sum((F.bit_count(F.col(f"{a}{i}").bitwiseXOR(F.col(f"{b}{i}"))) for i in range(n)), F.lit(0))


def _similar(percent: int) -> Column:
    """Whether a text and a pivot may be similar enough, by their numbers of shingles and their sketches."""
    sizes = 100 * F.least("n", "pivot_n") >= percent * F.greatest("n", "pivot_n")
    return sizes & (_differing("s", "p", 3) <= 192 - LEAST_EQUAL_BITS)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("hashes").alias(f"h{c}")) for c in "ab")
    common = F.size(F.array_intersect("ha", "hb"))
    alike = 100 * common >= percent * (F.size("ha") + F.size("hb") - common)
    return pairs.join(left, "a").join(right, "b").where(alike).select("a", "b").checkpoint()


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Give the texts (doc, group) of linked groups the least of their group names."""
    if links.isEmpty():
        return groups
    ga, gb = (groups.select(F.col("doc").alias(c), F.col("group").alias(f"g{c}")) for c in "ab")
    least = _least_reachable(links.join(ga, "a").join(gb, "b").select(F.col("ga").alias("a"), F.col("gb").alias("b")))
    renamed = least.select(F.col("node").alias("group"), "least")
    return groups.join(renamed, "group", "left").select("doc", F.coalesce("least", "group").alias("group")).checkpoint()


def _outsiders(members: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets that still hold several groups, and those of them outside their bucket's largest group.

    Both carry the bucket's number of members as `size`.
    """
    members = members.drop("group", "size").join(groups, "doc")
    counts = members.groupBy("bucket", "group").agg(F.count("*").alias("n_group"))
    largest = counts.groupBy("bucket").agg(
        F.max_by("group", F.struct("n_group", "group")).alias("largest"), F.sum("n_group").alias("size"), F.count("*").alias("n_groups")
    )
    left = members.join(largest.where("n_groups > 1"), "bucket").drop("n_groups").checkpoint()
    return left.drop("largest"), left.where("group <> largest").drop("largest")


def near_duplicate_groups(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose sets of `size`-word shingles have a Jaccard similarity of `percent` or more.

    Returns one row per input row: the identifier, `n_shingles`, and `component_id`, the smallest identifier that
    links reach. A text without words (or null) is linked with nothing. Identifiers must not be null; rows that
    share one count as one text by their least set. A-Z count as a-z.
    """
    spark = docs.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    signed = _signatures(docs, size, id_col, text_col).checkpoint()
    classes = signed.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("doc"), F.min_by(F.struct("bands", "sketch", "parity", "n_shingles"), "id").alias("own")
    )
    buckets = classes.select("doc", F.col("own.n_shingles").alias("n"), *[F.col("own.sketch")[i].alias(f"s{i}") for i in range(3)], F.explode("own.bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("doc").alias("x"), F.max("doc").alias("y")).where("x < y")
    # The most central text is that with most company: the original of many copies rather than one of the copies.
    members = buckets.join(shared.select("bucket"), "bucket").checkpoint()
    company = members.groupBy("bucket").agg(F.count("*").alias("members"))
    weight = members.join(company, "bucket").groupBy("doc").agg(F.sum("members").alias("weight"))
    members = members.join(weight, "doc").checkpoint()
    wanted = members.select(F.col("doc").alias(id_col)).distinct()
    sets = _sets(docs.join(wanted, id_col, "left_semi"), size, id_col, text_col).checkpoint()
    groups = members.select("doc", F.col("doc").alias("group")).distinct()

    outside = members = members.join(groups, "doc")
    for _ in range(CENTRAL_ROUNDS):
        own = F.struct("doc", "group", "weight", "n", *[f"s{i}" for i in range(3)])
        central = outside.groupBy("bucket").agg(F.max_by(own, F.struct("weight", "doc")).alias("p")).select(
            "bucket", F.col("p.doc").alias("pivot"), F.col("p.group").alias("pivot_group"), F.col("p.weight").alias("pivot_weight"),
            F.col("p.n").alias("pivot_n"), *[F.col(f"p.s{i}").alias(f"p{i}") for i in range(3)],
        )
        met = members.join(central, "bucket").where((F.col("group") != F.col("pivot_group")) & _similar(percent))
        pairs = met.groupBy(F.col("doc").alias("b")).agg(F.max_by("pivot", F.struct("pivot_weight", "pivot")).alias("a"))
        groups = _merge(groups, _links(pairs, sets, percent))
        members, outside = _outsiders(members, groups)

    if not outside.isEmpty():
        # A crowded bucket is dealt out in parts, and each of its outsiders goes to all of them.
        parts = F.floor(F.col("size") / BUCKET_PART)
        cells = classes.select("doc", *[F.col("own.parity")[i].alias(f"c{i}") for i in range(16)])
        outside = outside.join(cells, "doc").select(
            "bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts)).alias("part"), F.col("doc").alias("pivot"), F.col("group").alias("pivot_group"),
            F.col("n").alias("pivot_n"), *[F.col(f"s{i}").alias(f"p{i}") for i in range(3)], *[F.col(f"c{i}").alias(f"d{i}") for i in range(16)],
        )
        members = members.join(cells, "doc").withColumn("part", F.pmod(F.xxhash64("doc"), parts + 1))
        fits = (100 + percent) * _differing("c", "d", 16) <= (100 - percent) * (F.col("n") + F.col("pivot_n"))
        met = members.join(outside, ["bucket", "part"]).where((F.col("group") != F.col("pivot_group")) & _similar(percent) & fits)
        pairs = met.select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct()
        groups = _merge(groups, _links(pairs, sets, percent))

    found = signed.join(classes.select("digest", "doc"), "digest", "left").join(groups, "doc", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("group", "doc", "id").alias("component_id"))
