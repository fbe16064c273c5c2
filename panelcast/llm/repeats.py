"""Removal of byte strings that repeat across documents.

Every window of `LENGTH` bytes is assigned to its anchor, the shorter string inside it with the least hash, so
equal windows have equal anchors wherever they stand. Neighbouring windows with one anchor form a segment.

Segments meet by their anchors, as digests: most repeated ones equal a segment of an earlier document and are settled
by that. Only where an anchor stands in different segments are their bytes compared, window by window, and only for the
first document of each. Where an anchor has very many windows, as a common phrase in ever new surroundings, they are
dealt by their own hashes instead.

Segments travel in packed columns, since there is one for about every 18 bytes of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import id_and_text, slices

LENGTH, ANCHOR = 50, 16
#: Bytes of text whose segments are compared together.
BUCKET_BYTES = 64 << 20
#: Windows of one anchor from which on they are no longer judged in one task.
CROWDED_WINDOWS = 100_000
#: A segment on its way to those with its anchor, and one whose windows are compared: by its bytes, or by a window's hash.
_SEGMENT = np.dtype([("anchor", "<u4"), ("digest", "<u8"), ("start", "<i8"), ("n", "u1")])
_COMPARED = np.dtype([("hash", "<u8"), ("start", "<i8"), ("n", "u1")])
#: What is known of a segment: an earlier document has all of it, or its windows must be compared, together or apart.
_REPEATED, _TOGETHER, _APART = range(3)
_ODD = np.random.default_rng(3).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _words(data: bytes) -> np.ndarray:
    """The eight bytes from each position as one number; the data must be at least eight long."""
    out = np.empty(len(data) - 7, "<u8")
    for i in range(min(8, len(out))):
        out[i::8] = np.frombuffer(data, "<u8", (len(data) - i) // 8, i)
    return out


def _mixed(parts: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(parts[0]), np.uint64)
    for part, odd in zip(parts, _ODD):
        out = (out ^ part) * odd
        out ^= out >> np.uint64(32)
    return out


def anchors(data: bytes) -> np.ndarray:
    """The anchor of each window of the data."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    word = _words(data)
    least = _mixed([word[: len(data) - ANCHOR + 1], word[8:]])
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least.view(np.int64)


def window_hashes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each window that starts at one of the places; `words` holds the eight bytes from each byte on."""
    return _mixed([words[at + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))
    return starts, np.append(starts[1:], len(values))[: len(starts)]


def _counted(n: np.ndarray) -> np.ndarray:
    """The numbers from 0 up to each n, end to end."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, and the place where each begins and the last one ends."""
    each = [t.encode() for t in texts.to_pylist()]
    return b"".join(each), np.cumsum([0, *map(len, each)])


def segments(data: bytes, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window, number of windows (up to `LENGTH`) and anchor of each segment of the joined texts."""
    values = anchors(data).view(np.uint64)
    beyond = np.maximum(begins[1:] - LENGTH + 1, begins[:-1])  # where windows would reach into the next text
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    edges = np.concatenate([begins[:-1], beyond])
    new[edges[edges < len(values)]] = True
    start = np.flatnonzero(new)
    n = np.diff(np.append(start, len(values)))
    text = np.searchsorted(begins, start, "right") - 1
    inside = start < beyond[text]
    text, start, n = text[inside], start[inside], n[inside]
    parts = -(-n // LENGTH)
    done = _counted(parts) * LENGTH
    text, start, n = np.repeat(text, parts), np.repeat(start, parts) + done, np.minimum(np.repeat(n, parts) - done, LENGTH)
    return text, start, n, values[start]


def _packed(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    out = np.zeros(len(columns["start"]), kind)
    for name, values in columns.items():
        out[name] = values
    return out


def _by_bucket(bucket: np.ndarray, ids: pa.Array, rows: np.ndarray, data: bytes = b"", at: np.ndarray | None = None) -> pa.RecordBatch:
    """One row for each bucket, by which the packed rows must be sorted, with the bytes of their windows from `at` on.

    First bytes of all rows come first, then second ones, and so on: those of one kind compress well.
    """
    starts, ends = _runs(bucket)
    packed = [np.ascontiguousarray(rows[a:b].view(np.uint8).reshape(b - a, -1).T).tobytes() for a, b in zip(starts, ends)]
    texts = [b""] * len(starts)
    if at is not None:
        size = np.where(rows["hash"] == 0, rows["n"].astype(np.int64) + LENGTH - 1, 0)
        joined = np.frombuffer(data, np.uint8)[np.repeat(at, size) + _counted(size)]
        ends_at = np.append(0, np.cumsum(size))
        texts = [joined[ends_at[a] : ends_at[b]].tobytes() for a, b in zip(starts, ends)]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts].astype(np.int64)), pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), ids), pa.array(packed, pa.binary()), pa.array(texts, pa.binary())],
        names=["bucket", "ids", "rows", "windows"],
    )


def _unpacked(kind: np.dtype, table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The identifiers of a bucket's rows, their ranks, and the rows."""
    ids = pa.chunked_array([c.flatten() for c in table["ids"].chunks], table.schema.field("ids").type.value_type).combine_chunks()
    each = [np.frombuffer(x, np.uint8).reshape(kind.itemsize, -1).T.copy().view(kind).ravel() for x in table["rows"].to_pylist()]
    return ids, pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64), np.concatenate(each)


def _places(start: np.ndarray, n: np.ndarray, kind: np.ndarray | int = _REPEATED, bucket: np.ndarray | int = 0) -> np.ndarray:
    """Segments as single numbers: 20 bits for the bucket, 34 for the start, 6 for the windows and 2 for what is known."""
    return ((bucket << 34 | start) << 6 | n) << 2 | kind


def _own(places: list[pa.Array], base: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, place in the joined texts, windows, kind and bucket of those segments that lie in the texts themselves."""
    text = np.concatenate([np.repeat(np.arange(len(p)), pc.fill_null(pc.list_value_length(p), 0).to_numpy(zero_copy_only=False)) for p in places])
    value = np.concatenate([p.flatten().to_numpy(zero_copy_only=False) for p in places]).astype(np.int64)
    start = (value >> 8 & (1 << 34) - 1) - base[text]
    inside = (start >= 0) & (start < np.diff(begins)[text])
    text, value, start = text[inside], value[inside], start[inside]
    return text, begins[text] + start, value >> 2 & 63, value & 3, value >> 42


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller identifier.

    Strings are judged on the whole input, and matches never cross documents. Returns one row per input row: the
    identifier, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and `kept` (binary, the remaining bytes).
    A null text counts as empty; texts under 50 bytes stay whole. Rows that share an identifier don't affect each
    other. A null identifier is smaller than none, and its row stays whole.
    """
    given = id_and_text(docs, id_col, text_col).toDF("id", "text")
    kind = given.schema["id"].dataType.simpleString()
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES + 1)
    crowded_windows = CROWDED_WINDOWS
    packed = f"bucket long, ids array<{kind}>, rows binary, windows binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, begins = _joined(part.column("text"))
            text, at, n, anchor = segments(data, begins)
            known = part.column("id").is_valid().to_numpy(zero_copy_only=False)[text]
            text, at, n, anchor = text[known], at[known], n[known], anchor[known]
            if len(at):
                words = _words(data)
                digest = _mixed([window_hashes(words, at), window_hashes(words, at + n - 1), n.astype(np.uint64)])
                start = at - begins[text] + part.column("base").to_numpy()[text]
                bucket = (anchor % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                rows = _packed(_SEGMENT, anchor=(anchor // np.uint64(buckets)).astype(np.uint32), digest=digest, start=start, n=n)
                yield _by_bucket(bucket[order], part.column("id").take(pa.array(text[order])), rows[order])

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        ids, rank, rows = _unpacked(_SEGMENT, table)
        order = np.argsort(rows["anchor"], kind="stable")
        begin, end = _runs(rows["anchor"][order])
        shared = np.minimum.reduceat(rank[order], begin) < np.maximum.reduceat(rank[order], begin)
        order = order[np.repeat(shared, end - begin)]
        order = order[np.lexsort((rank[order], rows["digest"][order], rows["anchor"][order]))]
        rows, rank = rows[order], rank[order]
        begin, end = _runs(rows[["anchor", "digest"]])  # equal segments, the first document's first
        first = rank[begin]
        place, bucket = np.zeros(0, np.int64), key[0].as_py()
        if len(rows):
            one, last = _runs(rows["anchor"][begin])
            differ = np.minimum.reduceat(first, one) < np.maximum.reduceat(first, one)
            crowded = np.add.reduceat(rows["n"][begin].astype(np.int64), one) > crowded_windows
            state = np.repeat(np.repeat(np.where(differ, np.where(crowded, _APART, _TOGETHER), -1), last - one), end - begin)
            state[rank > np.repeat(first, end - begin)] = _REPEATED
            wanted = state >= 0
            order, rows, state = order[wanted], rows[wanted], state[wanted]
            place = _places(rows["start"], rows["n"].astype(np.int64), state, np.where(state == _TOGETHER, bucket, 0))
        return pa.table({"id": ids.take(pa.array(order)), "place": pa.array(place)})

    def lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, begins = _joined(part.column("text"))
            base = part.column("base").to_numpy()
            text, at, n, state, bucket = _own([part.column("places")], base, begins)
            apart = np.repeat(np.flatnonzero(state == _APART), n[state == _APART])
            single = at[apart] + _counted(n[state == _APART])
            hashes = window_hashes(_words(data), single) | np.uint64(1) if len(single) else np.zeros(0, np.uint64)
            whole = np.flatnonzero(state == _TOGETHER)
            text, at = np.append(text[whole], text[apart]), np.append(at[whole], single)
            bucket = np.append(bucket[whole], (hashes >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
            if len(at):
                rows = _packed(
                    _COMPARED, hash=np.append(np.zeros(len(whole), np.uint64), hashes), start=at - begins[text] + base[text],
                    n=np.append(n[whole], np.ones(len(single), np.int64)),
                )
                order = np.argsort(bucket, kind="stable")
                yield _by_bucket(bucket[order], part.column("id").take(pa.array(text[order])), rows[order], data, at[order])

    def compare(table: pa.Table) -> pa.Table:
        ids, rank, rows = _unpacked(_COMPARED, table)
        n = rows["n"].astype(np.int64)
        of, hashes = np.repeat(np.arange(len(rows)), n), np.repeat(rows["hash"], n)
        data, whole = b"".join(table["windows"].to_pylist()), np.flatnonzero(rows["hash"] == 0)
        if len(whole):
            size = n[whole] + LENGTH - 1
            hashes[hashes == 0] = window_hashes(_words(data), np.repeat(np.cumsum(size) - size, n[whole]) + _counted(n[whole])) | np.uint64(1)
        order = np.argsort(hashes, kind="stable")
        begin, end = _runs(hashes[order])
        earlier = np.empty(len(order), bool)
        earlier[order] = np.repeat(np.minimum.reduceat(rank[of[order]], begin), end - begin) < rank[of[order]]
        begin, end = _runs(of * 2 + earlier)
        begin, end = begin[earlier[begin]], end[earlier[begin]]
        place = _places((rows["start"][of] + _counted(n))[begin], end - begin)
        return pa.table({"id": ids.take(pa.array(of[begin])), "place": pa.array(place)})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, begins = _joined(part.column("text"))
            _, at, n, state, _ = _own([part.column("places"), part.column("more")], part.column("base").to_numpy(), begins)
            at, n = at[state == _REPEATED], n[state == _REPEATED]
            change = np.bincount(at, minlength=len(data) + 1) - np.bincount(at + n + LENGTH - 1, minlength=len(data) + 1)
            removed = np.cumsum(change)[:-1] > 0
            first = removed & np.append(True, ~removed[:-1])[: len(removed)]
            first[begins[:-1][begins[:-1] < len(data)]] = removed[begins[:-1][begins[:-1] < len(data)]]
            gone, spans = (np.diff(np.append(0, np.cumsum(x))[begins]) for x in (removed, first))
            kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
            ends = np.append(0, np.cumsum(np.diff(begins) - gone)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *map(pa.array, (np.diff(begins), gone, spans)), pa.Array.from_buffers(pa.binary(), len(gone), [None, pa.py_buffer(ends), pa.py_buffer(kept)])],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    # Places count through all texts of an identifier. The texts are dealt once, in the same way for all three uses.
    before = Window.partitionBy("id").orderBy("text").rowsBetween(Window.unboundedPreceding, -1)
    texts = given.withColumn("base", F.coalesce(F.sum(F.octet_length("text").cast("long")).over(before), F.lit(0).cast("long")))
    met = texts.mapInArrow(cut, packed).groupBy("bucket").applyInArrow(meet, f"id {kind}, place long")
    texts = texts.join(met.groupBy("id").agg(F.collect_list("place").alias("places")), "id", "left")
    compared = texts.mapInArrow(lift, packed).groupBy("bucket").applyInArrow(compare, f"id {kind}, place long")
    texts = texts.join(compared.groupBy("id").agg(F.collect_list("place").alias("more")), "id", "left")
    return texts.mapInArrow(remove, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
