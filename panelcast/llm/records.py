"""Token sequences as length-delimited binary records, with an offset index for shuffled reads.

A record is: payload length (8 bytes), masked checksum of the length (4), payload, masked checksum of the
payload (4), all little-endian. The payload holds the ids as unsigned 16-bit integers where the vocabulary
allows it, else 32-bit. Checksums are CRC-32, rotated and shifted so that records may hold checksummed data.

Each write attempt has a file of its own. The index (Parquet) names only the files of attempts that Spark
accepted, so repeated or failed tasks leave nothing that a reader would see.
"""

from __future__ import annotations

import functools
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.bpe import SPLIT_PATTERN
from panelcast.llm.texts import id_and_text, pieces, slices

REMEMBERED, LONG, BATCH = 1_000_000, 100, 100


def masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(payload: bytes) -> bytes:
    """One record around a payload."""
    length = len(payload).to_bytes(8, "little")
    return length + masked_crc(length) + payload + masked_crc(payload)


def payload_at(data: bytes, at: int) -> bytes:
    """The payload of the record at an offset; raises ValueError if a checksum doesn't fit."""
    end = at + 12 + int.from_bytes(data[at : at + 8], "little")
    payload = data[at + 12 : end]
    if data[at + 8 : at + 12] != masked_crc(data[at : at + 8]) or data[end : end + 4] != masked_crc(payload):
        raise ValueError(f"damaged record at offset {at}")
    return payload


class Encoder:
    """A `tokenizers` vocabulary that remembers the ids of words it has seen, within a bound."""

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.line_end = self._ids("\n")
        self.known: dict[str, bytes] = {}
        pre = json.loads(vocabulary).get("pre_tokenizer") or {}
        standard = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        self.split = regex.compile(SPLIT_PATTERN) if standard else None

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.kind).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add new words. Those of several parts, such as a word and its comma, are put together from the parts.

        Parts follow the vocabulary's split pattern. Beyond Cyrillic, libraries may know different letters, so such
        words are encoded whole.
        """
        known, plain, cut = self.known, [], {}
        for word in words:
            if word.isalpha() or word[0] == " " and word[1:].isalpha():
                plain.append(word)
            elif self.split and len(word) <= LONG and max(word) < "\u0500" and len(parts := self.split.findall(word)) > 1:
                cut[word] = parts
            else:
                known[word] = self._ids(word)
        if cut:
            self._learn({p for parts in cut.values() for p in parts if p not in known and p not in words})
        self._learn_joined(plain)
        for word, parts in cut.items():
            known[word] = b"".join([known[p] for p in parts])

    def _learn_joined(self, words: list[str]) -> None:
        """Words of letters, with or without a space before them, are encoded one to a line and cut at the line ends."""
        size, end = np.dtype(self.kind).itemsize, np.frombuffer(self.line_end, self.kind)[0]
        for i in range(0, len(words), BATCH):
            ids = self._ids("\n".join(part := words[i : i + BATCH]))
            at = 0
            for word, stop in zip(part, [*(np.flatnonzero(np.frombuffer(ids, self.kind) == end) * size).tolist(), len(ids)], strict=True):
                self.known[word] = ids[at:stop]
                at = stop + size

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each whole text, without special tokens."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        cut = [pieces(t) for t in texts]
        new = {p for parts in cut for p in parts if p not in known}
        self._learn(new)
        out = [b"".join([known[p] for p in parts]) for parts in cut]
        for word in [w for w in new if len(w) > LONG]:
            del known[word]
        return out


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each worker process and vocabulary."""
    return Encoder(vocabulary)


def write_records(
    docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write each whole text's ids and `end_id` as a record, in ascending order of the identifier.

    Returns the index, also written to `folder`/index: identifier, file, offset (of the record in its file),
    n_tokens, and start (tokens of all records before it). A null or empty text has only the end id. Rows
    with equal identifiers stay, in any order among themselves.
    """
    attempt_root = f"{folder}/records-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(attempt_root)
        store.create_dir(path)
        name, at, out = f"{uuid.uuid4().hex}.bin", 0, None
        tool = encoder(vocabulary)
        end, size = np.array([end_id], tool.kind).tobytes(), np.dtype(tool.kind).itemsize
        try:
            for part in slices(batches, text_col):
                out = out or store.open_output_stream(f"{path}/{name}")
                records = [frame(ids + end) for ids in tool.encode(part.column(text_col).to_pylist())]
                out.write(b"".join(records))
                length = np.array([len(r) for r in records])
                yield pa.RecordBatch.from_pydict({
                    id_col: part.column(0), "file": [f"{attempt_root}/{name}"] * len(records),
                    "offset": at + np.cumsum(length) - length, "n_tokens": (length - 16) // size,
                })
                at += int(length.sum())
        finally:
            if out:
                out.close()

    kind = docs.schema[id_col].dataType.simpleString()
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    rows = ordered.mapInArrow(write, f"`{id_col}` {kind}, file string, offset long, n_tokens long")
    index = f"{folder}/index-{uuid.uuid4().hex}"
    rows.write.parquet(index)
    rows = docs.sparkSession.read.parquet(index)
    # One row per file: their number is that of the write tasks, not of the records.
    files = rows.groupBy("file").agg(F.min(id_col).alias("first"), F.sum("n_tokens").alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("first", "n")) - F.col("n")).alias("before"))
    in_file = Window.partitionBy("file").orderBy("offset")
    return rows.join(before, "file").select(
        id_col, "file", "offset", "n_tokens",
        (F.col("before") + F.sum("n_tokens").over(in_file) - F.col("n_tokens")).alias("start"),
    )


def read_records(index: DataFrame, vocabulary: str) -> DataFrame:
    """Read the records that index rows name, in any order; adds `ids` (binary, little-endian unsigned 32-bit).

    Every checksum is verified. An empty index gives no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = encoder(vocabulary).kind
        open_file: tuple[str, pa.NativeFile] | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, ids = batch.slice(at, 500), []
                for file, offset in zip(part.column("file").to_pylist(), part.column("offset").to_pylist()):
                    if open_file is None or open_file[0] != file:
                        store, path = fs.FileSystem.from_uri(file)
                        open_file = file, store.open_input_file(path)
                    head = open_file[1].read_at(12, offset)
                    record = head + open_file[1].read_at(int.from_bytes(head[:8], "little") + 4, offset + 12)
                    ids.append(np.frombuffer(payload_at(record, 0), kind).astype("<u4").tobytes())
                yield part.append_column("ids", pa.array(ids, pa.binary()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{kinds}, ids binary")


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the cluster's shared `spark.checkpoint.dir`, as a URI."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that driver and executors share")
    return f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/{job}-{uuid.uuid4().hex}"
