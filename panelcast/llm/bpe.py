"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each partition.

A word starts as its bytes. Each step joins its token positions to the merge table and contracts the leftmost
pair of minimum rank, until no pair of the word is in the table. Decoding joins tokens to their bytes and
aggregates them in order. Words are encoded once and remembered, within a bound, by each worker.
"""

from __future__ import annotations

import base64
import bisect
import functools
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from panelcast.llm.texts import id_and_text, pieces, slices

#: The split pattern that belongs to the vocabulary's rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words remembered by a worker, words per query, and the longest word that is remembered.
REMEMBERED, WORDS_PER_QUERY, LONG = 600_000, 20_000, 100

# `alone` marks pairs whose token also begins or ends a token of lower rank. Any other pair can be contracted
# wherever it stands in a word at once, with the same result.
MERGES_SQL = """
create table merges as
with pairs as (
  select l.id as first, r.id as second, v.id as merged
  from vocabulary v, generate_series(1, octet_length(v.bytes) - 1) cut(n)
  join vocabulary l on l.hexed = substr(v.hexed, 1, 2 * cut.n)
  join vocabulary r on r.hexed = substr(v.hexed, 2 * cut.n + 1))
select *, merged in (select first from pairs where merged < first
                     union all select second from pairs where merged < second) as alone
from pairs
"""

# Contracts one pair of each word in each step: the leftmost of those with the minimum rank.
ENCODE_SQL = """
with recursive state(word, tokens) using key (word) as (
  select word, tokens from start
  union all
  (with pairs as (
     select word, unnest(tokens[:-2]) as first, unnest(tokens[2:]) as second, generate_subscripts(tokens[2:], 1) as i
     from state where len(tokens) > 1),
   best as (
     select p.word, min(m.merged::bigint << 32 | p.i) as found
     from pairs p join merges m using (first, second) group by p.word)
   select word, tokens[:(found & 4294967295) - 1] || [(found >> 32)::integer] || tokens[(found & 4294967295) + 2:]
   from best join state using (word)))
select tokens as ids from state order by word
"""

# For long words: equal tokens in fewer steps, and only the newest row of each position is kept.
ENCODE_LONG_SQL = """
with recursive state(step, word, pos, token) using key (word, pos) as (
  select 0, word, pos, token from start
  union all
  (with paired as (
     select *, lead(token) over w as following, row_number() over w as i
     from state where token is not null window w as (partition by word order by pos)),
   ranked as (
     select p.word, p.i, m.merged, m.alone, min(m.merged) over (partition by p.word) as best
     from paired p join merges m on m.first = p.token and m.second = p.following),
   hits as (
     select *, row_number() over (partition by word order by i) as k from ranked where merged = best),
   runs as (
     select *, row_number() over (partition by word, i - k order by i) as j from hits),
   chosen as (
     select word, i, merged from runs where j % 2 = 1 and (k = 1 or not alone))
   select p.step + 1, p.word, p.pos, case when gone.i is null then coalesce(c.merged, p.token) end
   from (select * from paired semi join chosen using (word)) p
   left join chosen c on c.word = p.word and c.i = p.i
   left join chosen gone on gone.word = p.word and gone.i = p.i - 1))
select word, list(token order by pos) as ids
from (select *, max(step) over (partition by word) as last from state)
where step = last and token is not null group by word order by word
"""

DECODE_SQL = """
select unhex(string_agg(v.hexed, '' order by t.pos)) as bytes
from tokens t join vocabulary v using (id) group by t.doc order by t.doc
"""


class Codec:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_lines: str) -> None:
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, rank_lines.splitlines())}
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        vocabulary = pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "bytes": pa.array(self.ranks, pa.binary())})
        self._run("create table vocabulary as select *, hex(bytes) as hexed from given", given=vocabulary)
        self._run(MERGES_SQL)

    def _run(self, sql: str, **tables: pa.Table) -> pa.Table | None:
        for name, table in tables.items():
            self.db.register(name, table)
        out = self.db.sql(sql)
        out = None if out is None else out.to_arrow_table()
        for name in tables:
            self.db.unregister(name)
        return out

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids (little-endian unsigned 32-bit) of words, the longest one last."""
        ends = np.cumsum([0, *map(len, words)])
        word, token = np.arange(len(words), dtype=np.int32), self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        if len(words[-1]) > LONG:
            length = np.diff(ends)
            pos = np.arange(len(token)) - np.repeat(ends[:-1], length)
            sql, start = ENCODE_LONG_SQL, {"word": np.repeat(word, length), "pos": pos.astype(np.int32), "token": token}
        else:
            sql, start = ENCODE_SQL, {"word": word, "tokens": pa.ListArray.from_arrays(ends.astype(np.int32), token)}
        ids = self._run(sql, start=pa.table(start))["ids"].combine_chunks()
        flat, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), (ids.offsets.to_numpy() * 4).tolist()
        first = ends[0]
        return [flat[a - first : b - first] for a, b in zip(ends, ends[1:])]

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        split = [[w.encode() for w in self.split.findall(p)] for p in new]
        rest = sorted({w for words in split for w in words if w not in self.ranks}, key=len)
        short = bisect.bisect_right(rest, LONG, key=len)
        ids: dict[bytes, bytes] = {}
        for words, size in ((rest[:short], WORDS_PER_QUERY), (rest[short:], 100)):
            for i in range(0, len(words), size):
                ids.update(zip(part := words[i : i + size], self.merge(part)))
        ranks = self.ranks
        return {
            p: b"".join([ranks[w].to_bytes(4, "little") if w in ranks else ids[w] for w in words])
            for p, words in zip(new, split)
        }

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = [pieces(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = self._learn(list(set().union(*cut) - self.known.keys()))
        self.known.update((k, v) for k, v in found.items() if len(k) <= LONG)
        known = self.known
        return [b"".join([known[p] if p in known else found[p] for p in parts]) for parts in cut]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        full = [i for i, x in enumerate(ids) if x]
        out = [b""] * len(ids)
        if full:
            length = np.array([len(ids[i]) // 4 for i in full])
            flat = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
            tokens = pa.table({"doc": np.repeat(np.array(full), length), "pos": np.arange(len(flat)), "id": flat})
            for i, text in zip(full, self._run(DECODE_SQL, tokens=tokens)["bytes"].to_pylist()):
                out[i] = text
        return out


@functools.lru_cache(maxsize=2)
def codec(rank_lines: str) -> Codec:
    """One codec for each worker process and vocabulary."""
    return Codec(rank_lines)


def encode(
    docs: DataFrame, rank_lines: str, decoded: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text without special tokens.

    Returns one row per input row: the identifier, `n_tokens`, and `ids` (binary, little-endian unsigned
    32-bit integers). A null or empty text has no ids. Repeated rows stay; other columns are left out.
    With `decoded`, the ids are decoded again at once into a column of that name, which takes one pass less than
    `decode`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(rank_lines)
        for part in slices(batches, text_col):
            ids = tool.encode(part.column(text_col).to_pylist())
            columns = {id_col: part.column(0), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()), "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array(tool.decode(ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, ids binary" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, rank_lines: str) -> DataFrame:
    """Add `decoded` (binary), the bytes that the column `ids` stands for; no ids give no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            decoded = codec(rank_lines).decode([x or b"" for x in part.column("ids").to_pylist()])
            yield part.append_column("decoded", pa.array(decoded, pa.binary()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, decoded binary")
