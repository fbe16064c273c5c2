"""Benchmark decontamination with a generalised suffix automaton of the test items' words.

Documents stream through the automaton, which tracks the longest item passage that ends at each word. Passages
of at least one window (a run of consecutive item words, or a whole item that is shorter) are hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import folded_words, id_and_text, slices

WINDOW = 13
#: Item words in one automaton; larger benchmarks take several, one after the other.
BLOCK_WORDS = 500_000


class SuffixAutomaton:
    """All passages of the items, each item a sequence of words."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        own: dict[int, set[str]] = {}
        wholes: dict[int, set[str]] = {}
        self.shortest = self.window = window
        for item, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                own.setdefault(last, set()).add(item)
            if 0 < len(words) < window:
                wholes.setdefault(last, set()).add(item)
                self.shortest = min(self.shortest, len(words))
        self.words = {w for step in self.next for w in step}
        # Items of a state: those of every state whose suffixes it holds. Kept where a window can end.
        self.items = own
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[up := self.link[s]] >= window:
                self.items.setdefault(up, set()).update(self.items.get(s, ()))
        # Whole short items that end in a state, longest first, with their lengths.
        self.short: list[tuple[tuple[int, set[str]], ...]] = [()] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited = self.short[self.link[s]]
            self.short[s] = ((self.length[s], wholes[s]), *inherited) if s in wholes else inherited

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, step: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        twin = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = twin
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs of hit words (start, end), and the items whose windows occur."""
        known = bytes(map(self.words.__contains__, words))
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        at = known.find(b"\x01" * self.shortest)
        while at >= 0:
            stop = known.find(b"\x00", at)
            stop = len(words) if stop < 0 else stop
            state = length = 0
            for i in range(at, stop):
                while state and words[i] not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if words[i] in self.next[state]:
                    state, length = self.next[state][words[i]], length + 1
                reach = 0
                if length >= self.window:
                    reach, s = length, state
                    while self.length[self.link[s]] >= self.window:
                        s = self.link[s]
                    items |= self.items[s]
                for size, whole in self.short[state]:
                    if size <= length:
                        reach = max(reach, size)
                        items |= whole
                if reach:
                    start = i + 1 - reach
                    while runs and runs[-1][1] >= start:
                        start = min(start, runs.pop()[0])
                    runs.append((start, i + 1))
            at = known.find(b"\x01" * self.shortest, stop)
        return runs, items


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, size = [], 0
    for item, text in id_and_text(items.select(F.col(id_col).cast("string"), text_col), id_col, text_col).toLocalIterator():
        words = folded_words(text)
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((str(item), words))
        size += len(words)
    yield block


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Find every passage of `window` or more consecutive item words in the whole texts.

    Returns one row per input row: the identifier, the text, `n_words`, `spans` (start and end word of each
    maximal run of hit words) and `items` (identifiers as strings, sorted). A null or empty text has no words; a
    null or empty item matches nothing; without items there are no hits. Repeated items count once by identifier.
    The items are a stated query set: they reach the tasks in blocks of bounded size, one pass over each text for each.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, `{text_col}` string, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def matcher(block: list[tuple[str, list[bytes]]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = SuffixAutomaton(block, window)
            for part in slices(batches, text_col):
                counts, spans, found = [], [], []
                for old, earlier, text in zip(*(part.column(c).to_pylist() for c in ("spans", "items", text_col))):
                    words = folded_words(text)
                    runs, names = automaton.hits(words)
                    counts.append(len(words))
                    spans.append(_union([*((s["start"], s["end"]) for s in old), *runs]))
                    found.append(sorted(names.union(earlier)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(found, pa.list_(pa.string()))],
                    names=part.schema.names,
                )

        return run

    out = id_and_text(docs, id_col, text_col).selectExpr(
        f"`{id_col}`", f"`{text_col}`", "0L as n_words",
        "cast(array() as array<struct<start: bigint, end: bigint>>) as spans", "cast(array() as array<string>) as items",
    )
    for block in _blocks(items, item_col, text_col):
        out = out.mapInArrow(matcher(block), schema)
    return out


def _union(runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def contamination(passages: DataFrame, share: float = 0.05) -> DataFrame:
    """Add `n_hit`, the hit words, and `contaminated`: whether they are at least `share` of the words."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return passages.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share).cast("decimal(10,6)") * F.col("n_words"))
    )


def remove_passages(passages: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the hit words, each with what follows it up to the next word, out of the texts. All rows and columns stay."""
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    text = F.col(text_col)
    parts = F.split(text, f"(?<!{word})(?={word})")  # one for each word, after one for what precedes the first
    first = F.when(text.rlike(f"^{word}"), 0).otherwise(1)
    kept = F.filter(parts, lambda _, i: ~F.exists("spans", lambda s: (i - first >= s["start"]) & (i - first < s["end"])))
    return passages.withColumn(text_col, F.when(F.size("spans") > 0, F.array_join(kept, "")).otherwise(text))
