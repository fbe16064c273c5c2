"""Periodic runs: stretches of words that repeat with one period, such as looping generated text.

The first phase of Baier's suffix sorter groups suffixes by the longest Lyndon word that they start with. Done for both
orders of the words, this gives a Lyndon root of every run; comparing a root with what follows and what precedes it
extends it to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.texts import id_and_text, slices

LEAST_WORDS, LEAST_TIMES = 24, 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; the end of the sequence sorts first.

    Groups of suffixes are taken from the highest to the lowest. Each member points to the nearest place before it in
    a lower group. The Lyndon word that starts there takes in those of all members that point to it, so the place moves
    to a new group just above its old one; the more pointers, the higher.
    """
    members: list[list[int]] = []
    group = [0] * len(symbols)
    place = {s: i for i, s in enumerate(sorted(set(symbols)))}
    members = [[] for _ in place]
    for i, s in enumerate(symbols):
        group[i] = place[s]
        members[place[s]].append(i)
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    length = [1] * len(symbols)
    before = list(range(len(symbols)))  # where to look on for a place that isn't done; its own number if it isn't
    now = len(members) - 1
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        members[now] = []
        for i in own:
            before[i] = i - 1
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and before[j] != j:
                j = before[j]
            step = i
            while step > j and before[step] != j:  # the next search from here is short
                before[step], step = j, before[step]
            if j >= 0:
                times[j] = times.get(j, 0) + 1
                length[j] = i + length[i] - j
        moved: dict[tuple[int, int], list[int]] = {}
        for j, n in times.items():
            moved.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(moved, reverse=True):
            new, above = len(members), upper[old]
            members.append(moved[n, old])
            lower.append(old)
            upper.append(above)
            upper[old] = new
            if above < new:
                lower[above] = new
            for j in members[new]:
                group[j] = new
        now = lower[now]
    return length


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading symbols two sequences have in common."""
    size, done, block = min(len(a), len(b)), 0, 32
    while done < size:
        differs = a[done : min(done + block, size)] != b[done : min(done + block, size)]
        if differs.any():
            return done + int(differs.argmax())
        done, block = done + block, 2 * block
    return size


def sequence_runs(symbols: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> set[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of at least `least` symbols and `times` periods."""
    found = set()
    for ordered in (symbols, -symbols):
        length = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        root = np.arange(len(length))
        if times >= 3:  # the first root inside such a run is followed by an equal one
            root = root[root + 2 * length <= len(length)]
            root = root[(length[root + length[root]] == length[root]) & (symbols[root] == symbols[root + length[root]])]
        reached: dict[int, int] = {}
        for i in root.tolist():
            p = int(length[i])
            if i + p <= reached.get(p, 0):
                continue
            end = i + p + _agreement(symbols[i:], symbols[i + p :])
            start = i - _agreement(symbols[:i][::-1], symbols[: i + p][::-1])
            reached[p] = end
            if end - start >= max(least, times * p):
                found.add((start, end - start, p))
    return found


def word_runs(words: list[bytes], least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """All runs of a text's words in order of their start, then period.

    A run repeats windows of `least - least / times` words, which together cover it. So only stretches that such
    windows cover are searched; windows are compared by hash, which can only make the stretches longer.
    """
    width = least - least // times
    codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(words) < least or len(words) - len(codes) < width:
        return []
    symbols = np.array([codes[w] for w in words], np.int64)
    mixed = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x100000001B3) + mixed[k : k + len(windows)]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(words) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(repeated, again, 1)
    np.add.at(repeated, again + width, -1)
    covered = np.diff(np.concatenate([[0], (np.cumsum(repeated)[:-1] > 0).astype(np.int8), [0]]))
    runs = []
    for first, last in zip(np.flatnonzero(covered == 1).tolist(), np.flatnonzero(covered == -1).tolist()):
        if last - first >= least:
            runs += [(first + s, n, p) for s, n, p in sequence_runs(symbols[first:last], least, times)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    kept = np.ones(len(words), bool)
    for start, n, period in runs:
        kept[start + period : start + n] = False
    return b" ".join(words if not runs else [words[i] for i in np.flatnonzero(kept)])


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text, and the text with one period left of each.

    Words end at ASCII white space. A run has at least `least` words and `times` periods (two or more), and no
    neighbouring word extends it. Returns one row per input row: the identifier, `runs` (start word, length, period; by
    start, then period) and `collapsed`, the words that stay joined by single spaces. Null counts as empty; repeated
    rows stay, other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            runs, texts = [], []
            for text in part.column(text_col).to_pylist():
                words = text.encode().split()
                own = word_runs(words, least, times)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                texts.append(_collapsed(words, own).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())], names=[id_col, "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)
