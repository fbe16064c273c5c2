"""Licence detection with templates whose markup marks optional and replaceable regions.

Template markup: `<<optional>> ... <<end>>` may be left out, `<<any N>>` stands for up to N arbitrary words.
Everything else is mandatory wording and must match word for word. All templates compile into one token
automaton, which runs from each word that can begin a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.texts import folded_words, id_and_text, slices

#: Short phrases that name a licence, by label.
PHRASES = {
    "apache": "apache license",
    "cc-by": "cc by",
    "gpl": "gnu general public license",
    "mit": "mit license",
}

_BSD_BEGIN = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met <<any 1>> redistributions of source code must retain the above copyright notice this"
    " list of conditions and the following disclaimer <<any 1>> redistributions in binary form must reproduce the above"
    " copyright notice this list of conditions and the following disclaimer in the documentation and or other materials"
    " provided with the distribution"
)
_BSD_ADVERTISING = (
    " <<any 1>> all advertising materials mentioning features or use of this software must display the following"
    " acknowledgement this product includes software developed by <<any 20>>"
)
_BSD_NAMES = (
    " <<any 1>> neither the name <<optional>> of <<end>> <<any 15>> nor the names of <<any 10>> contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission"
)
_BSD_END = (
    " this software is provided by <<any 15>> as is and any express or implied warranties including but not limited to the"
    " implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<any 15>>"
    " be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to"
    " procurement of substitute goods or services loss of use data or profits or business interruption however caused and on"
    " any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any"
    " way out of the use of this software even if advised of the possibility of such damage"
)

#: Notices, and whole licence texts, with markup, by label. Names of owners and numbers of clauses may vary.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license <<optional>> version <<end>> 2.0",
    "bsd-2-clause": _BSD_BEGIN + _BSD_END,
    "bsd-3-clause": _BSD_BEGIN + _BSD_NAMES + _BSD_END,
    "bsd-4-clause": _BSD_BEGIN + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END,
    "cc-by-4.0": "cc by <<optional>> license <<end>> 4.0",
    "cc-by-nc-4.0": "cc by nc <<optional>> license <<end>> 4.0",
    "cc-by-sa-4.0": "cc by sa <<optional>> license <<end>> 4.0",
    "gpl-2.0": "gnu general public license <<optional>> as published by the free software foundation <<end>>"
    " <<optional>> either <<end>> version 2",
    "gpl-3.0": "gnu general public license <<optional>> as published by the free software foundation <<end>>"
    " <<optional>> either <<end>> version 3",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and"
    " associated documentation files the software to deal in the software without restriction including without"
    " limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and"
    " to permit persons to whom the software is furnished to do so subject to the following conditions the above copyright"
    " notice and this permission notice <<optional>> including the next paragraph <<end>> shall be included in all copies"
    " or substantial portions of the software the software is provided as is without warranty of any kind express or"
    " implied including but not limited to the warranties of merchantability fitness for a particular purpose and"
    " noninfringement in no event shall <<any 15>> be liable for any claim damages or other liability whether in an action"
    " of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in"
    " the software",
}

States = frozenset[int]


class TemplateAutomaton:
    """A nondeterministic automaton over words; state 0 begins every template."""

    def __init__(self, templates: Mapping[str, str]) -> None:
        self.words: list[dict[bytes, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        self.wild: list[set[int]] = [set()]
        self.labels: dict[int, str] = {}
        for label, text in templates.items():
            self.labels[self._compile(text)] = label
        self.start = self._closure({0})
        self.first = {w for s in self.start for w in self.words[s]}
        if any(self.wild[s] for s in self.start) or self.start & self.labels.keys():
            raise ValueError("a template must begin with mandatory wording")

    def _state(self) -> int:
        self.words.append({})
        self.skips.append(set())
        self.wild.append(set())
        return len(self.words) - 1

    def _compile(self, text: str) -> int:
        """Add a template's states; returns the one that accepts."""
        at, opened = 0, []
        for mark, plain in re.findall(r"<<(.*?)>>|((?:(?!<<).)+)", text, re.DOTALL):
            kind, _, n = mark.strip().partition(" ")
            if kind == "optional":
                opened.append(at)
            elif kind == "end":
                end = self._state()
                self.skips[at].add(end)
                self.skips[opened.pop()].add(end)
                at = end
            elif kind == "any":
                end = self._state()
                for _ in range(int(n)):
                    self.skips[at].add(end)
                    self.wild[at].add(nxt := self._state())
                    at = nxt
                self.skips[at].add(end)
                at = end
            elif mark:
                raise ValueError(f"unknown markup <<{mark}>>")
            for word in folded_words(plain):
                self.words[at].setdefault(word, set()).add(nxt := self._state())
                at = nxt
        if opened:
            raise ValueError("an optional region has no end")
        return at

    def _closure(self, states: set[int]) -> States:
        found, todo = set(states), list(states)
        while todo:
            new = self.skips[todo.pop()] - found
            found |= new
            todo += new
        return frozenset(found)

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int]]:
        """Each label with the start and end of its longest match from each word, in order of start."""
        out = []
        for i in [i for i, w in enumerate(words) if w in self.first]:
            active, at, ends = self.start, i, {}
            while active and at < len(words):
                word = words[at]
                active = self._closure({t for s in active for t in (*self.words[s].get(word, ()), *self.wild[s])})
                at += 1
                ends.update((self.labels[s], at) for s in active if s in self.labels)
            out += [(label, i, end) for label, end in sorted(ends.items())]
        return out


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find every place in the whole texts where a template's mandatory wording stands.

    Returns one row per input row: the identifier, `n_words`, `matches` (label, start and end word of each) and
    `share`, the part of the words that matches cover. A null or empty text has no words, no matches and share 0.
    Repeated rows stay; other columns are left out.
    """
    automaton = TemplateAutomaton(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for part in slices(batches, text_col):
            counts, found, shares = [], [], []
            for text in part.column(text_col).to_pylist():
                words = folded_words(text)
                places = automaton.matches(words)
                covered = {i for _, start, end in places for i in range(start, end)}
                counts.append(len(words))
                found.append([dict(zip(("label", "start", "end"), p)) for p in places])
                shares.append(len(covered) / len(words) if words else 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(place)), pa.array(shares, pa.float64())],
                names=[id_col, "n_words", "matches", "share"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words long, matches array<struct<label: string, start: long, end: long>>, share double"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)
