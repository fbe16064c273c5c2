"""Helpers shared by the corpus operators: reading text columns in bounded slices, words, vocabulary files."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

#: White space, controls and invisible characters; a space next to one of them is not taken as a place to cut.
_ODD = "\x00-\x20\x7f-\xa0 ᠎ -‏ -  -⁯　﻿"
_ODD_BREAK = re.compile(f"[{_ODD}] | [{_ODD}]|^ | $")
_ODD_CHAR = re.compile(f"[{_ODD}]")

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space; other bytes stay.
_FOLD = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the identifier and the text of each row, with a null text as the empty string."""
    return docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about `limit` bytes of text each; a longer text stands alone."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if size and size + (n or 0) > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def folded_words(text: str) -> list[bytes]:
    """Words of letters, digits and non-ASCII characters as UTF-8 bytes, with A-Z in lower case."""
    return text.encode().translate(_FOLD).split()


def pieces(text: str) -> list[str]:
    """Cut a text before single spaces between visible characters; the pieces join to the text.

    Byte-level BPE split patterns never match across such a place, so pieces can be encoded one by one.
    """
    if not text:
        return []
    first, *rest = text.split(" ")
    parts = [first, *[" " + x for x in rest]]
    if not _ODD_BREAK.search(text):
        return parts
    out = [first]
    for part in parts[1:]:
        last = out[-1][-1:]
        if last and part[1:] and not _ODD_CHAR.match(last) and not _ODD_CHAR.match(part[1]):
            out.append(part)
        else:
            out[-1] += part
    return out


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names; read on the driver."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
