"""The remembering encoder against the tokenizer library on whole texts."""

import numpy as np
from tokenizers import Tokenizer

from panelcast.llm.records import Encoder
from panelcast.llm.texts import vocabulary_file

TEXTS = [
    "", " ", "\n", "x,\n", "it's 'tis '' 's x's\n\n y", "a ’s\n\nb  c", "ǅ ª º a1b2 ,,,\r\n\tq", "日本語 テスト。\nabc",
    "é ño, x", "'S 'll'd 're", ".'s ,'t  x", "x <|endoftext|> y", "word, word. word; (word) word", "z" * 300 + ", " + "ab1" * 90,
]


def test_ids_equal_the_library():
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    plain, tool = Tokenizer.from_str(vocabulary), Encoder(vocabulary)
    plain.encode_special_tokens = True
    expected = [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]
    for _ in range(2):  # the second time from memory
        assert [np.frombuffer(ids, tool.kind).tolist() for ids in tool.encode(TEXTS)] == expected
