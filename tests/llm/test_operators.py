"""The corpus operators against brute force and round trips, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import attention, bpe, decontaminate, html_text, language_model, licenses, near_duplicates, quality, records, repeats, secrets
from panelcast.llm.texts import pieces, vocabulary_file

PROSE = "The quick brown fox jumps over the lazy dog while seven wizards brew strong coffee near the old stone bridge. "
TEXTS = [
    PROSE * 3, PROSE * 3, PROSE + "Entirely new words follow here, and they go on for quite a while longer than before.", "",
    None, " ", "short", "a  b   c \n\n d\t e ", "日本語 ünï “q” 🙂 x", "=" * 700, "don't I'll we've  99 1234", "\x01\x02 tab\x85",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with null and empty texts and columns whose names the operators use themselves."""
    rows = [(i, t, f"s{i}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_words int")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_join_to_the_text():
    assert all("".join(pieces(t or "")) == (t or "") for t in TEXTS)


def test_bpe_equals_the_library_and_decodes(docs):
    lines = vocabulary_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, lines.splitlines())}
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(bpe.decode(bpe.encode(docs, lines), lines))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert found[i]["decoded"].decode() == (text or "")


def test_records_read_back_in_any_order(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    index = records.write_records(docs, vocabulary, f"file://{tmp_path}")
    found = by_id(records.read_records(index.orderBy(F.desc("doc_id")), vocabulary))
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert (found[i]["start"], found[i]["n_tokens"]) == (start, len(ids))
        start += len(ids)
    assert records.write_records(docs.limit(0), vocabulary, f"file://{tmp_path}").count() == 0


def test_damaged_record_is_refused():
    record = bytearray(records.frame(b"payload"))
    assert records.payload_at(bytes(record), 0) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.payload_at(bytes(record), 0)


def check_repeats(docs, texts):
    found, seen = by_id(repeats.remove_repeats(docs)), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = {b for p in range(len(data) - 49) if seen.setdefault(data[p : p + 50], i) < i for b in range(p, p + 50)}
        assert found[i]["kept"] == bytes(b for p, b in enumerate(data) if p not in gone)
        assert found[i]["n_removed"] == len(gone)


def test_repeats_equal_brute_force(docs):
    check_repeats(docs, TEXTS)


def test_common_phrase_in_ever_new_surroundings_is_not_judged_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED_WINDOWS", 200)
    texts = [f"{i * 7919:060d} {PROSE[: 40 + i]} {i * 104729:060d}" for i in range(30)] + TEXTS
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_repeats_are_found_without_stored_copies_of_the_texts(spark, docs):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-tests-"))
    folder = spark._jsc.sc().getCheckpointDir().get().removeprefix("file:")
    assert repeats.remove_repeats(docs).count() == len(TEXTS)
    assert os.listdir(folder) == []


def test_rows_with_one_identifier_lose_only_their_own_repeats(spark):
    rows = [(1, PROSE), (2, "Nothing in here repeats, although the next row has the same number. " + "x" * 9), (2, "So " + PROSE), (None, PROSE), (2, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r["kept"]).decode() for r in found) == sorted([PROSE, rows[1][1], "So ", PROSE, ""])


def test_near_duplicates_join_copies_only(spark):
    words = [f"w{i}" for i in range(60)]
    edited = [*words[:30], "other", *words[31:]]
    rows = [(3, " ".join(words)), (5, " ".join(edited)), (7, " ".join(words).upper()), (8, " ".join(words[:20])), (9, None), (10, ""), (11, "a b"), (12, "A  b")]
    found = by_id(near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4))
    assert {i: r["component_id"] for i, r in found.items()} == {3: 3, 5: 3, 7: 3, 8: 8, 9: 9, 10: 10, 11: 11, 12: 11}


def test_suffix_automaton_equals_brute_force():
    draw = np.random.default_rng(1)
    for _ in range(500):
        letters, window = [b"a", b"b", b"c"][: draw.integers(2, 4)], int(draw.integers(2, 6))
        items = [(str(i), [letters[k] for k in draw.integers(0, len(letters), draw.integers(0, 10))]) for i in range(draw.integers(0, 6))]
        words = [[*letters, b"z"][k] for k in draw.integers(0, len(letters) + 1, draw.integers(0, 30))]
        hit, names = set(), set()
        for name, item in items:
            size = min(window, len(item))
            for part in {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else ():
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) == part:
                        names.add(name)
                        hit.update(range(i, i + size))
        runs, found = decontaminate.SuffixAutomaton(items, window).hits(words)
        assert ({i for a, b in runs for i in range(a, b)}, found) == (hit, names)


def test_contamination_over_several_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 5)
    items = spark.createDataFrame([(1, PROSE), (2, None), (3, "short"), (4, "never seen anywhere")], "item_id long, text string")
    found = by_id(decontaminate.contamination(decontaminate.find_benchmark_passages(docs, items)))
    assert found[0]["items"] == ["1"] and found[0]["contaminated"]
    assert found[6]["items"] == ["3"] and found[6]["n_hit"] == 1
    assert not found[3]["contaminated"] and not found[8]["contaminated"]


def test_license_markup():
    automaton = licenses.TemplateAutomaton({"x": "alpha <<optional>> beta <<end>> gamma <<any 2>> delta"})
    accepted = ["alpha gamma delta", "alpha beta gamma one delta", "Alpha, beta: gamma one two delta!"]
    refused = ["alpha beta delta", "alpha gamma one two three delta", "beta gamma delta"]
    assert all(automaton.matches(licenses.folded_words(t)) for t in accepted)
    assert not any(automaton.matches(licenses.folded_words(t)) for t in refused)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization. """
NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """


@pytest.mark.parametrize(("label", "text", "old", "new"), [
    ("mit-text", MIT, "THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED"),
    ("bsd-2-clause", BSD.format(""), "SUCH DAMAGE", "ANY DAMAGE"),
    ("bsd-3-clause", BSD.format("3. " + NAMES), "prior written permission", "prior permission"),
    ("bsd-4-clause", BSD.format("3. " + ADVERTISING + "4. " + NAMES), "must display", "may display"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "2.0", "1.1"),
    ("cc-by-4.0", "CC BY 4.0", "4.0", "3.0"),
    ("cc-by-nc-4.0", "CC BY-NC 4.0", "NC", "ND"),
    ("cc-by-sa-4.0", "CC BY-SA 4.0", "SA", "ND"),
    ("gpl-2.0", "GNU General Public License version 2", "General", "Lesser General"),
    ("gpl-3.0", "GNU General Public License version 3", "General", "Affero General"),
])
def test_altered_license_has_no_label(label, text, old, new):
    automaton = licenses.TemplateAutomaton(licenses.TEMPLATES)
    assert [m[0] for m in automaton.matches(licenses.folded_words(text))] == [label]
    assert old in text and not automaton.matches(licenses.folded_words(text.replace(old, new)))


@pytest.mark.parametrize("page", [
    "<article><h1>Head</h1><p>Short start.</p><ul>{}</ul><blockquote>Quoted.</blockquote></article>",
    "<main><section id=a><h2>Head</h2><p>Short start.</p></section><section id=b><ul>{}</ul></section><section id=c><p>Quoted.</p></section></main>",
    "<div class=top><a href=x>Home</a></div><div class=story><h1>Head</h1><p>Short start.</p><ul>{}</ul><blockquote><p>Quoted.</p></blockquote></div><div class=end><a href=y>Next</a></div>",
])
def test_page_text_keeps_lists_quotes_and_short_sections(page):
    items = [f"Point {i} is a full sentence, with a comma." for i in range(9)]
    found = html_text.main_text(f"<html><body>{page.format(''.join(f'<li>{x}</li>' for x in items))}</body></html>")
    assert " ".join(["Head Short start.", *items, "Quoted."]) in found


@pytest.mark.parametrize("names", ["single has-sidebar", "no-sidebar", "post comments-open", "notice"])
def test_layout_names_do_not_hide_the_page(names):
    for page in ("<body class='{}'><p>Text, and more.</p></body>", "<body><article class='{}'><p>Text, and more.</p></article></body>"):
        assert html_text.main_text(page.format(names)) == "Text, and more."
    assert html_text.main_text("<body><div class='layout has-sidebar'><p>Text, and more.</p><div class='left-sidebar'>Other.</div></div></body>") == "Text, and more."


def test_page_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; line</h1><p>First  one,<br>with <b>bold</b> text.
    <p>Second.</p></article><section id="comments"><p>Nice, very nice, thanks.</p></section><footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line First one, with bold text. Second."
    assert html_text.main_text("") == "" and html_text.main_text("<nav>Menu</nav>") == ""


def test_line_labeller_learns_from_labelled_texts():
    good = [f"{PROSE.strip()}\nAnother line number {i} ends here." for i in range(40)]
    bad = [f"a### b$$$ c%%% {i}***\nx&&& y### z$$$" for i in range(40)]
    model = quality.fit_line_model(good[:30] + bad[:30], [1] * 30 + [0] * 30)
    labels = model.label([quality.line_features(t)[0] for t in [*good[30:], *bad[30:], ""]])
    assert all(x.all() for x in labels[:10]) and not any(x.any() for x in labels[10:])
    assert quality.fit_line_model([], []).label([quality.line_features("one line")[0]])[0].tolist() == [1]


def test_repeated_windows_count_their_words_once():
    assert quality.counts("a b c d e f a b c d e")[4] == 10
    assert quality.counts("a a a a a a a")[4] == 7
    assert quality.counts("")[:2] == (0, 0)


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials, none of them real.
    rows = [(1, 'x é token = "abcdefABCDEF123" y'), (2, "password: short"), (3, "AKIA" + "Q" * 16 + " " + "0af" * 6), (4, None), (5, "\x01 \x02 PASSWD=" + "z" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(docs)
    places = {i: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for i, r in by_id(found).items()}
    assert places == {1: [("assign", 4, 28)], 2: [], 3: [("access", 0, 20), ("hex", 21, 39)], 4: [], 5: [("assign", 4, 23)]}
    clean = by_id(secrets.redact(found))
    assert clean[1]["text"] == 'x é [secret]" y' and clean[2]["text"] == "password: short" and clean[4]["text"] is None


def test_no_part_of_a_private_key_is_left(spark):
    # Made-up key material, not a real key.
    lines = ["MIIE" + "Ab3/+xYz" * 7 + "Qr5=", "k9Zt" * 16, "Lm4w=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]
    keys = [
        "\n".join([begin, *lines, end]), "\r\n".join([begin, *headers, *lines, end]), "\n".join([begin, *headers, *lines]), " ".join([begin, *lines, end]),
        "\\n".join([begin, *headers, *lines, end]), "\n> ".join([begin, *lines]), "\n".join([begin, lines[0] * 3000, end]), f"{begin}\nLm4w==\n{end}", f"{begin}\nMIIEv",
    ]
    rows = [(i, f"before {key}") for i, key in enumerate(keys)] + [(100, f"A file starts with {begin} and so on."), (101, f"{keys[0]}\nafter {keys[0]}")]
    clean = by_id(secrets.redact(secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))))
    assert {clean[i]["text"] for i in range(len(keys))} == {"before [secret]"}
    assert clean[100]["text"] == "A file starts with [secret] and so on." and clean[101]["text"] == "[secret]\nafter [secret]"


def test_trigram_queries_hold_for_matches():
    assert secrets.trigram_query("[0-9a-f]{16,}") == {frozenset()}
    assert secrets.trigram_query("ab?cde[xy]+") == {frozenset({"abc", "bcd", "cde"}), frozenset({"acd", "cde"})}


def test_scores_learn_from_training_texts(spark):
    rows = [(i, PROSE * 4) for i in range(30)] + [(30, "qqq zzz"), (31, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(language_model.score_texts(docs, F.col("doc_id") >= 29, vocabulary_file("byte_bpe_50k.json")))
    assert found[31]["n_tokens"] == 1 and found[30]["n_known"] == 1
    assert found[29]["held_out"] and found[29]["score"] / found[29]["n_tokens"] > found[30]["score"] / found[30]["n_tokens"]
    assert found[29]["train_tokens"] == 29 * (4 * len(PROSE.split()) + 1)


def test_classes_and_weights_learn_from_every_text(spark):
    ids = [np.array([i % 50, i % 7, i], "<u2") for i in range(3000)]
    encoded = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(ids)], "id long, ids binary").repartition(3)
    counts = language_model._id_counts(encoded, "<u2", 3000)
    profile = language_model._profiles(encoded, "<u2", 3000, attention.profile_columns(counts))
    assert (profile.sum(1) == counts).all() and counts[:3000].min() > 0 and counts[3000] == 3000
    groups = attention.group_ids(counts, profile)
    seen, target, _ = attention.windows([np.append(x, 3000).astype(int) for x in ids], groups)
    before, after = (m.log_probabilities(seen, target).sum() for m in (attention.AttentionModel(), language_model._fitted(encoded, "<u2", 3000, groups)))
    assert after > before


def test_attention_gradients():
    model = attention.AttentionModel(1)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    ids = np.arange(attention.OWN)
    draw = np.random.default_rng(0)
    seen, target, _ = attention.windows([draw.integers(0, 900, n) for n in (0, 1, 8, 9, 30)], attention.Vocabulary(ids, ids % attention.CLASSES))
    for name, gradient in model.gradients(seen, target).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        values = []
        for step in (1e-4, -2e-4):
            model.weights[name][at] += step
            values.append(model.log_probabilities(seen, target).sum() / (target >= 0).sum())
        model.weights[name][at] += 1e-4
        assert (values[0] - values[1]) / 2e-4 == pytest.approx(gradient[at], rel=1e-3)


def test_masked_checksums_and_empty_tables(spark, docs):
    assert records.masked_crc(b"x") != zlib.crc32(b"x").to_bytes(4, "little")
    none = docs.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert re.fullmatch("[0-9]+", str(licenses.find_licenses(docs, licenses.PHRASES).count()))
