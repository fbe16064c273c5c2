"""Secret scans with a trigram inverted index, in DataFrame operations only.

Each rule's pattern yields a Boolean query: alternatives of trigrams that any match must contain. Postings of
those trigrams are intersected per document, and only documents that satisfy a rule's query are searched with its
pattern. A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what introduces it, the secret itself, and the least length of the secret.

    Neither pattern may have capturing groups. A shorter secret is dropped after it has been matched.
    """

    kind: str
    lead: str
    secret: str
    least: int


#: General rules; of two that start at the same place, the earlier is reported first.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", "", r"AKIA[A-Z0-9]+", 18),
    # Shorter runs would be dropped anyway, and leaving them out here changes no other match.
    Rule("hex", "", r"[0-9a-f]{16,}", 16),
)
_KEY_LINE, _KEY_END = "-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----", "-----END (?:[A-Z]+ )?PRIVATE KEY-----"
#: What stands between the lines of a key, also in quoted, indented or escaped ones, and its header lines.
_BETWEEN = r"""(?:[\s>#*|"',;+]|\\++[nrt])*+"""
_KEY_HEADERS = rf"(?:{_BETWEEN}[A-Z][A-Za-z]*+-[A-Za-z-]++:\s?[^\s\\]*+)*+"
_KEY_TEXT = r"[A-Za-z0-9+/=\\]"
#: A private key up to its END line, whatever breaks its lines; without that line, as far as its base64 text goes.
_PRIVATE_KEY = (
    rf"{_KEY_LINE}{_KEY_HEADERS}(?:{_BETWEEN}{_KEY_TEXT}{{16,}}+(?:[^-]++|-(?!----))*+{_KEY_END}"
    rf"|{_BETWEEN}{_KEY_TEXT}*+{_BETWEEN}{_KEY_END}"
    rf"|(?:{_BETWEEN}{_KEY_TEXT}{{16,}}+)++(?:{_BETWEEN}{_KEY_TEXT}++)?+"
    rf"|{_BETWEEN}{_KEY_TEXT}++\s*+$)?+"
)
#: Credentials with formats of their own.
FORMAT_RULES = (
    Rule("github", "", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("google", "", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("private_key", "", _PRIVATE_KEY, 1),
    Rule("slack", "", r"xox[abprs]-[A-Za-z0-9-]+", 15),
)

_GAP = "\0"
_MOST_ALTERNATIVES = 64


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of lower-case trigrams: every match of the pattern contains all of one alternative.

    An empty alternative means that a match may lack any trigram.
    """
    texts = _texts(re._parser.parse(pattern))
    found = {frozenset(t for i in range(len(x) - 2) if _GAP not in (t := x[i : i + 3])) for x in texts}
    return frozenset(q for q in found if not any(other < q for other in found))


def _texts(parsed: re._parser.SubPattern) -> set[str]:
    """The texts that a pattern's matches consist of, with a gap for whatever isn't fixed."""
    out = {""}
    for kind, value in parsed:
        match str(kind), value:
            case "LITERAL", code:
                part = {chr(code).lower()}
            case "SUBPATTERN", (*_, inner):
                part = _texts(inner)
            case "BRANCH", (_, choices):
                part = set().union(*map(_texts, choices))
            case "MAX_REPEAT" | "MIN_REPEAT", (0, 1, inner):
                part = {"", *_texts(inner)}
            case "MAX_REPEAT" | "MIN_REPEAT", (least, most, inner) if least:
                once = _texts(inner)
                part = once if least == most == 1 else {x + _GAP + y for x, y in product(once, once)} | once
            case _:
                part = {_GAP}
        out = {x + y for x, y in product(out, part)}
        if len(out) > _MOST_ALTERNATIVES:
            out = {_GAP}
    return out


def _candidates(docs: DataFrame, queries: dict[str, frozenset[frozenset[str]]]) -> DataFrame:
    """Documents that satisfy a query, with the kinds of those rules: (candidate, kinds)."""
    needed = sorted({t for query in queries.values() for part in query for t in part})
    lowered = docs.select(F.col("id"), F.lower("text").alias("text"))
    postings = lowered.select(
        "id", F.explode(F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in needed]))).alias("trigram")
    )
    present = postings.groupBy("id").agg(F.collect_set("trigram").alias("trigrams"))

    def satisfied(query: frozenset[frozenset[str]]) -> Column:
        parts = [
            F.size(F.array_intersect("trigrams", F.array(*map(F.lit, sorted(part))))) == len(part)
            for part in sorted(query, key=sorted)
        ]
        return reduce(Column.__or__, parts)

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return present.select(F.col("id").alias("candidate"), kinds.alias("kinds")).where(F.size("kinds") > 0)


def _marked(text: Column, rule: Rule) -> Column:
    """The text cut before each leftmost non-overlapping match of a rule.

    Control characters mark each match's start, secret and end; where the text has them, others stand in.
    """
    plain = F.translate(text, "\x01\x02\x03", "\x04\x04\x04")
    return F.split(F.regexp_replace(plain, f"({rule.lead})({rule.secret})", "\x01$1\x02$2\x03"), "\x01")


def _places(parts: Column, rule: Rule) -> Column:
    """Start, end and kind of the matches in a marked text."""

    def add(state: Column, part: Column) -> Column:
        lead = F.length(F.substring_index(part, "\x02", 1))
        secret = F.length(F.substring_index(part, "\x03", 1)) - lead - 1
        place = F.struct(state["at"].alias("start"), (state["at"] + lead + secret).alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(secret >= rule.least, F.array_append(state["found"], place)).otherwise(state["found"])
        return F.struct((state["at"] + F.length(part) - 2).alias("at"), found.alias("found"))

    none = F.expr("cast(array() as array<struct<start: int, end: int, kind: string>>)")
    begin = F.struct(F.length(F.get(parts, F.lit(0))).alias("at"), none.alias("found"))
    return F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), begin, add, lambda state: state["found"])


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES + FORMAT_RULES, id_col: str = "doc_id", text_col: str = "text", out: str = "secrets"
) -> DataFrame:
    """Add the column `out` to the documents: start, end (code points, end exclusive) and kind of every match.

    Sorted by start, then in the order of the rules. Null and empty texts have none. All rows and columns stay, but for
    a column that has the name `out` already, which is replaced.
    """
    queries = {r.kind: trigram_query(r.lead + r.secret) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if frozenset() not in query}
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    if indexed:
        found = _candidates(plain, indexed)
        given = given.join(found, F.col(f"row.`{id_col}`").eqNullSafe(F.col("candidate")), "left")
    text = F.col(f"row.`{text_col}`")
    none = F.expr("cast(array() as array<struct<start: int, end: int, kind: string>>)")
    given = given.withColumns({
        r.kind: F.when(F.array_contains("kinds", r.kind), _marked(text, r)) if r.kind in indexed else _marked(text, r)
        for r in rules
    })
    places = [F.when(F.size(r.kind) > 1, _places(F.col(r.kind), r)).otherwise(none) for r in rules]
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    ranked = F.transform(F.concat(*places), lambda p: F.struct(p["start"].alias("start"), order[p["kind"]].alias("rank"), p.alias("place")))
    secrets = F.transform(F.array_sort(ranked), lambda r: r["place"])
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != out]
    return given.select(*others, F.coalesce(secrets, none).alias(out))


def redact(docs: DataFrame, mask: str = "[secret]", text_col: str = "text", found: str = "secrets") -> DataFrame:
    """Replace every place in the column `found` by the mask, overlapping ones once, and drop that column."""
    text = F.col(f"`{text_col}`")

    def cut(state: Column, place: Column) -> Column:
        between = F.substring(text, state["at"] + 1, place["start"] - state["at"])
        kept = F.when(place["start"] >= state["at"], F.concat(state["kept"], between, F.lit(mask))).otherwise(state["kept"])
        return F.struct(F.greatest(state["at"], place["end"]).alias("at"), kept.alias("kept"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    masked = F.aggregate(found, begin, cut, lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size(found) > 0, masked).otherwise(text)).drop(found)
