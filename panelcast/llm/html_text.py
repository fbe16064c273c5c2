"""Main text of web pages by tag-path ratios.

Text blocks are grouped by their path of block elements from the root. Each path has a ratio of text and
punctuation to the number of its blocks, less what stands in links. Ratios are smoothed over neighbouring paths
in page order. The content is the article or main element around the best paths, or else what holds them all,
and every path near the best one's ratio.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?。，、！？]")

#: Elements whose content is not text, elements without content, and elements that begin a text block.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = set(
    "html head body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption"
    " blockquote pre figure figcaption address nav header footer aside form fieldset select button dialog menu details summary".split()
)
#: Elements that a new element of the same group ends.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}]
#: Elements and words in class, id or role names that mark parts beside the main text.
ASIDE = {"head", "nav", "footer", "aside", "form", "select", "button", "dialog", "menu"}
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies"
    " disqus footer masthead menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social"
    " sponsor sponsored subscribe toolbar widget".split()
)
#: Words that turn such a name into one of a layout or state, as in has-sidebar or comments-open.
LAYOUT_WORDS = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled", "layout"}
#: Elements that hold the whole page or its main text, whatever their names say.
WHOLE = {"html", "body", "main", "article"}
#: Elements that are parts of a text and never all of it.
PARTS = set(
    "p h1 h2 h3 h4 h5 h6 section header ul ol li dl dt dd blockquote pre figure figcaption address details summary"
    " table caption thead tbody tfoot tr".split()
)
#: Part of the best path's ratio that other paths must reach to count as main text by themselves.
NEAR = 0.5


@dataclass
class _Path:
    chars: int = 0
    linked: int = 0
    marks: int = 0
    blocks: list[int] = field(default_factory=list)

    def ratio(self) -> float:
        return (self.chars - self.linked) * (1 + self.marks) / len(self.blocks)


def _beside(names: str) -> bool:
    """Whether class, id or role names mark a part beside the main text."""
    words = [set(re.findall(r"[a-z]+", name)) for name in names.split()]
    return any(x & ASIDE_WORDS and not x & LAYOUT_WORDS for x in words)


def _blocks(page: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...], str, int]]:
    """Path, places of its elements' tags, text and length of linked text of each block, without parts marked as aside."""
    stack: list[tuple[str, str, bool, int]] = []
    parts: list[str] = []
    linked = at = 0
    in_link = False

    def block() -> tuple[tuple[str, ...], tuple[int, ...], str, int] | None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text and not (stack and stack[-1][2]):
            return tuple(x[1] for x in stack), tuple(x[3] for x in stack), text, linked
        return None

    while True:
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += in_link * len(text.strip())
        name = (tag[2] or "").lower() if tag else ""
        if tag is None or name in BLOCK:
            if found := block():
                yield found
            parts, linked = [], 0
        if tag is None:
            return
        at = tag.end()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not tag[1]
        elif name in RAW and not tag[1] and not tag[3].endswith("/"):
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name in BLOCK and tag[1]:
            if any(name == x[0] for x in stack):
                while stack.pop()[0] != name:
                    pass
        elif name in BLOCK:
            if stack and stack[-1][0] == "p":
                stack.pop()
            for group in SIBLINGS:
                if name in group and stack and stack[-1][0] in group:
                    stack.pop()
            found = [(kind.lower(), "".join(x).lower()) for kind, *x in NAMES.findall(tag[3])]
            inside = any(x[0] in ("article", "main") for x in stack)
            aside = name in ASIDE or (name == "header" and not inside) or (name not in WHOLE and any(_beside(x) for _, x in found))
            # An id belongs to one element only, and would keep parts of one kind apart.
            names = "" if name in WHOLE else " ".join(x for kind, x in found if kind != "id")
            stack.append((name, f"{name}.{names}" if names else name, name != "main" and (aside or bool(stack and stack[-1][2])), tag.start()))


def _container(best: tuple[str, ...], strong: list[tuple[tuple[str, ...], tuple[int, ...]]]) -> tuple[str, ...]:
    """Path of the article or main element around the strong blocks, else around the best path, else of what holds them all."""
    common = strong[0][0][: len(commonprefix([places[:-1] for _, places in strong]))]
    for path in (common, best):
        for whole in ("article", "main"):
            if whole in path:
                return path[: path.index(whole) + 1]
    while common and common[-1].split(".")[0] in PARTS:
        common = common[:-1]
    return common


def main_text(page: str) -> str:
    """The main text of a page: its blocks in order, joined by one space; empty if there is none."""
    found = list(_blocks(page))
    paths: dict[tuple[str, ...], _Path] = {}
    for i, (names, _, text, linked) in enumerate(found):
        path = paths.setdefault(names, _Path())
        path.chars += len(text)
        path.linked += min(linked, len(text))
        path.marks += len(PUNCTUATION.findall(text))
        path.blocks.append(i)
    if not paths:
        return ""
    raw = [p.ratio() for p in paths.values()]
    smooth = [(2 * x + a + b) / 4 for a, x, b in zip([raw[0], *raw], raw, [*raw[1:], raw[-1]])]
    best = max(range(len(raw)), key=raw.__getitem__)
    strong = [found[i][:2] for path, ratio in zip(paths.values(), raw) if ratio >= NEAR * raw[best] for i in path.blocks]
    container = _container(list(paths)[best], strong)
    # Without a container of its own, the text shares one with everything else on the page.
    own = any(name.split(".")[0] not in ("html", "body") for name in container)
    chosen = [
        i
        for (names, path), ratio in zip(paths.items(), smooth)
        if (own and names[: len(container)] == container) or ratio >= NEAR * smooth[best]
        or (not own and path.linked * 2 <= path.chars)
        for i in path.blocks
    ]
    return " ".join(found[i][2] for i in sorted(chosen))


def extract_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """Add to the identifying columns `text`, the main text of the whole page, and `n_chars`, its length.

    One row per input row. A null or empty page has an empty text. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html_col):
            texts = [main_text(page) for page in part.column(html_col).to_pylist()]
            ids = [part.column(c) for c in id_cols]
            n = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*ids, pa.array(texts, pa.string()), n], names=[*id_cols, "text", "n_chars"])

    kinds = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in id_cols)
    given = pages.select(*id_cols, F.coalesce(F.col(html_col), F.lit("")).alias(html_col))
    return given.mapInArrow(run, f"{kinds}, text string, n_chars long")
