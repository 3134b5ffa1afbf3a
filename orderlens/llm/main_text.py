"""Main text of web pages by two passes over their blocks.

The first pass decides each block by itself: much linked text or a place in a
menu, footer, advert and the like makes it boilerplate; enough words that form
sentences make it content, by their stop words or, in any language, by the mark at
their end.  Other blocks stay open.  The second pass gives open blocks the label of
the nearest decided block, content if two are equally near or there is none.  The bounds of an
``article`` or ``main`` element count as decided blocks too: content inside,
boilerplate outside.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is never text of the page and has no tags: it ends at the first end tag.
RAW = frozenset("script style title textarea iframe noembed noframes".split())
#: Other elements whose content is never text of the page.
HIDDEN = frozenset("template noscript svg math object canvas select datalist button".split())
ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW | HIDDEN}
#: Elements that hold boilerplate.
OUTER = frozenset("nav footer aside form dialog menu".split())
#: Elements that hold the article.
INNER = frozenset("article main".split())
#: Elements that run on within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output picture q s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Class, id and role names that mark boilerplate, alone or joined with each other.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may be joined with these, as in "site-footer"; "entry-header" or "has-sidebar" mark nothing.
BESIDE_MARKS = frozenset(
    "area bar block bottom box buttons container form links list main posts primary reader secondary section signup site slot top unit user wrapper".split()
)
#: Elements and marks of places whose articles are comments or teasers, not the page's own.
SHUT = frozenset("aside nav footer comment comments disqus navigation related sidebar".split())
#: Frequent function words of English, Spanish, French and German.
STOP_WORDS = frozenset(
    """a an and are as at be by for from in is it of on or that the this to was were with
    al con de del el en es la las lo los no para por que se su un una y
    au aux avec ce dans des du elle est et il le les ne par pas pour qui sur une
    auf das dem den der die ein eine für ist mit nicht sich sie und von zu""".split()
)
#: The end of a sentence; Thai and Lao mark none, so their letters suffice.
SENTENCE = re.compile(r"""[.!?\u2026\u3002\uFF01\uFF1F\uFF0E\u061F\u06D4\u0964\u0965\u1362\u0589\u104B\u17D4\u0F0D]["'\u201D\u2019\u00BB\u300D\u300F)\]]*\Z|[\u0E01-\u0EDF]""")
#: Letters of scripts without spaces between words; two count as a word.
UNSPACED = re.compile(r"[\u0E01-\u0FFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")
MIN_WORDS = 10
MIN_STOP_SHARE = 0.2
MAX_LINK_SHARE = 0.5

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LINK = re.compile(r"(?:^|\s)href\s*=", re.I)

GOOD, BAD, OPEN = 1, 0, None


def _marks(attributes: str) -> set[str]:
    """Marks of boilerplate among the whole names of an element."""
    found: set[str] = set()
    if "=" in attributes:
        for m in NAMED.finditer(attributes):
            for name in "".join(m.groups("")).lower().split():
                words = set(re.findall(r"[^\W\d_]+", name))
                if words <= MARKS | BESIDE_MARKS:
                    found |= words & MARKS
    return found


def read_blocks(page: str) -> list[tuple[str, float, int | None]]:
    """(text, share of linked text, place) of each block in page order; place: in an article, in boilerplate or neither."""
    found, parts, linked = [], [], 0
    stack: list[tuple[str, int | None, bool, bool]] = []  # open elements, the place inside them, whether it is shut and whether hidden
    place: int | None = None
    shut = hidden = False
    endless: set[str] = set()  # hidden elements without an end tag further on
    in_link = False
    end = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not hidden:
            parts.append(raw)
            linked += in_link * len(raw)

    def close() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            if text := " ".join(html.unescape(raw).split()):
                heading = place is GOOD and stack and stack[-1][0] in HEADINGS  # an article's headline may link to itself
                found.append((text, 0.0 if heading else linked / len(raw), place))
            parts.clear()
            linked = 0

    while m := TAG.search(page, end):
        add(page[end : m.start()])
        end, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag == "a":
                in_link = False
            elif tag not in INLINE:
                k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
                if not hidden or (k is not None and not stack[k][3]):
                    close()
                if k is not None:  # ends what is still open inside, too
                    del stack[k:]
                    place, shut, hidden = stack[-1][1:] if stack else (None, False, False)
        elif tag in RAW:
            if not m[3].endswith("/"):
                ends = ENDS[tag].search(page, end)
                end = ends.end() if ends else len(page)
            if not hidden:
                close()
        elif tag in HIDDEN:
            if not hidden and tag not in ("svg", "math"):
                close()
            if not m[3].endswith("/") and tag not in endless:
                if ENDS[tag].search(page, end):
                    hidden = True
                    stack.append((tag, place, shut, hidden))
                else:
                    endless.add(tag)
        elif hidden:
            if tag not in INLINE and tag not in VOID and tag != "p" and not m[3].endswith("/"):
                stack.append((tag, place, shut, hidden))
        elif tag == "a":
            in_link = LINK.search(m[3]) is not None  # without a target it is a place to jump to
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close()
            if tag not in VOID and tag != "p":
                marks = _marks(m[3]) if tag not in ("html", "body") else set()
                if place is GOOD:
                    marks.discard("header")  # an article's own header holds its headline
                shut = shut or tag in SHUT or not SHUT.isdisjoint(marks)
                if tag in INNER and not shut:
                    place = GOOD
                elif tag in OUTER or (tag == "header" and place is None) or marks:
                    place = BAD
                stack.append((tag, place, shut, hidden))
    add(page[end:])
    close()
    return found


def label_blocks(found: list[tuple[str, float, int | None]]) -> list[bool]:
    """Whether each block is content."""
    labels: list[int | None] = []
    for text, links, place in found:
        words = text.lower().split()
        if place is BAD or links > MAX_LINK_SHARE:
            labels.append(BAD)
        elif (len(words) >= MIN_WORDS or (not text.isascii() and len(UNSPACED.findall(text)) >= 2 * MIN_WORDS)) and (
            SENTENCE.search(text) or sum(w in STOP_WORDS for w in words) >= MIN_STOP_SHARE * len(words)
        ):
            labels.append(GOOD)
        else:
            labels.append(OPEN)
    # boilerplate elements say nothing about the blocks around them
    free = [i for i, (_, _, place) in enumerate(found) if place is not BAD]
    nearest: dict[int, tuple[int, int]] = {}  # distance and label, content as the lesser of equals
    for order in (free, free[::-1]):
        last, distance, where = OPEN, 0, None
        for i in order:
            distance += 1
            if found[i][2] != where:  # an article's bound is a neighbour as well
                where = found[i][2]
                last, distance = (GOOD if where is GOOD else BAD), 1
            if labels[i] is not OPEN:
                last, distance = labels[i], 0
            elif last is not OPEN:
                nearest[i] = min(nearest.get(i, (distance, -last)), (distance, -last))
    return [bool(-nearest.get(i, (0, -GOOD))[1] if x is OPEN else x) for i, x in enumerate(labels)]


def main_text(page: str | None) -> str:
    found = read_blocks(page or "")
    return "\n".join(text for (text, _, _), good in zip(found, label_blocks(found)) if good)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` (blocks joined by a line break) and ``n_chars``.

    Null and empty pages, and pages without content, give an empty text.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    types = [f"{n} {rows.schema[n].dataType.simpleString()}" for n in ("id", "url")]
    return rows.mapInArrow(_extract, ", ".join([*types, "text string", "n_chars long"])).withColumnsRenamed({"id": id_col, "url": url_col})
