"""Main text of web pages, chosen block by block.

The first pass labels each block of text from its length, its share of stop words and
its share of linked text; blocks in regions that announce themselves as menus, adverts
and the like are out at once. The second pass gives each undecided block the label of
the nearest decided ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from .words import slices

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their they this to was we were which will with you "
    "als auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht noch oder sich sie sind um und von war werden wie wird zu zum zur "
    "au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous ou où par pas plus pour que qui sa se ses son sont sur un une vous "
    "al como con del el ella en entre era es esta este esto fue ha hay la las lo los más muy no o para pero por que se sin son su sus también un una y ya".split()
)

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|svg|iframe|textarea|select|title|object"
#: Elements that stand within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold blocks and must be closed.
CONTAINERS = frozenset("article aside body div dl fieldset footer form header main menu nav ol section table ul".split())
#: Containers that hold no main text, and words of class, id or role that say so.
OUTSIDE = frozenset("aside fieldset footer form menu nav".split())
OUTSIDE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disclaimer disqus footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)

#: Words that say nothing about a region, as in ``left-sidebar`` or ``comments-area``.
NEUTRAL_NAMES = frozenset(
    "area bar block bottom box buttons column container content group header inner item items left links list main page post posts primary right "
    "row section secondary site slot small top unit wrap wrapper".split()
)

#: Characters below which a block is too short to judge, and from which it may be judged on its own.
SHORT, LONG = 70, 200
#: Share of linked characters above which a block is a list of links.
MOST_LINKED = 0.5
#: Shares of stop words above which a long block is text, and below which it is not. A page below the latter is in another language.
MANY_STOP_WORDS, FEW_STOP_WORDS = 0.2, 0.02

#: Comments, raw elements, declarations and tags. What is never closed reaches to the end of the page.
_TOKEN = re.compile(
    rf"<!--(?:.*?-->|.*)|<({RAW})\b[^>]*>(?:.*?</\1\s*>|.*)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)(?:((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)|[^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    linked: int
    outside: bool
    in_article: bool


def named_outside(attributes: str) -> bool:
    """Whether a class, id or role names a region without main text.

    All words of a name must fit: ``sidebar-left`` is such a region, ``with-sidebar`` is not.
    """
    for name in " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().split():
        words = set(re.findall(r"[a-z]+", name))
        if words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | NEUTRAL_NAMES:
            return True
    return False


def page_blocks(html: str) -> list[Block]:
    """Texts between the ends of blocks, with white space and character references resolved."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, bool]] = [("", False, False)]
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw)
            parts.append(text)
            if in_link:
                linked += len("".join(text.split()))

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, *open_tags[-1][1:]))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        closing, name = token[2], (token[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        close()
        in_link = False
        if name not in CONTAINERS:
            continue
        if closing:
            while open_names[name]:
                last = open_tags.pop()[0]
                open_names[last] -= 1
                if last == name:
                    break
        else:
            _, outside, in_article = open_tags[-1]
            own = name in OUTSIDE or (name == "header" and not in_article) or (name not in ("body", "main") and named_outside(token[4] or ""))
            open_names[name] += 1
            open_tags.append((name, outside or own, in_article or name in ("article", "main")))
    add(html[at:])
    close()
    return blocks


def stop_word_share(text: str) -> float:
    words = re.findall(r"\w+", text.lower())
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def in_known_language(texts: list[str]) -> bool:
    """Whether texts hold stop words; each counts by its length, as some languages have no spaces between words."""
    return sum(stop_word_share(t) * len(t) for t in texts) >= FEW_STOP_WORDS * sum(map(len, texts))


def link_lists(blocks: list[Block]) -> list[bool]:
    """Which blocks are lists of links: those that are mostly linked, in an article only next to another."""
    linked = [b.linked > MOST_LINKED * len("".join(b.text.split())) for b in blocks]
    return [own and (not b.in_article or before or after) for b, own, before, after in zip(blocks, linked, [False, *linked], [*linked[1:], False], strict=False)]


def first_label(block: Block, is_list: bool, known_language: bool) -> bool | None:
    """Whether a block is main text, or None if it is not clear from the block itself.

    Long blocks without stop words are lists of names or codes; an article may hold some.
    In a language whose stop words are not known, long blocks are text.
    """
    size = len(block.text)
    if is_list:
        return False
    if size < SHORT:
        return None
    share = stop_word_share(block.text)
    if share >= MANY_STOP_WORDS:
        return True
    return not known_language if size >= LONG and share < FEW_STOP_WORDS and not block.in_article else None


def main_text(html: str) -> str:
    """Main blocks of a page, in order, one per line.

    Regions without main text take no part, so what stands between them keeps its neighbours.
    """
    blocks = [b for b in page_blocks(html) if not b.outside]
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    lists = link_lists(blocks)
    known = all(b.in_article for b in blocks) or in_known_language([b.text for b, is_list in zip(blocks, lists, strict=True) if not is_list])
    labels = [first_label(b, is_list, known) for b, is_list in zip(blocks, lists, strict=True)]
    if True not in labels:  # a page of short blocks alone: those in no other region are its text
        return "\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label is None)
    decided = [i for i, label in enumerate(labels) if label is not None]
    out, after = [], 0
    for i, (block, label) in enumerate(zip(blocks, labels, strict=True)):
        while after < len(decided) and decided[after] < i:
            after += 1
        if label is None:
            near = decided[max(after - 1, 0) : after + 1]
            closest = min(abs(j - i) for j in near)
            label = any(labels[j] for j in near if abs(j - i) == closest)
        if label:
            out.append(block.text)
    return "\n".join(out)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            texts = [main_text(html or "") for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of the main text of each page.

    Blocks stand in page order, joined by line breaks; within a block, each run of white
    space is one space. A null or empty ``html``, or a page without main text, gives an
    empty text. Repeated rows are each returned; other columns are ignored.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_extracted, f"page_id {kind}, url string, text string, n_chars long")
