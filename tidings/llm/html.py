"""Main text of web pages, by agreement of the pages of each host.

Every page scores its containers by how much running text they hold.  Their
paths, generalised to tags and classes, are voted on per host, and each page is
then read again from the winning path.  A page without it uses its own best
container.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidings.llm.tables import stored

#: What a "<" may begin: a comment, a declaration or a tag.
_OPENING = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][a-zA-Z0-9:-]*))")
#: The rest of a tag; a ">" inside a quoted value does not end it.
_REST = re.compile(r"""((?:[^=>]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>""")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'/])(class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Bare words after a one-letter tag, as in "a<b and c>d", which is a comparison.
_COMPARISON = re.compile(r"(?!\s+(?:hidden|inert|download)\b)[^=]*[^=\s/][^=]*")

CONTAINERS = frozenset("article div main section td".split())
BLOCKS = CONTAINERS | frozenset(
    "address blockquote body caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table tbody tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is not text at all.  Drawings and formulas may also close themselves.
RAW = frozenset("script style noscript template textarea title iframe svg math object select".split())
DRAWINGS = frozenset("svg math".split())
#: Elements that end when one of their kind begins beside them.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
#: Containers further inside than this have no path of their own.
MAX_DEPTH = 32

#: Page furniture, by tag, by role, and by the first or last word of a class or id.
FURNITURE = frozenset("nav header footer aside form button menu dialog head".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notification popup promo promotion related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: First words of names that tell how a page is laid out or filed, not what an element is.
DESCRIBING = frozenset("with without has have no not is show hide category tag type status format".split())
#: First words of names of an article's own header.
ARTICLE_WORDS = frozenset("article content entry page post story".split())
#: The part around text that is in no furniture.
NONE = -1
#: What is around text outside all elements: its tag, part and container paths.
OUTERMOST = ("body", NONE, ("body",))


@dataclass
class Part:
    """An element that looks like page furniture, within the part ``outer``."""

    outer: int
    may_wrap: bool
    holds_article: bool = False
    wraps: bool = False


def furniture_word(name: str) -> str | None:
    """The word by which a class or id names page furniture, if it does."""
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    if not words or words[0] in DESCRIBING:
        return None
    if words[-1] == "header" and words[0] in ARTICLE_WORDS:
        return None
    # Page builders call every piece of content some kind of widget.
    return next((w for w in (words[0], words[-1]) if w in FURNITURE_WORDS and (w != "widget" or w == words[0])), None)


class Page:
    """The text blocks of a page: (text, link characters, furniture or not, paths of the containers around it).

    Forms and elements with the name of furniture sometimes wrap the article
    itself.  They count as its wrapper if they hold a ``main`` element, or if they
    hold an article while the page has no running text elsewhere.  Reading takes
    time in proportion to the page, however broken its markup is.
    """

    def __init__(self, source: str):
        self._found: list[tuple[str, int, int, tuple[str, ...]]] = []
        self._stack: list[tuple[str, int, tuple[str, ...]]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[Part] = []
        self._text: list[str] = []
        self._links, self._in_link = 0, False
        self._read(source)
        self._flush()
        self.blocks = self._resolved()

    def _read(self, source: str) -> None:
        at, last_end, quotes, never_closed = 0, source.rfind(">"), True, set()
        while (start := source.find("<", at)) >= 0:
            self._add(source[at:start])
            found = _OPENING.match(source, start)
            if found and found[1]:
                end = source.find("-->", start + 2)
                at = end + 3 if end >= 0 else len(source)
                continue
            if not found or start > last_end:
                self._add("<")
                at = start + 1
                continue
            rest = _REST.match(source, found.end()) if quotes and found[4] else None
            # A quote that never ends hides every later ">", so quotes are ignored from there on.
            quotes = quotes and (rest is not None or not found[4])
            end = rest.end() if rest else source.index(">", found.end()) + 1
            attributes = source[found.end() : end - 1]
            if found[4] and len(found[4]) == 1 and not found[3] and _COMPARISON.fullmatch(attributes):
                self._add("<")
                at = start + 1
                continue
            at = end
            if not found[4]:
                continue
            tag = found[4].lower()
            if found[3]:
                self._close(tag)
            elif tag not in RAW:
                self._open(tag, attributes)
            elif not (tag in DRAWINGS and attributes.endswith("/")) and tag not in never_closed:
                closing = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(source, at)
                if closing:
                    at = closing.end()
                elif tag in DRAWINGS:
                    never_closed.add(tag)
                else:
                    return
        self._add(source[at:])

    def _add(self, text: str) -> None:
        if text:
            self._text.append(text)
            if self._in_link:
                self._links += len(text)

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        if text:
            _, part, paths = self._stack[-1] if self._stack else OUTERMOST
            self._found.append((text, self._links, part, paths))
        self._text, self._links = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = True
        if tag == "br":
            self._text.append(" ")
        if tag not in BLOCKS and tag not in FURNITURE:
            return
        self._flush()
        while self._stack and (self._stack[-1][0] == "p" or self._stack[-1][0] in ENDED_BY.get(tag, ())):
            self._open_tags[self._stack.pop()[0]] -= 1
        if tag in VOID:
            return
        _, part, paths = self._stack[-1] if self._stack else OUTERMOST
        names = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)}
        if self._is_furniture(tag, names):
            self._parts.append(Part(part, tag == "form" or tag not in FURNITURE))
            part = len(self._parts) - 1
        elif part != NONE and (tag in ("main", "article", "h1") or tag == "p" and self._open_tags["form"]):
            self._parts[part].holds_article = True
            while tag == "main" and part != NONE and self._parts[part].may_wrap and not self._parts[part].wraps:
                self._parts[part].wraps = True
                part = self._parts[part].outer
            part = self._stack[-1][1]
        if tag in CONTAINERS and len(paths) < MAX_DEPTH:
            # Numbers tell pages of a host apart, not templates.
            classes = sorted({re.sub(r"\d+", "", c) for c in names.get("class", "").lower().split()} - {""})
            paths = (*paths, paths[-1] + " > " + ".".join([tag, *classes]))
        self._stack.append((tag, part, paths))
        self._open_tags[tag] += 1

    def _is_furniture(self, tag: str, names: dict[str, str]) -> bool:
        in_article = self._open_tags["article"] + self._open_tags["main"] > 0
        if tag in FURNITURE:
            return tag != "header" or not in_article
        if tag in ("body", "main"):
            return False
        words = {furniture_word(name) for value in names.values() for name in value.split()} - {None}
        return bool(words - {"header"} if in_article else words)

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag] > 0:
            self._flush()
            closed = None
            while closed != tag:
                closed = self._stack.pop()[0]
                self._open_tags[closed] -= 1
        elif tag in BLOCKS or tag in FURNITURE:
            self._flush()

    def _resolved(self) -> list[tuple[str, int, bool, tuple[str, ...]]]:
        """The blocks, once it is known which parts are furniture and which wrap the article."""
        running: Counter[int] = Counter()
        for text, links, part, _ in self._found:
            running[part] += max(len(text) - links, 0)
        inside = defaultdict(list)
        for i in range(len(self._parts) - 1, -1, -1):
            part = self._parts[i]
            inside[part.outer].append(i)
            if part.outer != NONE and part.may_wrap and part.holds_article:
                self._parts[part.outer].holds_article = True
        free, ahead = running[NONE], inside[NONE]
        while ahead:
            i = ahead.pop()
            part = self._parts[i]
            part.wraps = part.wraps or free == 0 and part.may_wrap and part.holds_article
            if part.wraps:
                free += running[i]
                ahead += inside[i]
        hidden = {NONE: False}
        for i, part in enumerate(self._parts):
            hidden[i] = hidden[part.outer] or not part.wraps
        return [(text, links, hidden[part], paths) for text, links, part, paths in self._found]

    def scores(self) -> dict[str, float]:
        """For each container path its running text less its links and furniture, as a share of the page's best."""
        total: dict[str, float] = defaultdict(float)
        for text, links, furniture, paths in self.blocks:
            for path in set(paths):
                total[path] += -len(text) if furniture else len(text) - 2 * links
        best = max(total.values(), default=0)
        return {path: score / best for path, score in total.items() if score > 0}

    def main_text(self, path: str | None) -> str:
        """The blocks under ``path``, or under the page's own best container, without furniture."""
        if not any(path in paths and not furniture for _, _, furniture, paths in self.blocks):
            path = max(self.scores().items(), key=lambda x: (x[1], len(x[0]), x[0]), default=(None, 0))[0]
        return "\n\n".join(text for text, _, furniture, paths in self.blocks if not furniture and (path is None or path in paths))


def container_scores(html_column: Column | str) -> Column:
    """Each page's container paths with their scores."""

    @arrow_udf("array<struct<path: string, score: double>>")
    def scores(pages: pa.Array) -> pa.Array:
        rows = [[{"path": k, "score": v} for k, v in Page(x or "").scores().items()] for x in pages.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("score", pa.float64())])))

    return scores(html_column)


def text_under(html_column: Column | str, path: Column | str) -> Column:
    """Each page's main text, read from the given container path."""

    @arrow_udf("string")
    def text(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([Page(x or "").main_text(p) for x, p in zip(pages.to_pylist(), paths.to_pylist(), strict=True)], pa.string())

    return text(html_column, path)


def host_of(url: Column | str) -> Column:
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, host, path and text of every page.

    Blocks are joined by an empty line, white space inside a block becomes one
    blank, and character references are decoded.  A null or empty page has an
    empty text.  Pages without a host vote together.
    """
    rows = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    votes = rows.select("host", F.inline(container_scores("html"))).groupBy("host", "path").agg(F.sum("score").alias("score"))
    # Of paths with the same votes, the innermost wins.
    rank = F.struct(F.round("score", 6), F.length("path"), "path")
    winners = stored(votes.groupBy("host").agg(F.max_by("path", rank).alias("path")), "host-paths")
    return rows.join(winners, "host", "left").select("page_id", "url", "host", "path", text_under("html", "path").alias("text"))
