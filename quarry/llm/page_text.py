"""Main text of web pages from the distribution of text over their lines.

Markup is stripped so that every block element becomes one line, and parts that are never
article text (menus, forms, scripts, adverts and the like) become runs of empty lines. Text
lengths are summed over a sliding window of lines. The sum surges where an article begins and
dives to nothing where it ends; the lines between the two are kept, short ones included. On pages
without an article element, so are short lines that only a left-out part separates from the text.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import read_table, with_fields

#: Lines in a window; a part that is left out opens a gap of as many empty lines.
WINDOW = 3
#: Characters in a window from which its text counts as a surge.
SURGE = 80

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
RAW = {name: re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I)
       for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math")}
#: Elements that hold no article text.
LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button",
            "object", "audio", "video", "canvas", "map", "datalist", "fieldset"}
BLOCKS = {"address", "article", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "figcaption",
          "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "caption"} | LEFT_OUT
#: Elements that, directly in the body, can hold a part of the page of their own.
CONTAINERS = {"article", "center", "div", "main", "section", "table"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Names in an element's class, id or role that mark it as no part of the article: one of these words, alone or
#: with words that only say which or what kind of part it is. Others, as in "has-sidebar", describe a wrapper.
TALK = r"comments?|disqus|replies|reply"
WORDS = (r"ads?|adverts?|advertisement|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|header|"
         r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|search|share|"
         r"sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget")
BEFORE = r"site|page|main|top|bottom|left|right|primary|secondary|global|mobile|post|article|entry|user|google|gdpr"
AFTER = (r"area|articles|bar|block|body|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|media|"
         r"overlay|posts|right|section|signup|slot|stories|thread|title|top|unit|wrap|wrapper|\d+")
NAMED = r"(?:^|\s)(?:(?:{1})[_-]+)*(?:{0})(?:[_-]+(?:{0}|{2}))*(?:$|\s)"
TALKING = re.compile(NAMED.format(TALK, BEFORE, AFTER), re.I)
MARKED = re.compile(NAMED.format(f"{TALK}|{WORDS}", BEFORE, AFTER), re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


def is_named(pattern: re.Pattern, attributes: str) -> bool:
    """True if a class, id or role fits the pattern."""
    return any(pattern.search("".join(m)) for m in NAMES.findall(attributes))


def is_left_out(name: str, attributes: str, inside: list[str]) -> bool:
    """True for an element whose text never belongs to the article."""
    if name == "header" and "article" in inside:
        return False
    if name in LEFT_OUT:
        return True
    if name in ("html", "body", "article", "main") or not attributes.strip():
        return False
    return bool(HIDDEN.search(attributes))


class Part:
    """An element left out for its name: where it begins and what it holds."""

    def __init__(self, start: int, talk: bool, within: bool):
        self.start, self.talk, self.within = start, talk, within  # within: inside an article or main element
        self.size = 0  # characters outside of links
        self.article = False


def wrappers(parts: list[Part], size: int, has_article: bool) -> set[int]:
    """Starts of the parts that hold the article, given the size of the other text.

    Such a part has an article or main element or most of the page's text, and no article has
    text outside of it, unless it is the smaller piece. Readers' comments often outweigh the
    article, so they never count.
    """
    parts = [part for part in parts if not part.talk]
    total = size + sum(part.size for part in parts)
    found = set()
    for part in parts:
        most = 2 * part.size > total
        if most and (part.article or part.within) or not has_article and (most or part.article):
            found.add(part.start)
    return found


def read_lines(page: str, kept: set[int]) -> tuple[list[str], list[int], set[int]]:
    """The text lines of a page, one per block; each part that is left out is a gap of ''.

    Inside an article or main element, a part that is left out opens no gap. ``kept`` has the
    starts of elements that are kept despite their names.

    On pages without text in an article or main element, the second list numbers the outermost
    container of each line; 0 stands for the body itself and for main headings. Else it is empty.
    The third has the starts of left-out elements that turn out to hold the article.
    """
    lines, words = [], []
    homes: list[int] = []
    outermost = 0  # containers begun directly in the body
    parts: list[Part] = []
    part = None  # the named element being left out
    has_article = False
    inside: list[str] = []
    out_at = None  # depth of the element being left out
    at = 0

    def end_line() -> None:
        nonlocal has_article
        line = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if line:
            lines.append(line)
            top = next((x for x in inside if x not in ("html", "body")), "")
            homes.append(outermost if top in CONTAINERS and "h1" not in inside else 0)
            has_article = has_article or bool({"article", "main"} & set(inside))

    def gap() -> None:
        if not {"article", "main"} & set(inside):
            lines.extend([""] * WINDOW)
            homes.extend([0] * WINDOW)

    while at < len(page):
        token = TOKEN.search(page, at)
        if out_at is None:
            words.append(page[at:token.start() if token else len(page)])
        elif part and "a" not in inside:
            part.size += len(page[at:token.start() if token else len(page)].strip())
        if not token:
            break
        at = token.end()
        closing, name, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not name:
            continue
        if name in RAW and not closing:
            end = RAW[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if out_at is None and name in BLOCKS:
            end_line()
        elif out_at is None and name == "br":
            words.append(" ")
        if name in EMPTY or name not in BLOCKS and name not in ("span", "a"):
            continue
        if not closing:
            if name in ("p", "li", "tr", "td", "dt", "dd") and inside[-1:] == [name]:
                inside.pop()  # its end tag may be left away
                if out_at is not None and len(inside) <= out_at:
                    out_at = None
            marked = bool(attributes.strip()) and is_named(MARKED, attributes)
            if name in ("article", "main"):
                if out_at is not None and part and not marked and not LEFT_OUT & set(inside[out_at:]):
                    part.article = True
            elif out_at is None:
                never = is_left_out(name, attributes, inside)
                if never or marked and name not in ("html", "body", "header") and token.start() not in kept:
                    gap()
                    out_at = len(inside)
                    within = bool({"article", "main"} & set(inside))
                    part = None if never else Part(token.start(), is_named(TALKING, attributes), within)
                    parts += [part] if part else []
            outermost += all(x in ("html", "body") for x in inside)
            inside.append(name)
        elif name in inside:
            while inside.pop() != name:
                pass
            if out_at is not None and len(inside) <= out_at:
                out_at = None
                gap()
            elif name in ("article", "main"):
                gap()
    if out_at is None:
        end_line()
    found = wrappers(parts, sum(map(len, lines)), has_article)
    return lines, [] if has_article else homes, found


def page_lines(page: str) -> tuple[list[str], list[int]]:
    """The text lines of a page and their containers, read again as long as wrappers of the article turn up."""
    kept: set[int] = set()
    while True:
        lines, homes, found = read_lines(page, kept)
        if not found:
            return lines, homes
        kept |= found


def between_surge_and_dive(lines: list[str], homes: list[int]) -> list[str]:
    """The lines of all stretches without a gap whose windows surge; else of the longest one.

    With ``homes``, also all lines between these stretches, in the same containers or in none.
    """
    lengths = np.array([len(line) for line in lines] or [0])
    total = np.concatenate([[0], np.cumsum(lengths)])
    count = len(lengths)
    sums = total[np.minimum(np.arange(count) + WINDOW, count)] - total[:-1]
    filled = np.concatenate([[False], sums > 0, [False]])
    starts, dives = np.flatnonzero(filled[1:] & ~filled[:-1]), np.flatnonzero(filled[:-1] & ~filled[1:])
    if not len(starts):
        return []
    peaks = np.array([sums[a:b].max() for a, b in zip(starts, dives)])
    surging = peaks >= min(SURGE, peaks.max())
    stretches = list(zip(starts[surging].tolist(), dives[surging].tolist()))
    if not homes:
        return [line for a, b in stretches for line in lines[a:b] if line]
    first, last = stretches[0][0], stretches[-1][1]
    filled_homes = {0, *(home for a, b in stretches for home in homes[a:b])}
    return [line for i, line in enumerate(lines) if line and (first <= i < last or homes[i] in filled_homes)]


def main_text(page: str | None) -> str:
    """The article text of a page, one line per block; '' if there is none."""
    return "\n".join(between_surge_and_dive(*page_lines(page or "")))


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``: the article text of each page, blocks joined by line feeds.

    A null or empty page, or one without text, gives ''. Markup may be broken off or unclosed.
    Repeated rows are treated alike; a column of ``pages`` named ``text`` is replaced.
    """
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in column], pa.string())

    return with_fields(pages, F.struct(F.arrow_udf(extract, "string")(pages[column]).alias("text")), ["text"])


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text and its length for every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages).drop("html")
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))
