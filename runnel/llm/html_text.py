"""Extract the main text of web pages by where text is dense.

The page is cut into lines at its block elements and stripped of markup.
Text lengths are summed over a window that slides over the lines: the main
text starts where the sum surges and ends where it dives to nothing.  Text in
links and in elements that frame a page (menus, headers, footers, sidebars,
notices, adverts, forms, reader comments) has no length there.  It is not kept,
but for links between the texts of one article.  An element around the article
is no frame, whatever its name.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import read

#: Elements whose content is not text of the page at all.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "textarea", "select", "title"}
#: Elements around the main text.
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
#: Words that mark an element as frame if its class, id or role is made of them and of PLACES only.
FRAME_WORDS = re.compile(
    r"ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|"
    r"overlay|newsletter|subscribe|signup|login|search|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|sidebar|"
    r"side|widget\w*|related|recommended|share|sharing|social|comments?|commentlist|disqus|replies|respond|"
    r"contentinfo|complementary|pagination|pager", re.IGNORECASE)
#: Words that do so next to any other word, unless a word before them says that the part is missing.
PLAIN_FRAME_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|newsletter|sidebar|breadcrumbs?|related|recommended|"
    r"comments?|commentlist|disqus|replies", re.IGNORECASE)
MISSING = {"no", "not", "non", "without", "hide", "hidden", "free"}
PLACES = {"site", "page", "main", "top", "bottom", "left", "right", "primary", "secondary", "global", "post", "entry", "box",
          "block", "bar", "list", "area", "section", "container", "wrapper", "inner", "links", "unit", "slot"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre",
          "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | FRAME
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that a new block closes if they were left open.
IMPLIED_END = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
PART = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|([^<]+|<)", re.DOTALL)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
ARTICLE, HEADING = re.compile(r"<(?:article|main)\b", re.IGNORECASE), re.compile(r"<h1\b", re.IGNORECASE)
MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>", re.DOTALL | re.IGNORECASE)


def names_frame(marks: str) -> bool:
    """Whether a whole class, id or role among an element's attributes names a part of the frame."""
    for name in " ".join(a or b or c for a, b, c in MARKS.findall(marks)).split():
        words = [w for w in re.split("[_-]+", name.lower()) if w]
        frame = [w for w in words if FRAME_WORDS.fullmatch(w)]
        if frame and all(w in frame or w in PLACES or w.isdigit() for w in words):
            return True
        if any(PLAIN_FRAME_WORDS.fullmatch(w) for w in words) and not MISSING.intersection(words):
            return True
    return False


def holds_article(page: str, tag: str, at: int, article: int) -> bool:
    """Whether the element opened before ``at`` holds the position ``article`` and most of the page's text."""
    if article < at:
        return False
    depth, end = 1, len(page)
    for found in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])", re.IGNORECASE).finditer(page, at):
        depth += -1 if found[1] else 1
        if not depth:
            end = found.start()
            break
    length = lambda part: len("".join(MARKUP.sub("", part).split()))
    return end > article and 2 * length(page[at:end]) > length(page)


def page_lines(page: str) -> list[tuple[str, int, int]]:
    """The lines of a page outside its frame, each with the length of its text outside links and its article.

    Articles are numbered from 1, and 0 is outside of any.  They are the
    outermost article elements, or main elements on a page without those; a
    page with neither is article -1 as a whole.
    A frame element between two lines leaves an empty line there.  Character
    references are decoded, and white space becomes one space.  A tag that
    never ends is text.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    linked = links = at = depth = 0
    skipped = ""  # the element being skipped; depth counts those of its name that are open in it

    first = ARTICLE.search(page) or HEADING.search(page)
    start = first.start() if first else -1
    body = "article" if re.search(r"<article\b", page, re.IGNORECASE) else "main"
    articles = within = 0  # how many articles began, and how many of their elements are open
    if not ARTICLE.search(page):
        articles, within = -1, 1
    last = page.rfind(">")  # after it, nothing can be a tag

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), articles if within else 0))
        parts.clear()
        linked = 0

    while at < len(page):
        if at > last:
            if not skipped:
                parts.append(page[at:])
                linked += len(page[at:].strip()) if links else 0
            break
        found = PART.match(page, at)
        at = found.end()
        closing, tag, marks, text = found.groups()
        if text is not None:
            if not skipped:
                parts.append(text)
                linked += len(text.strip()) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if skipped:
            if tag == skipped:
                depth += -1 if closing else not marks.endswith("/")
            if depth and not (skipped in IMPLIED_END and (tag in BLOCKS) and tag != skipped and not depth > 1):
                continue
            ended, skipped = skipped, ""
            if tag == ended:
                continue
        if tag in BLOCKS:
            end_line()
            if tag == body:
                articles += not closing and not within
                within = max(0, within - 1) if closing else within + 1
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if closing else 1
        if closing or tag in VOID or marks.endswith("/"):
            continue
        if tag in HIDDEN:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = stop.end() if stop else len(page)
        elif (tag in FRAME or tag not in ("html", "body", "article", "main") and names_frame(marks)
              ) and not holds_article(page, tag, at, start):
            end_line()
            lines.append(("", 0, articles if within else 0))
            skipped, depth = tag, 1
    end_line()
    return lines


def main_lines(lines: list[tuple[str, int, int]], window: int = 3, dense: int = 60) -> list[str]:
    """The lines between each surge and dive of the text length summed over ``window`` lines.

    The sum surges where it reaches ``dense`` characters and dives where no
    line of the window has any; a surge also takes the lines with text right
    before it.  An article with a surge is kept whole, with its heading and
    lists of links; a page without articles from the first surge to the last
    line with text.  If no sum gets that far, all lines with text are the main
    text.
    """
    sizes = [size for _, size, _ in lines]
    sums = [sum(sizes[i:i + window]) for i in range(len(sizes))]
    kept, at = [False] * len(lines), 0
    while at < len(lines):
        if sums[at] < dense:
            at += 1
            continue
        start = at
        while start and sizes[start - 1]:
            start -= 1
        while at < len(lines) and sums[at]:
            at += 1
        kept[start:at] = [True] * (at - start)
    dense_ones = {article for (_, _, article), keep in zip(lines, kept) if keep}
    if -1 in dense_ones:
        first, final = kept.index(True), max(i for i, size in enumerate(sizes) if size)
        kept = [first <= i <= final for i in range(len(lines))]
    kept = [keep or article > 0 and article in dense_ones for (_, _, article), keep in zip(lines, kept)]
    if not any(kept):
        kept = [size > 0 for size in sizes]
    return [text for (text, _, _), keep in zip(lines, kept) if keep and text]


def extract_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by empty lines; empty for a null page."""
    return "\n\n".join(main_lines(page_lines(page))) if page else ""


def main_text(page: Column) -> Column:
    """The main text of the page in a column; never null."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(extract_text)

    return extract(page)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read(spark, root, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
