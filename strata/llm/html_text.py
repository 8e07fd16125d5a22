"""Main text of web pages, found as the best-scoring stretch of the page.

A page is read as a sequence of words and tags.  Words of running text score
positive; tags, and words inside menus, adverts and the like, score negative.
The scores are learnt from labelled pages.  One linear scan finds the stretch
with the highest sum, which is the article.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter, defaultdict
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|button|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
#: Names in class, id and role that mark what is not the article.
ASIDE = frozenset(
    "ad ads advert advertisement advertising adsense banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert"
    " sidebar widget menu nav navbar navigation breadcrumb breadcrumbs header masthead topbar footer comment comments disqus respond reply replies"
    " share sharing social related recommended newsletter subscribe signup login popup modal overlay toolbar pagination pager search complementary contentinfo"
    " fusszeile kopfzeile seitenleiste werbung anzeige hinweis kommentare publicite entete commentaires publicidad cabecera lateral comentarios".split()
)
#: Names such as has-sidebar tell what else is on the page, not what the element holds.
LAYOUT = re.compile(r"(?<![^\s])(?:has|no|with|without)[-_]\S+")
ASIDE_TAGS = frozenset("head nav header footer aside form dialog menu".split())
#: Inside an article these have ids that tell their topic, such as related-work.
TOPICS = frozenset("h1 h2 h3 h4 h5 h6 section".split())
#: Elements that are never opened for an article inside them.
CLOSED_TAGS = ASIDE_TAGS - {"header", "form"}
MAIN_TAGS = frozenset(("article", "main"))
#: Tags that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header"
    " hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset(("br", "td", "th", "img", "input"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that an equal one, or for p any block, closes.
LOOSE = frozenset("p li dt dd tr td th option".split())


def _names(attributes: str, with_id: bool = True) -> str:
    """What the attributes call an element, by class, role and, if wanted, id."""
    found = (m for m in MARKS.finditer(attributes) if with_id or m[1].lower() != "id")
    return " ".join(m[2] or m[3] or m[4] or "" for m in found).lower()


def _is_aside(tag: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds something other than the article.

    The header of an article holds its title, so it counts as part of it.
    """
    if tag in ASIDE_TAGS and not (in_main and tag == "header"):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = LAYOUT.sub("", _names(attributes, not (in_main and tag in TOPICS)))
    parts = set(names.split() if tag in MAIN_TAGS else re.split(r"[^a-z0-9]+", names))
    return bool(parts & (ASIDE - {"header"} if in_main else ASIDE)) or bool(HIDDEN.search(attributes))


def read_page(page: str, wrappers: frozenset[int] | None = None) -> tuple[list[tuple[str, int, int]], list[str]]:
    """Split a page into scored items and blocks of text.

    Items are (kind, count, block): ``count`` words of one kind in a block, or
    a tag, whose block is -1.  Adverts, comments and the like inside an article
    give no items, so that they cannot part it.

    If all articles are in elements named like something else, such as a
    sidebar, and hold more words than the text outside those, the page is read
    again with these elements, ``wrappers`` by their places, taken as layout.
    """
    has_main = re.search(r"<(article|main)\b", page, re.IGNORECASE) is not None if wrappers is None else bool(wrappers)
    free: set[str] = set()  # main tags outside such elements
    around: defaultdict[int, set[int]] = defaultdict(set)  # places of the elements around the others, by their number
    held: Counter[int] = Counter()  # words of the others, likewise
    items: list[tuple[str, int, int]] = []
    blocks: list[list[str]] = [[]]
    opened: list[tuple[str, str, int, str]] = []  # (tag, what it holds, its place or number of elements around it, the kind of text in it)
    tags: Counter[str] = Counter()  # opened elements by tag, and by what they hold
    numbers: list[int] = []  # of the opened elements that hold an article

    def place() -> str:
        return opened[-1][3] if opened else "outside" if has_main else "plain"

    def enter(tag: str, state: str, where: int) -> None:
        inside = place()
        if state == "aside" and inside not in ("aside", "inner"):
            inside = "inner" if inside == "main" else "aside"
        elif state == "main" and inside not in ("aside", "inner"):
            inside = "main"
        opened.append((tag, state, where, inside))
        tags.update((tag, f"/{state}"))
        if state == "held":
            numbers.append(where)

    def leave() -> str:
        tag, state, _, _ = opened.pop()
        tags.subtract((tag, f"/{state}"))
        if state == "held":
            numbers.pop()
        return tag

    def text(part: str) -> None:
        where = place()
        if count := len(part.split()):
            link = " link" if tags["a"] else ""
            if numbers:
                held[numbers[-1]] += count
            if where != "inner":
                items.append((f"word {where}{link}", count, len(blocks) - 1))
        if where not in ("aside", "inner"):
            blocks[-1].append(part)

    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            text(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS and blocks[-1]:
            blocks.append([])
        elif tag in SPACES:
            blocks[-1].append(" ")
        before = place()
        if m[2]:
            while tags[tag] and leave() != tag:
                pass
        else:
            while opened and (tag == "body" or opened[-1][0] == "p" and tag in BLOCKS or opened[-1][0] == tag and tag in LOOSE):
                leave()
            if tag not in VOID:
                in_main = tags["/main"] > 0
                aside = m.start() not in (wrappers or ()) and _is_aside(tag, m[4], in_main)
                state = "aside" if aside else "main" if tag in MAIN_TAGS else ""
                where = -1 if tag in CLOSED_TAGS or HIDDEN.search(m[4]) else m.start()
                if state == "main":
                    outer = [n for _, s, n, _ in opened if s == "aside"]
                    if not outer:
                        free.add(tag)
                    elif -1 not in outer and not _is_aside("div", m[4], False):
                        state, where = "held", len(outer)
                        around[where].update(outer)
                if state or tag in BLOCKS or tag in LOOSE or tag == "a":
                    enter(tag, state, where)
        if "inner" not in (before, after := place()):
            items.append((f"tag {after} {tag}", 1, -1))
    if at < len(page):
        text(html.unescape(page[at:]))
    if wrappers is None and held and "article" not in free:
        nearest = min(held)
        larger = held[nearest] > sum(count for kind, count, _ in items if kind in ("word outside", "word main"))
        if larger or not free:
            return read_page(page, frozenset(around[nearest] if larger else ()))
    return items, [" ".join("".join(b).split()) for b in blocks]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest positive sum; (0, 0) if none."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def learn_weights(labelled: list[tuple[str, str]]) -> dict[str, float]:
    """Scores per kind of item, from (page, main text) pairs.

    A score is the log ratio of how often the kind occurs inside and outside
    the stretch from the first to the last block of the main text.  Tags never
    score above zero, so that they cannot carry a stretch by themselves.
    """
    inside, outside = Counter(), Counter()
    for page, main in labelled:
        items, blocks = read_page(page)
        wanted = set(main.split("\n\n"))
        hits = [i for i, (_, _, block) in enumerate(items) if block >= 0 and blocks[block] in wanted]
        for i, (kind, count, _) in enumerate(items):
            (inside if hits and hits[0] <= i <= hits[-1] else outside)[kind] += count
    n, m = sum(inside.values()) + 1, sum(outside.values()) + 1
    weights = {}
    for kind in inside.keys() | outside.keys():
        score = math.log((inside[kind] + 0.5) / n) - math.log((outside[kind] + 0.5) / m)
        weights[kind] = min(score, -1e-6) if kind.startswith("tag") else score
    return weights


def example_pages() -> list[tuple[str, str]]:
    """Labelled pages in common layouts, filled with made-up words."""
    rng = random.Random(3)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeionrstl", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    layouts = (
        "<body><nav>{menu}</nav><div class='ad'>{note}</div><article>{main}</article><footer>{note}</footer></body>",
        "<body><header>{menu}</header><main><h1>{title}</h1>{main}<section class='comments'><p>{talk}</p></section></main><aside>{menu}</aside></body>",
        "<body><div id='menu'>{menu}</div><div class='content'>{main}</div><div class='sidebar'><p>{talk}</p>{menu}</div><div id='footer'>{note}</div></body>",
        "<body><table><tr><td>{menu}</td><td>{main}</td></tr></table><p><a href='/'>{note}</a></p></body>",
        "<body><div>{menu}</div><div>{main}</div><div>{menu}</div></body>",
        "<body><p class='notice'>{note}</p><form><p>{note}</p></form><article><header><h1>{title}</h1></header>{main}</article><div>{note}</div><div>{menu}</div></body>",
    )
    pages = []
    for i in range(120):
        title, parts = words(3, 9), [words(1, 60) for _ in range(rng.randint(1, 9))]
        layout = layouts[i % len(layouts)]
        body = [f"<p>{p}</p>" for p in parts]
        if i % 4 > 1:
            block = rng.choice(("<div class='ad'>{}</div>", "<div class='notice'><p>{}</p></div>", "<section class='comments'><p>{}</p></section>"))
            body.insert(rng.randint(1, len(body)), block.format(words(10, 80)))
        page = layout.format(menu=links(rng.randint(3, 12)), note=words(3, 15), talk=words(10, 80), title=title, main="".join(body))
        pages.append((f"<html><head><title>{title}</title></head>{page}</html>", "\n\n".join([title, *parts] if "{title}" in layout else parts)))
    return pages


@lru_cache(maxsize=1)
def default_weights() -> dict[str, float]:
    """Weights learnt from :func:`example_pages`, once per process."""
    return learn_weights(example_pages())


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The article of a page: its blocks in order, parted by empty lines.

    The best stretch grows to whole blocks; adverts, forms and comments inside
    it are left out.  NULL, empty and textless pages give an empty string.
    """
    if not page:
        return ""
    items, blocks = read_page(page)
    scores = [count * weights.get(kind, -0.1 if kind.startswith("tag") else 0.1) for kind, count, _ in items]
    start, end = best_stretch(scores)
    chosen = {block for _, _, block in items[start:end] if block >= 0}
    return "\n\n".join(blocks[b] for b in sorted(chosen) if blocks[b])


def main_text_column(page: Column, weights: dict[str, float] | None = None) -> Column:
    """:func:`main_text` of a column of pages."""
    weights = weights or default_weights()

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)

    return extracted(page)


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``; repeated rows and NULL ids are kept."""
    text = read_table(spark, folder, "pages").select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
