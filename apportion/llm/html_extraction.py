"""Main text of web pages by a vote of each host's pages on where their article is.

Every page votes for the innermost container that holds its article-like text, named by a
generalised tag-class path, and so for all containers around it. The innermost path that nearly
all pages of a host agree on is used to extract all pages of that host again.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.session import run_folder

from .batches import slices, texts_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    # Atomic steps: each quote is read in one way, and a page that is cut off in a tag ends there.
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^>"']+|"[^"<]*"|'[^'<]*'|["'])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CONTAINERS = {"body", "div", "article", "section", "main", "td"}
BLOCKS = CONTAINERS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "th", "blockquote", "pre",
    "figure", "figcaption", "header", "footer", "nav", "aside", "form", "hr", "address", "details", "summary", "html",
}
NO_ARTICLE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Words in a class or id that mark an element as furniture of the page.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|menu|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|replies|shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I,
)
# Of these, the ones that also name the parts of a page in the class of the element around them.
LAYOUT = re.compile(r"(?:^|[\s_-])(?:banner|breadcrumbs?|footer|menu|nav\w*|sidebar|toolbar|widget)(?:$|[\s_-])", re.I)
VOID = {"hr"}
PARAGRAPHS = {"p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6"}
ITEMS, LISTS = {"li", "dt", "dd"}, {"ul", "ol", "dl"}  # an item may hold paragraphs and ends with the next one or with its list
NEARLY_ALL = 0.9
MOST = 0.8


@dataclass(frozen=True, slots=True)
class Block:
    path: tuple[str, ...]  # steps of the containers around it
    text: str
    worth: int  # characters, less those in links twice
    paragraph: bool  # a paragraph, heading or list item


@dataclass(slots=True, eq=False)
class Marked:
    """An element that its tag or class marks as furniture, or the page around all of them."""

    around: Marked | None
    furniture: bool
    layout: bool  # the mark may also stand on an element around the whole page
    worth: int = 0  # of the text that is in no other furniture inside
    heads: int = 0  # <article>, <main> and <h1>, counted likewise


def blocks_of(page: str) -> list[Block]:
    """The text blocks outside the page's furniture.

    A path step is a container's tag and classes with digits made equal. Unclosed inline tags
    and closing tags without an opening one do not disturb the order of blocks.
    """
    whole = Marked(None, False, False)
    found: list[tuple[Block, Marked]] = []
    stack: list[tuple[str, str | None, Marked]] = []
    marks: list[Marked] = []
    text: list[str] = []
    link = [0, 0]  # depth, characters
    at, last = 0, ""
    own: Marked | None = None  # of a paragraph that is furniture itself

    def close_block() -> None:
        joined = " ".join("".join(text).split())
        if joined:
            path, mark = tuple(step for _, step, _ in stack if step), own or (stack[-1][2] if stack else whole)
            found.append((Block(path, joined, max(len(joined) - 2 * link[1], 0), last in PARAGRAPHS), mark))
            mark.worth += found[-1][0].worth
        text.clear()
        link[1] = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = html.unescape(page[at : token.start()])
            text.append(piece)
            link[1] += len(piece) * (link[0] > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            link[0] = 0 if token["end"] else 1
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS or tag in NO_ARTICLE:
            close_block()
            last = "" if token["end"] else tag
            if own and not (own_tag in ITEMS and tag not in ITEMS and tag not in LISTS):
                own = None
            mark = stack[-1][2] if stack else whole
            if token["end"]:
                depth = next((d for d in range(len(stack) - 1, -1, -1) if stack[d][0] == tag), None)
                if depth is not None:
                    del stack[depth:]
                continue
            mark.heads += tag in ("article", "main", "h1")
            if tag in PARAGRAPHS:
                words = " ".join(m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(token["attributes"]))
                # Names of the page's layout are also given to plain paragraphs.
                if FURNITURE.search(LAYOUT.sub(" ", words)):
                    own, own_tag = Marked(mark, True, False), tag
                    marks.append(own)
            if tag not in VOID and tag not in PARAGRAPHS:
                names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(token["attributes"])}
                inside = any(t in ("article", "main") for t, _, _ in stack)
                words = [names[k] for k in ("class", "id", "role") if FURNITURE.search(names.get(k, ""))] if tag != "body" else []
                if words or tag in NO_ARTICLE or tag == "header" and not inside:
                    layout = (tag == "form" or tag not in NO_ARTICLE and tag != "header") and all(
                        not FURNITURE.search(LAYOUT.sub(" ", w)) for w in words)
                    mark = Marked(mark, True, layout)
                    marks.append(mark)
                step = ".".join([tag, *re.sub(r"\d+", "0", names.get("class", "")).split()]) if tag in CONTAINERS else None
                stack.append((tag, step, mark))
    text.append(html.unescape(page[at:]))
    close_block()
    _free_wrappers(marks)
    return [block for block, mark in found if not _in_furniture(mark)]


def _free_wrappers(marks: list[Marked]) -> None:
    """Take the mark off elements with most of the text that is in no other furniture.

    Advertisements, comments and the like can be longer than an article, so they only lose their
    mark where the one heading or article element is inside.
    """
    for mark in reversed(marks):  # the inner ones first: what they free counts for the element around them
        around = mark.around
        if mark.worth and mark.worth >= MOST * (mark.worth + around.worth) and (mark.layout or mark.heads and not around.heads):
            mark.furniture = False
            around.worth += mark.worth
            around.heads += mark.heads


def _in_furniture(mark: Marked | None) -> bool:
    while mark and not mark.furniture:
        mark = mark.around
    return mark is not None


def article_path(blocks: list[Block]) -> tuple[str, ...] | None:
    """Innermost container with the page's article-like text, None where there is none.

    An <article> with most of the text is taken whole. Any other container is only left for one in it
    that has nearly all text, all paragraphs and headings, and no text beside it.
    """
    left = [b for b in blocks if b.worth]
    total = sum(b.worth for b in left)
    depth = 0
    while left and not (depth and left[0].path[depth - 1].split(".")[0] == "article"):
        worth: dict[str, int] = defaultdict(int)
        for b in left:
            worth[b.path[depth] if len(b.path) > depth else ""] += b.worth
        best = max(sorted(worth), key=worth.get)
        inner = [b for b in left if len(b.path) > depth and b.path[depth] == best]
        named = best.split(".")[0] in ("article", "main") and 2 * worth[best] > total
        whole = worth[best] >= NEARLY_ALL * total and not worth.get("") and sum(b.paragraph for b in inner) == sum(b.paragraph for b in left)
        if not best or not (named or whole):
            break
        left, depth = inner, depth + 1
    return left[0].path[:depth] if left else None


def path_keys(path: tuple[str, ...]) -> list[int]:
    """A 63-bit key for each path from the page itself down to ``path``."""
    keys = [0]
    for step in path:
        keys.append(xxhash.xxh64_intdigest(step, keys[-1]) >> 1)
    return keys


def main_text(page: str, voted: int | None, depth: int | None) -> str:
    """Blocks under the host's voted path (its key and number of steps).

    Where the page's own path is inside the voted one, or the voted one is absent, the own one counts.
    """
    blocks = blocks_of(page)
    path = article_path(blocks)
    if path is not None and voted is not None and path_keys(path[:depth])[-1] != voted:
        starts = {b.path[:depth] for b in blocks}
        path = next((start for start in starts if path_keys(start)[-1] == voted), path)
    return "" if path is None else "\n\n".join(b.text for b in blocks if b.path[: len(path)] == path)


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    A null page has an empty text. Pages without a host vote together. The hosts' paths are
    written as a small table first, so the planner knows its size when it joins them: the pages
    are only moved when the table is too large to broadcast.
    """
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)))
    source = pages.select("page_id", "url", "html", host.alias("host"))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: dict[tuple[int, int, int], int] = defaultdict(int)
            texts, hosts = texts_of(batch.column(0)), batch.column(1).to_pylist()
            for text, host in zip(texts, hosts):
                path = article_path(blocks_of(text.decode("utf-8", "replace")))
                for depth, key in enumerate(path_keys(path) if path is not None else ()):
                    total[host, key, depth] += 1
            columns = [*zip(*total)] or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*columns, total.values())], names=["host", "path", "depth", "n"])

    folder = run_folder(spark, "host-paths")
    counted = source.select("html", "host").mapInArrow(votes, "host long, path long, depth long, n long")
    counted.groupBy("host", "path", "depth").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/votes")
    counted = spark.read.schema("host long, path long, depth long, n long").parquet(f"{folder}/votes")
    everyone = counted.where("depth = 0").select("host", F.col("n").alias("pages"))
    agreed = counted.join(everyone, "host").where(F.col("n") >= NEARLY_ALL * F.col("pages"))
    agreed.groupBy("host").agg(F.max(F.struct("depth", "path")).alias("best")).select("host", "best.*").write.parquet(f"{folder}/paths")
    paths = spark.read.schema("host long, depth long, path long").parquet(f"{folder}/paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, paths, depths = texts_of(batch.column(2)), batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for start, stop in slices(texts):
                made = [main_text(t.decode("utf-8", "replace"), *at) for t, *at in zip(texts[start:stop], paths[start:stop], depths[start:stop])]
                ids = [column.slice(start, stop - start) for column in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(made, pa.string()), pa.array([len(t) for t in made], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"])

    types = dict(pages.select("page_id", "url").dtypes)
    return source.join(paths, "host", "left").select("page_id", "url", "html", "path", "depth").mapInArrow(
        extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
