"""Main text of web pages by host-wide agreement on where the text lies.

Every page is read into blocks of text, each with the path of containers around it, written as tags
with their classes without numbers. Each page scores its containers by how much running text
they hold and how little of it is links. The pages of a host vote on their best container path, in
Spark, and the winning paths of a host are then used to read each of its pages again.
A winning path is widened on each page to the whole article around it, so that a title, a lead or
paragraphs beside the longest part stay.

Containers that are never part of an article (menus, headers, footers, sidebars, notices,
adverts, forms, comments, scripts) are left out wherever they stand. A class or id alone does not
decide that for a container that holds most of the page's text, as layouts are named for what they
surround, too ("content has-sidebar"). Nor does a form around the whole page, and the header of an
article belongs to it.

Defined results: a null or empty page has an empty text. A page that has none of its host's winning
containers is read by its own best one. Pages without a host vote together.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplens.llm.texts import map_batches, runs, stored

#: Share of its host's votes that a container path needs to win.
LEAST_SHARE = 0.02

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)>?", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
_SPACE = re.compile(r"\s+")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "annotation", "annotation-xml", "select", "canvas"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var br wbr img svg "
    "math mi mn mo ms mtext mrow msup msub msubsup mfrac msqrt mroot mover munder munderover mstyle mspace mfenced semantics annotation".split()
)
_NEVER = {"nav", "header", "footer", "aside", "button", "dialog", "menu", "fieldset", "head"}
#: A header inside one of these belongs to it, not to the site.
_PARTS = {"article", "main", "section"}
#: Stands for a form, which may also be wrapped around a whole page.
_FORM = ("<form>", False)
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
#: Words in a class or id that name page furniture.
_FURNITURE = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice "
    "notices alert popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs sidebar side "
    "aside widget footer header masthead comment comments disqus reply replies respond share sharing social related recommended "
    "pagination pager toolbar search form tags".split()
)
#: Those that name what readers write, which is often longer than the article.
_READERS = {"comment", "comments", "disqus", "reply", "replies", "respond"}
_BLOCK_CONTAINERS = {"article", "main", "section", "div", "body", "td", "table", "tbody", "tr", "center", "html", "blockquote"}


def _furniture(tag: str, attributes: str) -> tuple[bool, str, tuple[str, bool] | None]:
    """Whether its attributes make an element page furniture for sure, its name on a path, and, if a class or id names furniture,
    these attributes without numbers and whether they name something else in each word as well."""
    classes, named, partly = "", False, True
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in _ROLES:
            return True, tag, None
        if name in ("class", "id"):
            if tag not in ("html", "body", "article", "main"):
                for word in value.split():
                    parts = set(re.findall(r"[a-z]+", word))
                    if parts & _FURNITURE:
                        named, partly = True, partly and not (parts <= _FURNITURE or parts & _READERS)
            if name == "class":
                classes = "." + ".".join(sorted(set(re.sub(r"\d+", "", value).split()))) if value else ""
    return False, tag + classes, (re.sub(r"\d+", "", attributes), partly) if named else None


def _without_furniture(blocks: list[tuple[str, str, int]], named: list[tuple], headed: set) -> list[tuple[str, str, int]]:
    """The blocks outside containers named as furniture, unless containers of that name hold most running text.

    A form, or a name that says nothing but furniture, is doubted only if the page's heading is inside; a form
    also if nothing is left without it.
    """
    if not any(named):
        return blocks
    every = list(zip(blocks, named, strict=True))
    left = [(b, names) for b, names in every if all(n[1] or n in headed for n in names)]
    left = left or [(b, names) for b, names in every if all(n[1] or n in headed or n == _FORM for n in names)]
    held: dict[tuple[str, bool], int] = {}
    total = 0
    for (_, text, links), names in left:
        worth = max(0, len(text) - 2 * links)
        total += worth
        for name in names:
            held[name] = held.get(name, 0) + worth
    return [b for b, names in left if all(2 * held[n] > total for n in names)]


def read_blocks(page: str) -> list[tuple[str, str, int]]:
    """Blocks of text in page order outside all furniture: container path, text, and how many characters are links."""
    blocks: list[tuple[str, str, int]] = []
    named: list[tuple] = []  # for each block the names of furniture around it
    headed: set[tuple[str, bool]] = set()  # those around a heading of the page
    stack: list[tuple[str, str, bool, tuple]] = []  # tag, container path, furniture, names of furniture so far
    text: list[str] = []
    path, hidden, links, in_link, at = "", 0, 0, 0, 0

    def close() -> None:
        nonlocal links
        joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined:
            blocks.append((path, joined, min(links, len(joined))))
            named.append(stack[-1][3] if stack else ())
        text.clear()
        links = 0

    while at < len(page):
        found = _TOKEN.search(page, at)
        plain = page[at : found.start() if found else len(page)]
        if plain and not hidden:
            text.append(plain)
            links += len(plain) if in_link else 0
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        elif tag == "br":
            text.append(" ")
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), -1)
            if depth >= 0 and not (tag in _INLINE and any(s[0] not in _INLINE for s in stack[depth:])):
                for gone, _, was_hidden, _ in stack[depth:]:
                    hidden -= was_hidden
                    in_link -= gone == "a"
                del stack[depth:]
                path = stack[-1][1] if stack else ""
            continue
        if tag in _VOID or found[3].endswith("/") and tag in ("svg", "math"):
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack:  # elements that a next one ends
            same = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), -1)
            if same >= 0 and stack[same][0] == tag:
                for gone, _, was_hidden, _ in stack[same:]:
                    hidden -= was_hidden
                    in_link -= gone == "a"
                del stack[same:]
                path = stack[-1][1] if stack else ""
        furniture, name, doubt = _furniture(tag, found[3])
        furniture |= tag in _NEVER and not (tag == "header" and any(s[0] in _PARTS for s in stack))
        names = stack[-1][3] if stack else ()
        for mark in (doubt, _FORM if tag == "form" else None):
            if mark and mark not in names:
                names = (*names, mark)
        if tag in ("h1", "main", "article") and not hidden:
            headed.update(names)
        hidden += furniture
        in_link += tag == "a"
        if tag in _BLOCK_CONTAINERS:
            path = f"{path}/{name}"
        stack.append((tag, path, furniture, names))
    close()
    return _without_furniture(blocks, named, headed)


def score_containers(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """How much running text each container path holds; containers around it get less the farther out they are."""
    scores: dict[str, float] = {}
    for path, text, links in blocks:
        worth = max(0, len(text) - 2 * links)
        share = 1.0
        while path:
            scores[path] = scores.get(path, 0.0) + worth * share
            path, share = path.rpartition("/")[0], share * 0.8
    return scores


def best_container(blocks: list[tuple[str, str, int]]) -> str:
    scores = score_containers(blocks)
    return min(scores, key=lambda p: (-scores[p], p), default="")


def whole_article(blocks: list[tuple[str, str, int]], path: str) -> str:
    """The article or main element around a container, if it holds half of the page's running text or more.

    Otherwise the outermost container that adds more running text than links.
    """
    plain: dict[str, int] = {}
    linked: dict[str, int] = {}
    for own, text, links in blocks:
        while True:
            plain[own] = plain.get(own, 0) + len(text) - links
            linked[own] = linked.get(own, 0) + links
            if not own:
                break
            own = own.rpartition("/")[0]
    around = [path]
    while around[-1]:
        around.append(around[-1].rpartition("/")[0])
    marked = next((p for p in around if re.split(r"[./]", p.rpartition("/")[2])[0] in ("article", "main")), None)
    if marked is not None:
        path = marked
        if 2 * plain[path] >= plain[""]:
            return path
    for outer in around[around.index(path) + 1 :]:
        if plain[outer] - plain[path] > linked[outer] - linked[path]:
            path = outer
    return path


def text_under(blocks: list[tuple[str, str, int]], paths: list[str]) -> str:
    """The blocks of the article around the first of ``paths`` that the page has, joined by line breaks."""
    known = {own for own, _, _ in blocks}
    for path in [*paths, best_container(blocks)]:
        if any(own == path or own.startswith(path + "/") for own in known):
            path = whole_article(blocks, path)
            return "\n".join(text for own, text, _ in blocks if own == path or own.startswith(path + "/"))
    return ""


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text`` to every row, replacing a column of that name."""
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes: dict[tuple[str, str], int] = {}
        for batch in batches:
            for part in runs(batch, "page"):
                for name, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    if value and (best := best_container(read_blocks(value))):
                        votes[name, best] = votes.get((name, best), 0) + 1
        names, paths = [k[0] for k in votes], [k[1] for k in votes]
        arrays = [pa.array(names, pa.string()), pa.array(paths, pa.string()), pa.array(list(votes.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, names=["host", "path", "votes"])

    cast = map_batches(pages.select(host.alias("host"), F.col(page).alias("page")), vote, "host string, path string, votes long")
    cast = cast.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    shares = cast.withColumn("all", F.sum("votes").over(Window.partitionBy("host")))
    won = shares.filter(F.col("votes") >= LEAST_SHARE * F.col("all")).select("host", (-F.col("votes")).alias("rank"), "path")
    won = won.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("rank", "path"))).alias("won"))
    won = stored(won.select(F.col("host").alias("_host"), F.col("won.path").alias("_paths")), "host-paths")
    kept = [f for f in pages.schema.fields if f.name != "text"]
    rows = pages.select(*[F.col(f.name) for f in kept], F.col(page).alias("_page"), host.alias("_host"))
    rows = rows.join(won, "_host", "left").drop("_host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch, "_page"):
                texts = [
                    text_under(read_blocks(value), paths or []) if value else ""
                    for value, paths in zip(part.column(len(kept)).to_pylist(), part.column(len(kept) + 1).to_pylist(), strict=True)
                ]
                arrays = [*part.columns[: len(kept)], pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*(f.name for f in kept), "text"])

    return map_batches(rows, extract, StructType([*kept, StructField("text", StringType())]))
