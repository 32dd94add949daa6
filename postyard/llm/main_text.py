"""Main text of web pages, from the place where a host keeps its articles.

Pages of one host share a layout. Each page's containers are described by generalised
paths (tags with their first class, digits replaced), and every page votes with the share
of its readable text that lies inside each path. Among the paths that hold nearly all of
its pages' text, a host's winning path is its article or main element. Without one, it is
the deepest path that loses neither the title nor a heading or paragraph beside the long
text. Each page is then read again and only text inside that path is kept. A page that has
less than half of its text there falls back to its own best path.

Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out
wherever they stand, recognised by tag, role or class. A class or role does not count on a
container around the article or main element or most of the page's text, nor on a page that
would be left without text. Text inside a block is unescaped and
its white space collapsed; blocks are joined by line breaks.

Null and empty pages give an empty text; pages with a null address share one host."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postyard.llm.corpus import read_corpus
from postyard.session import cut_lineage

# A path wins when it holds this share of the text of its host's pages.
CONSENSUS = 0.8

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|iframe|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

CONTAINERS = frozenset("article section main div td body aside nav header footer form table tbody tr ul ol dl "
                       "figure fieldset center blockquote details dialog menu button select".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre th hr caption figcaption address html head "
                                "summary option legend".split())
LEFT_OUT = frozenset("nav aside footer form menu dialog button select".split())
ARTICLE = frozenset(["article", "main"])
ARTICLE_PATH = r"/(article|main)(\.[^/]*)?$"
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|promo\w*|nav\w*|menu\w*|breadcrumbs?|header|masthead|footer|"
    r"sidebar|side|aside|widget|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|share|"
    r"sharing|social|related|recommended|comments?|commentlist|disqus|respond|replies|pagination|pager)(?:$|[\s_-])", re.I)


def blocks_of(page: str | None) -> list[tuple[tuple[str, ...], str, str]]:
    """(paths of the open containers, text, tag) of every readable block, in page order. The
    tag is that of the heading, paragraph or the like, and empty for loose text."""
    # Tag, generalised path, left out by tag, and numbers of the containers around whose names say to leave them out.
    open_tags: list[tuple[str, str, bool, tuple[int, ...]]] = []
    found: list[tuple[tuple[str, ...], str, str, tuple[int, ...]]] = []
    around: dict[str, tuple[int, ...]] = {}  # such containers around the first article and main element
    pieces: list[str] = []
    at, page, kind = 0, page or "", ""

    def block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            found.append((tuple(t[1] for t in open_tags), text, kind, open_tags[-1][3] if open_tags else ()))

    for match in MARKUP.finditer(page):
        if not (open_tags and open_tags[-1][2]):
            pieces.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if tag not in BLOCKS:
            continue
        block()
        kind = "" if match[2] or tag in CONTAINERS else tag
        if tag not in CONTAINERS:
            continue
        if match[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
        elif not match[4].endswith("/"):
            named = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(match[4])}
            first = (named.get("class") or "").split()[:1]
            parent = open_tags[-1] if open_tags else ("", "", False, ())
            step = re.sub(r"\d+", "0", ".".join([tag, *first]))
            outside = not any(t in ARTICLE for t, *_ in open_tags)
            skipped = parent[2] or tag in LEFT_OUT or tag == "header" and outside
            named_out = any(LEFT_OUT_NAMES.search(named.get(k) or "") for k in ("class", "id", "role"))
            names = parent[3]
            if tag in ARTICLE:
                if not skipped and not named_out:  # a comment can be an article element too
                    around.setdefault(tag, names)
            elif tag != "body" and named_out:
                names = (*names, match.start())
            open_tags.append((tag, f"{parent[1]}/{step}", skipped, names))
    if not (open_tags and open_tags[-1][2]):
        pieces.append(page[at:])
    block()

    held: Counter[int] = Counter()
    for _, text, _, names in found:
        held.update(dict.fromkeys(names, len(text)))
    total = sum(len(b[1]) for b in found)
    kept = {n for names in around.values() for n in names} | {n for n, size in held.items() if 2 * size > total}
    return [b[:3] for b in found if kept.issuperset(b[3])] or [b[:3] for b in found]


def path_shares(blocks: list[tuple[tuple[str, ...], str, str]]) -> dict[str, float]:
    """For each container path, the share of the page's readable text inside it."""
    held: Counter[str] = Counter()
    total = 0
    for paths, text, _ in blocks:
        total += len(text)
        for path in set(paths):
            held[path] += len(text)
    return {path: size / total for path, size in held.items()}


def _deepest(path: str) -> tuple[int, str]:
    return path.count("/"), path


def whole_path(blocks: list[tuple[tuple[str, ...], str, str]], shares: dict[str, float]) -> str | None:
    """The deepest path with nearly all text that loses neither the title (the first of the
    highest headings) nor a heading or paragraph that stands directly in such a path."""
    large = {path for path, share in shares.items() if share >= CONSENSUS}
    title = min((b for b in blocks if b[2] in HEADINGS), key=lambda b: b[2], default=None)
    needed = [b[0] for b in blocks if b is title or b[2] in (*HEADINGS, "p") and b[0] and b[0][-1] in large]
    around = [max(large.intersection(paths), key=_deepest) for paths in needed if large.intersection(paths)]
    return min(around, key=_deepest, default=max(large, key=_deepest, default=None))


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame, consensus: float = CONSENSUS) -> DataFrame:
    """(host, path): where each host's articles are, by the votes of its pages."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes: Counter[tuple[str, str]] = Counter()
            whole: Counter[tuple[str, str]] = Counter()
            for host, page in zip(batch["host"], batch["html"]):
                blocks = blocks_of(page)
                shares = path_shares(blocks)
                whole[host, whole_path(blocks, shares)] += 1
                for path, share in shares.items():
                    votes[host, path] += share
                votes[host, ""] += bool(shares)
            yield pd.DataFrame([(*key, v, whole[key]) for key, v in votes.items()],
                               columns=["host", "path", "votes", "whole"])

    votes = (pages.select(_host().alias("host"), "html").mapInPandas(vote, "host string, path string, votes double, whole bigint")
                  .groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.sum("whole").alias("whole")))
    pages_of = votes.where("path = ''").select("host", F.col("votes").alias("pages"))
    depth = F.struct(F.size(F.split("path", "/")), "path")
    article = F.when(F.col("path").rlike(ARTICLE_PATH), depth)
    # Going deeper would lose text on more pages than may disagree.
    needed = F.when(F.col("whole") > (1 - consensus) * F.col("pages"), depth)
    return (votes.join(pages_of, "host").where((F.col("path") != "") & (F.col("votes") >= consensus * F.col("pages")))
                 .groupBy("host").agg(F.coalesce(
                     F.min_by("path", article), F.min_by("path", needed), F.max_by("path", depth)).alias("path")))


def main_text(page: str | None, path: str | None) -> str:
    """Blocks of ``page`` inside ``path``, or inside the page's own best path."""
    blocks = blocks_of(page)
    shares = path_shares(blocks)
    if shares.get(path, 0) < 0.5:
        articles = [p for p, share in shares.items() if share >= CONSENSUS and re.search(ARTICLE_PATH, p)]
        path = min(articles, key=_deepest, default=whole_path(blocks, shares))
    return "\n".join(text for paths, text, _ in blocks if path is None or path in paths)


def extract_main_text(pages: DataFrame, consensus: float = CONSENSUS) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html)."""
    winners = cut_lineage(host_paths(pages, consensus))

    @F.pandas_udf("string")
    def extract(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(page, path)], dtype=object)

    located = pages.select("page_id", "url", "html", _host().alias("host")).join(winners, "host", "left")
    return located.select("page_id", "url", extract("html", "path").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_corpus(spark, base_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint"))
