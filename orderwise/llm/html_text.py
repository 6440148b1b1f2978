"""Main text of web pages.

Every page is compared with the page of the same host whose URL path is nearest: lines
that both share, in order, are the site's frame, the others are the page's own. A marked
article then corrects this: copied passages in it stay, and notices outside go. A mark is
not believed if it holds only lines of the frame while a longer text stands outside it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise.operators.relational import global_rank
from orderwise.session import stored

# Elements whose content is never article text.
SKIPPED = frozenset("head title script style noscript template nav footer aside form button select option textarea iframe object svg canvas audio video dialog menu".split())
# Elements that stay inside a line; every other tag ends one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
# Parts of class names and ids that mark menus, notices, adverts and reader comments.
LABELS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs footer masthead comment comments disqus replies share sharing social related recommended newsletter subscribe"
    " popup modal toolbar pagination".split()
)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Lines(HTMLParser):
    """Text lines of a page, in order, and which of them stand in an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, skipped, in an article
        self.lines: list[tuple[str, bool]] = []
        self.line: list[str] = []
        self.marked = False

    def inside(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def end_line(self) -> None:
        if text := " ".join("".join(self.line).split()):
            self.lines.append((text, self.inside()[1]))
        self.line = []

    def unwanted(self, tag: str, attrs: dict, article: bool) -> bool:
        if tag in SKIPPED or (tag == "header" and not article) or "hidden" in attrs or attrs.get("role") in ROLES:
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        labels = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        return any(part.lower() in LABELS for part in PARTS.findall(labels))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()
        if tag in EMPTY:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self.open.pop()  # the end tag may be left out
        attrs = dict(attrs)
        skipped, article = self.inside()
        starts = tag in ("article", "main") or attrs.get("role") in ("main", "article")
        skipped = skipped or self.unwanted(tag, attrs, article or starts)
        self.marked |= starts and not skipped
        self.open.append((tag, skipped, article or starts))

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        if not self.inside()[0]:
            self.line.append(data)


def page_lines(html: str | None) -> tuple[list[str], list[bool]]:
    """The candidate lines of a page, and which of them stand in a marked article; none if the article is empty."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    article = [inside for _, inside in parser.lines]
    return ([], []) if parser.marked and not any(article) else ([text for text, _ in parser.lines], [inside and parser.marked for inside in article])


def shared_places(lines: list, other: list) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``other``."""
    places: dict = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)
    # Growing runs of places in ``other``: for each length the run that ends first.
    ends: list[int] = []
    last: list[tuple] = []
    for i, line in enumerate(lines):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            step = (i, last[k - 1] if k else None)
            ends[k : k + 1], last[k : k + 1] = [j], [step]
    shared, step = set(), last[-1] if last else None
    while step:
        shared.add(step[0])
        step = step[1]
    return shared


def frame_lines(lines: list, sizes: list[int], article: list[bool], other: list) -> list[bool]:
    """Which lines are no main text, given those of the nearest page and the marks of an article."""
    shared = shared_places(lines, other)
    own = [0 if i in shared else size for i, size in enumerate(sizes)]
    inside = sum(size for size, marked in zip(own, article) if marked)
    marked = sum(size for size, marked in zip(sizes, article) if marked)
    if marked and (inside or sum(own) <= marked):
        return [not inside for inside in article]
    return [i in shared for i in range(len(lines))]


def _parse(pages: DataFrame) -> DataFrame:
    """The lines of every page, with a hash of each and one of the page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(html) for html in batch.column("html").to_pylist()]
            lines = pa.array([x for x, _ in found], pa.list_(pa.string()))
            article = pa.array([x for _, x in found], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), lines, article], names=["page_id", "url", "lines", "article"])

    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, lines array<string>, article array<boolean>")
    parsed = parsed.withColumn("prints", F.transform("lines", lambda line: F.xxhash64(line)))
    return parsed.withColumn("page", F.xxhash64("page_id", "url", "prints", "article"))


def _compare(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("prints", "sizes", "article", "other")]
            frame = [frame_lines(lines, sizes, article, other or []) for lines, sizes, article, other in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("same_id"), pa.array(frame, pa.list_(pa.bool_()))], names=["page", "same_id", "frame"])

    kind = pairs.schema["page_id"].dataType.simpleString()
    pairs = pairs.select("page", F.col("page_id").alias("same_id"), "prints", "sizes", "article", "other")
    return pairs.mapInArrow(run, f"page long, same_id {kind}, frame array<boolean>")


def nearest_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pages with a ``rank``, and ``rank, other_rank`` of each page and the one of its host with the most similar path.

    Pages are numbered in the order of host and path, so the nearest path is the one
    before or after; a host with very many pages is spread over tasks like any other.
    A copy with the same lines shows no frame and is no neighbour.
    """
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)).alias("host")
    path = F.regexp_extract("url", r"://[^/?#]*([^?#]*)", 1).alias("path")
    placed = global_rank(pages.select("*", host, path), [F.asc(c) for c in ("host", "path", "page_id", "url", "page")])
    content = F.xxhash64("prints")
    key = placed.select(F.col("rank").alias("other_rank"), F.col("host").alias("other_host"), F.col("path").alias("other_path"), content.alias("other_content"))
    beside = placed.select("rank", "host", "path", content.alias("content"), F.explode(F.array(F.col("rank") - 1, F.col("rank") + 1)).alias("other_rank"))
    both = beside.join(key, "other_rank").where("host = other_host and host <> '' and content <> other_content")
    parts = lambda c: F.split(F.col(c), "/")
    alike = F.size(F.filter(F.zip_with(parts("path"), parts("other_path"), lambda a, b: a == b), lambda same: same))
    return placed, both.groupBy("rank").agg(F.max_by("other_rank", F.struct(alike, -F.col("other_rank"))).alias("other_rank"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` per page: its main text, lines joined by one blank.

    A null or empty page, and one without text, gives an empty text. A page that marks
    no article and is alone on its host keeps all its lines outside menus, notices and the like.
    Pages are compared by hashes of their lines, so the texts themselves are neither stored nor sorted.
    """
    parsed = _parse(pages)
    sizes = F.transform("lines", lambda line: F.length(line)).alias("sizes")
    placed, nearest = nearest_pages(stored(parsed.select("page", "page_id", "url", "prints", sizes, "article").distinct(), "page-lines"))
    other = placed.select(F.col("rank").alias("other_rank"), F.col("prints").alias("other"))
    pairs = placed.join(nearest, "rank", "left").join(other, "other_rank", "left")
    frames = stored(_compare(pairs).where(F.exists("frame", lambda line: line)), "page-frames")
    kept = F.filter("lines", lambda line, i: ~F.coalesce(F.get("frame", i), F.lit(False)))
    same = (parsed["page"] == frames["page"]) & parsed["page_id"].eqNullSafe(frames["same_id"])
    return parsed.join(frames, same, "left").select("page_id", "url", F.array_join(kept, " ").alias("text"))
