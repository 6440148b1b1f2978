"""Hard negatives: for every anchor and each of its nearest rows of the same label, rows of other
labels that score almost as high.

All rows hang in a multiway hyperplane tree. A node has a few split points; a row goes to the
nearest one. For every split point a node also keeps the smallest and greatest distance to the
rows below each of its siblings. A window of scores around an anchor is an annulus of distances,
so a subtree is passed over when the distances kept for it cannot meet the annulus as seen from
some split point. Leaves are scored in full, which keeps the result exact.

The tree is drawn from a bounded sample, and every row is hung into it. The same sample narrows
each window from the start: the best of its rows already bounds what is worth looking for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwise.session import stored

SAMPLE = 4096  # rows the tree is drawn from, those with the smallest hashes of their ids
FANOUT = 8  # split points per node
LEAF = 4096  # rows that a leaf should hold, and rows per block
PART = 16 * LEAF  # a leaf with more rows is dealt out over several tasks
ANCHORS = 1024  # anchors per block
SLACK = 1e-3  # distances are floating-point numbers

BLOCK = "leaf int, part int, ids binary, labels binary, vectors binary"
ASKING = "ids binary, labels binary, vectors binary, tags binary, low binary, high binary"
PAIRS = "anchor long, tag long, other long, score long"


@dataclass
class Node:
    points: np.ndarray
    children: list[int] = field(default_factory=list)  # a node's number, or -1 - the leaf's number


@dataclass
class Tree:
    """``parts`` tasks share each leaf. ``near`` and ``far`` hold, per node, the distances from split
    point i to the rows below child j; ``longest`` and ``shortest`` are vector lengths over all rows."""

    nodes: list[Node]
    parts: list[int]
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, labels, vectors
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    shortest: float = 0.0
    longest: float = np.inf


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def grow(sample: tuple[np.ndarray, np.ndarray, np.ndarray], rows: int) -> Tree:
    """A tree over the sample's vectors whose leaves hold about LEAF of all ``rows`` each.

    Split points are picked far apart: each is the vector farthest from those picked before.
    """
    vectors, tree = sample[2], Tree([], [], sample)
    each = rows / max(len(vectors), 1)

    def hang(own: np.ndarray) -> int:
        if len(own) * each > LEAF and len(own) >= 2 * FANOUT:
            picked = [0]
            gap = distances(own, own[:1])[:, 0]
            while len(picked) < FANOUT and gap.max() > SLACK:
                picked.append(int(gap.argmax()))
                gap = np.minimum(gap, distances(own, own[picked[-1:]])[:, 0])
            if len(picked) > 1:
                tree.nodes.append(node := Node(own[picked]))
                number, nearest = len(tree.nodes) - 1, distances(own, node.points).argmin(1)
                node.children = [hang(own[nearest == k]) for k in range(len(picked))]
                return number
        tree.parts.append(max(1, round(len(own) * each / PART)))
        return -len(tree.parts)

    hang(vectors)
    return tree


def place(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector."""
    leaves = np.zeros(len(vectors), np.int32)
    todo = [(0, np.arange(len(vectors)))] if tree.nodes else []
    while todo:
        number, rows = todo.pop()
        node = tree.nodes[number]
        nearest = distances(vectors[rows], node.points).argmin(1)
        for k, child in enumerate(node.children):
            own = rows[nearest == k]
            if child < 0:
                leaves[own] = -1 - child
            elif len(own):
                todo.append((child, own))
    return leaves


def spans(tree: Tree, leaf: int, vectors: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
    """Node, split point, child, and the least and greatest distance, for all nodes above a leaf."""
    child = -1 - leaf
    for number in reversed(range(len(tree.nodes))):  # a node's number is lower than those below it
        node = tree.nodes[number]
        if child in node.children:
            d = distances(vectors, node.points)
            k = node.children.index(child)
            yield from ((number, i, k, float(lo), float(hi)) for i, (lo, hi) in enumerate(zip(d.min(0), d.max(0))))
            child = number


def narrowed(tree: Tree, ids, labels, vectors, low, high, k: int, same: bool) -> np.ndarray:
    """``low`` raised to the k-th best score that the sample has inside each window."""
    other_ids, other_labels, others = tree.sample
    scores = 100 * vectors @ others.T
    fits = ((labels[:, None] == other_labels) == same) & (ids[:, None] != other_ids)
    low = low.copy()
    if len(others) >= k:
        for w in range(low.shape[1]):
            inside = np.where(fits & (scores >= low[:, w : w + 1]) & (scores <= high[:, w : w + 1]), scores, -np.inf)
            low[:, w] = np.maximum(low[:, w], np.partition(inside, -k, axis=1)[:, -k])
    return low


def reached(tree: Tree, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Leaves that may hold a row inside a window of some anchor, with the places of those anchors."""
    if not tree.nodes:
        return [(0, np.arange(len(vectors)))]
    own = (vectors * vectors).sum(1)[:, None]
    outer = np.sqrt(np.maximum(own + tree.longest**2 - low / 50, 0)) + SLACK
    inner = np.sqrt(np.maximum(own + tree.shortest**2 - high / 50, 0)) - SLACK
    outer = np.where(low <= high, outer, -np.inf)  # an empty window reaches nothing
    leaves, todo = [], [(0, np.arange(len(vectors)))]
    while todo:
        number, rows = todo.pop()
        node = tree.nodes[number]
        d = distances(vectors[rows], node.points)[:, None, :]  # anchor, window, split point
        for k, child in enumerate(node.children):
            near, far = tree.near[number, : len(node.points), k], tree.far[number, : len(node.points), k]
            meets = (d - outer[rows][:, :, None] <= far) & (d + outer[rows][:, :, None] >= near) & (d + far >= inner[rows][:, :, None])
            left = rows[meets.all(2).any(1)]
            if len(left) and child < 0:
                leaves.append((-1 - child, left))
            elif len(left):
                todo.append((child, left))
    return leaves


def _matrix(packed: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(packed, "<f8").reshape(rows, -1)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(", ")])


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix, shorter ones filled up with zeros."""
    out, ends = np.zeros((len(column), width)), np.diff(column.offsets.to_numpy())
    out[np.arange(width) < ends[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _blocks(rows: DataFrame, tree, width: int) -> DataFrame:
    """All rows hung into the tree and packed by leaf, at most LEAF to a block."""
    placed_as, block_as = _arrow("leaf int, part int, id long, label long, vector binary"), _arrow(BLOCK)

    def hang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column("vector"), width)
            leaves, ids = place(tree.value, vectors), batch.column("id").to_numpy()
            parts = (ids % np.array(tree.value.parts)[leaves]).astype(np.int32)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(parts), batch.column("id"), batch.column("label"), packed], schema=placed_as)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def block() -> pa.RecordBatch:
            ids, labels, vectors = zip(*held)
            return _batch([(*key, np.array(ids, "<i8").tobytes(), np.array(labels, "<i8").tobytes(), b"".join(vectors))], block_as)

        for batch in batches:
            for leaf, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (key != (leaf, part) or len(held) == LEAF):
                    yield block()
                    held = []
                key = (leaf, part)
                held.append(row)
        if held:
            yield block()

    hung = rows.select("id", "label", "vector").mapInArrow(hang, "leaf int, part int, id long, label long, vector binary")
    return hung.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "id").mapInArrow(pack, BLOCK)


def _search(asking: DataFrame, blocks: DataFrame, tree, width: int, k: int, same: bool) -> DataFrame:
    """The best ``k`` rows inside each window of each anchor: ``anchor, tag, rank, other, score``.

    ``asking`` has the columns ``id, label, vector, windows``; a window is a tag and the least and
    greatest hundredfold score. Only rows of the anchor's label count if ``same``, else only others.
    """
    asking_as, pairs_as = _arrow("leaf int, part int, " + ASKING), _arrow(PAIRS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ANCHORS):
                some = batch.slice(start, ANCHORS)
                ids, labels = some.column("id").to_numpy(), some.column("label").to_numpy()
                vectors, windows = _vectors(some.column("vector"), width), some.column("windows").to_pylist()
                wide = max(map(len, windows))
                tags, low, high = np.zeros((len(ids), wide), "<i8"), np.full((len(ids), wide), np.inf), np.full((len(ids), wide), -np.inf)
                for row, own in enumerate(windows):
                    for w, window in enumerate(own):
                        tags[row, w], low[row, w], high[row, w] = window["tag"], window["low"], window["high"]
                low = narrowed(tree.value, ids, labels, vectors, low, high, k, same)
                for leaf, own in reached(tree.value, vectors, low, high):
                    packed = [x[own].tobytes() for x in (ids, labels, vectors, tags, low, high)]
                    yield _batch([(leaf, part, *packed) for part in range(tree.value.parts[leaf])], asking_as)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _scored({n: batch.column(n)[row].as_py() for n in batch.schema.names}, k, same, pairs_as)

    routed = asking.mapInArrow(route, "leaf int, part int, " + ASKING)
    others = blocks.select("leaf", "part", *(F.col(c).alias(f"other_{c}") for c in ("ids", "labels", "vectors")))
    pairs = routed.join(others, ["leaf", "part"]).drop("leaf", "part").mapInArrow(score, PAIRS)
    order = Window.partitionBy("anchor", "tag").orderBy(F.desc("score"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _scored(row: dict, k: int, same: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A block of anchors against a block of rows."""
    ids, labels = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["labels"], "<i8")
    others, other_labels = np.frombuffer(row["other_ids"], "<i8"), np.frombuffer(row["other_labels"], "<i8")
    tags, low, high = (np.frombuffer(row[c], t).reshape(len(ids), -1) for c, t in (("tags", "<i8"), ("low", "<f8"), ("high", "<f8")))
    scores = _matrix(row["vectors"], len(ids)) @ _matrix(row["other_vectors"], len(others)).T
    fits = ((labels[:, None] == other_labels) == same) & (ids[:, None] != others)
    for w in range(tags.shape[1]):
        anchor, other = np.nonzero(fits & (100 * scores >= low[:, w : w + 1]) & (100 * scores <= high[:, w : w + 1]))
        order = np.lexsort((others[other], -scores[anchor, other], anchor))
        anchor, other = anchor[order], other[order]
        first = np.searchsorted(anchor, anchor)  # where the anchor's own rows begin
        best = np.arange(len(anchor)) - first < k
        anchor, other = anchor[best], other[best]
        if len(anchor):
            columns = ids[anchor], tags[anchor, w], others[other], scores[anchor, other].astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)


def mine(
    rows: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component x counts as the whole number ``floor(scale * x)``, and a score is an inner product
    (exact below 2^53). The positives of an anchor are its ``positives`` best rows of the same label;
    the negatives of each are the ``negatives`` best rows of other labels that score from ``least``
    to ``most`` percent of the positive. Ties go to the smaller id.

    Rows without an id, label or vector, or with a component that is null or not finite, take no
    part. Of several rows with one id, the one with the greatest label and vector counts. A vector
    shorter than others is filled up with zeros. ``anchors`` is a condition on the columns of ``rows``.
    """
    spark = rows.sparkSession
    number = lambda x: F.floor(F.lit(scale) * x.cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    used = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id).cast("long").alias("id"),
        F.struct(F.col(label).cast("long").alias("label"), F.transform(vector, number).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"),
    )
    used = stored(used.groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"), "vectors")
    count, width = used.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    drawn = used.select("id", "label", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    drawn = drawn.to_batches()[0] if len(drawn) else None
    empty = np.zeros(0, "<i8"), np.zeros(0, "<i8"), np.zeros((0, width))
    sample = (drawn.column("id").to_numpy(), drawn.column("label").to_numpy(), _vectors(drawn.column("vector"), width)) if drawn else empty
    tree = grow(sample, count)
    shared = spark.sparkContext.broadcast(tree)  # at most SAMPLE vectors and as many split points
    blocks = stored(_blocks(used, shared, width), "vector-leaves")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for leaf, vectors in zip(batch.column("leaf").to_pylist(), batch.column("vectors").to_pylist()):
                held = np.frombuffer(vectors, "<f8").reshape(-1, width)
                lengths = np.sqrt((held * held).sum(1))
                found = [*spans(shared.value, leaf, held), (-1, 0, 0, float(lengths.min()), float(lengths.max()))]
                yield _batch(found, _arrow("node int, point int, child int, near double, far double"))

    if width and count:
        # One row per split point and sibling, so as bounded as the tree.
        ranges = blocks.select("leaf", "vectors").mapInArrow(measure, "node int, point int, child int, near double, far double")
        tree.near = np.full((len(tree.nodes), FANOUT, FANOUT), np.inf)
        tree.far = np.full((len(tree.nodes), FANOUT, FANOUT), -np.inf)
        for node, point, child, near, far in ranges.groupBy("node", "point", "child").agg(F.min("near"), F.max("far")).toLocalIterator():
            if node < 0:
                tree.shortest, tree.longest = near, far
            else:
                tree.near[node, point, child], tree.far[node, point, child] = near - SLACK, far + SLACK
    tree = spark.sparkContext.broadcast(tree)

    window = lambda tag, low, high: F.struct(tag.cast("long").alias("tag"), low.cast("double").alias("low"), high.cast("double").alias("high"))
    asking = used.where("anchor").select("id", "label", "vector")
    every = F.array(window(F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))))
    near = _search(asking.withColumn("windows", every), blocks, tree, width, positives, True)
    near = stored(near.select("anchor", F.col("other").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(window(F.col("positive_id"), least * F.col("positive_score"), most * F.col("positive_score"))).alias("windows")
    )
    hard = _search(asking.join(windows, "id"), blocks, tree, width, negatives, False)
    hard = hard.select("anchor", F.col("tag").alias("positive_id"), "rank", F.col("other").alias("negative_id"), F.col("score").alias("negative_score"))
    return hard.join(near, ["anchor", "positive_id"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
