"""A manifest of a dataset as a tree of hashes, and checks of single documents against it.

Each document is a leaf.  Per source, every 16 consecutive nodes are hashed
into their parent until one is left; the sources' own roots are then joined in
the same way into the root of the whole dataset.

A parent keeps a copy of its hash state from before each child.  To check a
changed document, the state before it is taken up again and given the new hash
and the siblings to its right only; what stands to its left isn't read again.

Trees are cut into blocks of 16 ** 3 consecutive nodes.  A block is built in
one task and passes on one node, so a tree of any size takes a few passes,
each over 4,096 times fewer nodes, and a large source is shared by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

ARITY = 16
BLOCK_LEVELS = 3
BLOCK = ARITY**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Parent:
    """A node with its children's hashes and the hash state before each of them."""

    def __init__(self, children: list[bytes]):
        self.children, self.before = children, []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def replaced(self, slot: int, digest: bytes) -> bytes:
        """This node's hash if the child at ``slot`` had another one."""
        state = self.before[slot].copy()
        state.update(digest)
        for child in self.children[slot + 1 :]:
            state.update(child)
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.children[:slot] + self.children[slot + 1 :])


def grow(nodes: list[bytes], whole: bool) -> list[list[Parent]]:
    """All levels of parents over a block; a ``whole`` tree ends at one node, a part of one has all its levels."""
    levels: list[list[Parent]] = []
    while len(nodes) > 1 if whole else len(levels) < BLOCK_LEVELS:
        levels.append([Parent(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)])
        nodes = [p.digest for p in levels[-1]]
    return levels


def leaf_hash(docs: DataFrame, **changed: Column) -> Column:
    """The hash of a document's fields, each with its length in bytes; a NULL field is a dash."""

    def field(name: str) -> Column:
        value = changed.get(name, docs[name]).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one by one; a row holds a whole block, so never all at once."""
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _stored(df: DataFrame, what: str) -> DataFrame:
    spark = df.sparkSession
    replace_table(df, path := run_path(spark, what))
    return read_published(spark, path)


def _blocks(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes of each ``tree`` in order, as one row for each block: tree, block, ``whole`` and ``nodes``.

    Nodes are sorted in ranges.  A node's place in its tree is its place in its range plus what earlier ranges hold of
    the tree, so no tree is ever gathered in one task.
    """
    placed = _stored(nodes.orderBy("tree", *order).withColumn("row", F.monotonically_increasing_id()), "sorted_nodes")
    ranged = placed.withColumn("range", F.shiftright("row", 33))
    held = ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = held.select("tree", "range", (before - F.col("first")).alias("shift"), (F.sum("n").over(tree) <= BLOCK).alias("whole"))
    node = F.struct(F.col("place"), *(c for c in nodes.columns if c != "tree"))
    return _stored(
        ranged.join(held, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift"))
        .groupBy("tree", F.expr(f"place div {BLOCK}").alias("block"), "whole").agg(F.sort_array(F.collect_list(node)).alias("nodes")),
        "node_blocks",
    )


def _top_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The one node that each block passes on."""
    for batch in batches:
        tops = []
        for digests, whole in zip(batch.column("digests"), batch.column("whole").to_pylist()):
            nodes = [x.encode() for x in digests.as_py()]
            levels = grow(nodes, whole)
            tops.append((levels[-1][0].digest if levels else nodes[0]).decode())
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), pa.array(tops, pa.string())], ["tree", "block", "digest"])


def _tops(blocks: DataFrame) -> DataFrame:
    digests = F.transform("nodes", lambda x: x["digest"]).alias("digests")
    return _stored(blocks.select("tree", "block", "whole", digests).mapInArrow(_top_nodes, "tree string, block bigint, digest string"), "top_nodes")


#: The parents above a node, lowest first: their children's hashes and which child leads to the node.
_PATH = "array<struct<slot: int, children: array<string>>>"


def _node_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of each block, the parents above it up to the top of the dataset."""
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("children", pa.list_(pa.string()))]))
    for batch in batches:
        for row in _rows(batch):
            levels = grow([x.encode() for x in row["digests"]], row["whole"])
            lists = [[[c.decode() for c in parent.children] for parent in level] for level in levels]
            paths = []
            for i in range(len(row["digests"])):
                paths.append([{"slot": i // ARITY**k % ARITY, "children": level[i // ARITY ** (k + 1)]} for k, level in enumerate(lists)] + row["path"])
                if len(paths) == 256 or i == len(row["digests"]) - 1:
                    rows, n = range(i + 1 - len(paths), i + 1), len(paths)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["tree"]] * n, pa.string()), pa.array([row["names"][j] for j in rows], pa.string()), pa.array(paths, kind)], ["tree", "name", "path"]
                    )
                    paths = []


def _paths_below(blocks: DataFrame, above: DataFrame, name: str) -> DataFrame:
    """tree, name and path for every node of ``blocks``, given the paths of the blocks' own top nodes."""
    asked = blocks.join(above, ["tree", "block"]).select(
        "tree", "whole", F.transform("nodes", lambda x: x["digest"]).alias("digests"), F.transform("nodes", lambda x: x[name].cast("string")).alias("names"), "path"
    )
    return _stored(asked.mapInArrow(_node_paths, f"tree string, name string, path {_PATH}"), "node_paths")


def _tree(blocks: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each tree (tree, digest), and the blocks of all passes, lowest first."""
    passes, roots = [blocks], []
    while True:
        tops = _tops(passes[-1]).join(passes[-1].select("tree", "block", "whole"), ["tree", "block"])
        roots.append(tops.where("whole").select("tree", "digest"))
        rest = tops.where("not whole").select("tree", "digest", F.col("block").alias("below"))
        if rest.isEmpty():
            break
        passes.append(_blocks(rest, ["below"]))
    every = roots[0]
    for more in roots[1:]:
        every = every.unionByName(more)
    return every, passes


def _block_paths(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """tree, block and path for every block of the lowest pass, given each tree's path in ``roots`` (tree, path)."""
    above = None
    for blocks in reversed(passes):
        here = blocks.where("whole").select("tree", "block").join(roots, "tree")
        above = here if above is None else here.unionByName(above)
        if blocks is passes[0]:
            return above
        above = _paths_below(blocks, above, "below").select("tree", F.col("name").cast("long").alias("block"), "path")


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold each document's hash, as received, up to the root."""
    for batch in batches:
        for row in _rows(batch):
            nodes = row["nodes"]
            levels = grow([x["digest"].encode() for x in nodes], row["whole"])
            source_root = levels[-1][0].digest if levels else nodes[0]["digest"].encode()
            if not row["whole"]:
                source_root = None  # further up
            above = [(Parent([c.encode() for c in x["children"]]), x["slot"]) for x in row["path"]]
            shared = b"".join(parent.siblings(slot) for parent, slot in above)
            root = above[-1][0].digest if above else source_root
            subroot = source_root or above[row["above"] - 1][0].digest
            out = []
            for i, x in enumerate(nodes):
                steps = [(level[i // ARITY ** (k + 1)], i // ARITY**k % ARITY) for k, level in enumerate(levels)]
                proof = hashlib.sha256(b"".join(parent.siblings(slot) for parent, slot in steps))
                proof.update(shared)
                folded = (x["received"] or x["digest"]).encode()
                for parent, slot in steps + above:
                    folded = parent.replaced(slot, folded)
                out.append((x["doc_id"], x["digest"], subroot.decode(), root.decode(), proof.hexdigest(), folded.decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] + [pa.string()] * 5)], ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _leaves(docs: DataFrame, received: Column | None) -> DataFrame:
    """tree, doc_id, digest, and the hash of the document as received where that is another one."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "n_chars", "text")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")  # NULL comes first
    other = F.lit(None).cast("string") if received is None else F.when(~received.eqNullSafe(docs["text"]), leaf_hash(docs, text=received))
    return _stored(docs.select(tree, "doc_id", leaf_hash(docs).alias("digest"), other.alias("received")), "leaves")


def check_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Each document's place in the manifest, and whether it still fits when its text is ``received``.

    Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (the hash of all siblings on the way up) and
    folded_root, the root recomputed from the received text; it equals ``root`` if nothing changed.  Needs the columns
    in ``FIELDS``; others are ignored.  NULL is a source of its own and comes first.  Documents are ordered by doc_id, rows
    that share one by their hash; repeated rows are leaves of their own.
    """
    roots, passes = _tree(_blocks(_leaves(docs, received), ["doc_id", "digest"]))
    sources = _blocks(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"])
    _, upper = _tree(sources)
    top = roots.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(_PATH).alias("path"))
    of_sources = _paths_below(upper[0], _block_paths(upper, top), "source").select(F.col("name").alias("tree"), "path")
    paths = _block_paths(passes, of_sources)
    joined = passes[0].join(paths, ["tree", "block"]).join(of_sources.select("tree", F.size("path").alias("over")), "tree")
    return joined.select("whole", "nodes", "path", (F.size("path") - F.col("over")).alias("above")).mapInArrow(
        _check, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    )


def source_roots(docs: DataFrame) -> DataFrame:
    """The manifest in short: each source with the root of its documents (source, subroot)."""
    roots, _ = _tree(_blocks(_leaves(docs, None), ["doc_id", "digest"]))
    source = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return roots.select(source.alias("source"), F.col("digest").alias("subroot"))
