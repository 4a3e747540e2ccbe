"""Near-duplicate join on word shingles with a forest of MinHash tries.

Every distinct shingle set gets a MinHash signature, cut into one label for
each tree of the forest. A label starts with the number of its tree, so all
labels in order are the forest, and sets whose labels share a prefix stand
under one node. The search starts at the longest prefix and shortens it step
by step, only where a node still holds sets of different groups, until a pair
at the threshold meets in some tree with the target recall. Every link is
verified on the exact shingle sets.

Groups of copies are never expanded into all pairs. At each step the sets
under a node are compared with its smallest id. Sets that are still apart
after the last step are compared a block with a block at a time, and a block
returns only as many links as connect what belongs together.

That is enough to form the classes, but leaves most links inside a class
unseen. They are counted afterwards in the same way, without a row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.shingles import STEP, powers, scramble, shingle_sets
from fleetpulse.llm.storage import read_documents, written

TREES = 40
LONGEST_PREFIX = 12
SHORTENED_BY = 4
SHINGLES_AT_ONCE = 1 << 11
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 21
COLUMNS_AT_ONCE = 1 << 12


def prefix_lengths(threshold: float, recall: float, trees: int = TREES) -> list[int]:
    """Prefixes to search, from the longest to the first that finds a pair at the threshold with the target recall."""
    lengths = [LONGEST_PREFIX]
    while lengths[-1] > 1 and 1 - (1 - threshold ** lengths[-1]) ** trees < recall:
        lengths.append(max(1, lengths[-1] - SHORTENED_BY))
    return lengths


def labels(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Label of a shingle set in every tree: the tree's number, then a byte of each MinHash.

    ``factors`` holds a row of hash functions for each tree.
    """
    high, low = (shingles >> np.uint64(32)).astype(np.uint32), np.full(factors.size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(high), SHINGLES_AT_ONCE):
        low = np.minimum(low, (high[i : i + SHINGLES_AT_ONCE, None] * factors.ravel()).min(axis=0))
    mixed = scramble(low + np.arange(low.size, dtype=np.uint64) * np.uint64(STEP)).astype(np.uint8)
    return np.column_stack([np.arange(len(factors), dtype=np.uint8), mixed.reshape(factors.shape)])


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, size, labels`` of each text with words; digest names the shingle set."""
    factors = (scramble(powers(3, TREES * LONGEST_PREFIX)) >> np.uint64(32)).astype(np.uint32).reshape(TREES, -1) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests, sizes, signed = [], [], [], []
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                if len(shingles):
                    ids.append(doc_id)
                    digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    sizes.append(len(shingles))
                    signed.append(labels(shingles, factors).tobytes())
            each = pa.py_buffer(b"".join(signed))
            ends = pa.py_buffer(np.arange(len(ids) * TREES + 1, dtype=np.int32) * (LONGEST_PREFIX + 1))
            flat = pa.Array.from_buffers(pa.binary(), len(ids) * TREES, [None, ends, each])
            nested = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * TREES), flat)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), nested], ["doc_id", "digest", "size", "labels"]
            )

    return docs.mapInArrow(sign, "doc_id bigint, digest binary, size bigint, labels array<binary>")


def _sets(docs: DataFrame) -> DataFrame:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(shingle, "doc_id bigint, shingles array<bigint>")


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` whose shingle sets have a Jaccard similarity of ``threshold`` or more."""
    pairs = written(pairs.distinct(), "candidate-pairs")
    needed = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    sets = written(_sets(texts.join(needed, "doc_id", "left_semi").select("doc_id", "text")).dropDuplicates(["doc_id"]), "shingle-sets")
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(shared >= threshold * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b")


def _shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of shingles that each two sets share; the sets follow each other in ``shingles``."""
    order = np.argsort(shingles)
    owner, ordered = np.repeat(np.arange(len(sizes)), sizes)[order], shingles[order]
    column = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    shared = np.zeros((len(sizes), len(sizes)))
    for at in range(0, int(column[-1]) + 1, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [at, at + COLUMNS_AT_ONCE]))
        holds = np.zeros((len(sizes), min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - at)), np.float32)
        holds[owner[part], column[part] - at] = 1
        shared += holds @ holds.T
    return shared


def _linked(table: pa.Table, threshold: float) -> np.ndarray:
    """Which sets of a table are similar enough, as a matrix; a set is linked with itself."""
    sets = table["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy()
    shared = _shared_shingles(sets.flatten().to_numpy(), sizes)
    return shared >= threshold * (sizes[:, None] + sizes - shared)


def _n_blocks(n_sets: str, n_shingles: str) -> Column:
    """Blocks that hold about ``BLOCK_SETS`` sets and ``BLOCK_SHINGLES`` shingles each, or fewer."""
    return F.greatest(F.ceil(F.col(n_sets) / BLOCK_SETS), F.ceil(F.col(n_shingles) / BLOCK_SHINGLES))


def _with_shingles(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``shingles`` of each ``set_id``; each text is cut once."""
    needed = written(placed.select(F.col("set_id").alias("doc_id")).distinct(), "compared-ids")
    sets = _sets(texts.join(needed, "doc_id", "left_semi")).dropDuplicates(["doc_id"])
    return placed.join(written(sets.toDF("set_id", "shingles"), "compared-shingles"), "set_id")


def _link_counts(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``set_id, n_links`` of the linked sets ``set_id, class_id, size``: the sets of the class that are similar enough."""

    def count(table: pa.Table) -> pa.Table:
        linked, block = _linked(table, threshold), table["block"].to_numpy()
        if block.min() != block.max():
            linked &= block[:, None] != block
        elif table["low"][0] != table["high"][0]:
            linked[:] = False  # the other block is empty
        else:
            np.fill_diagonal(linked, False)
        return pa.table({"set_id": table["set_id"], "n_links": linked.sum(axis=1)})

    sizes = members.groupBy("class_id").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    members = written(members.join(sizes, "class_id").withColumn("blocks", _n_blocks("n", "total")), "linked-sets")
    placed = members.where("n > 2").withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)")).withColumn("other", F.expr("explode(sequence(0L, blocks - 1))"))
    placed = placed.select("class_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_id")
    cells = _with_shingles(placed, texts).groupBy("class_id", "low", "high")
    counts = cells.applyInArrow(count, "set_id bigint, n_links bigint").groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    return counts.union(members.where("n = 2").select("set_id", F.lit(1).cast("bigint")))


def _under_split_nodes(trie: DataFrame, links: DataFrame | None, length: int) -> DataFrame:
    """``node, set_id, size, part, first`` under the nodes at a prefix length whose sets are in different parts.

    A part is what the links connect; ``first`` is the node's smallest id, with its part.
    """
    placed = trie.select(F.substring("label", 1, length + 1).alias("node"), "set_id", "size")
    if links is None:
        placed = placed.withColumn("part", F.col("set_id"))
    else:
        parts = written(connected_components(links).toDF("set_id", "part"), "parts")
        placed = placed.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id"))
    nodes = placed.groupBy("node").agg(F.min(F.struct("set_id", "part")).alias("first"), F.min("part").alias("low"), F.max("part").alias("high"))
    return written(placed.join(nodes.where("low != high").select("node", "first"), "node"), "split-nodes")


def _links_between_parts(split: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that connect the parts under each node wherever two of their sets are similar enough.

    Sets of the node's largest part are compared with all others, but not with each other.
    """

    def connect(table: pa.Table) -> pa.Table:
        part, ids = table["part"].to_numpy(), table["set_id"].to_numpy()
        linked = _linked(table, threshold) & (part[:, None] != part)
        np.fill_diagonal(linked, True)
        lowest = ids
        while (lower := np.where(linked, lowest, np.iinfo(np.int64).max).min(axis=1)).tolist() != lowest.tolist():
            lowest = lower
        return pa.table({"a": lowest[lowest != ids], "b": ids[lowest != ids]})

    parts = split.groupBy("node", "part").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    nodes = parts.groupBy("node").agg(F.max(F.struct("n", "total", "part")).alias("largest"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    nodes = nodes.select("node", F.col("largest.part").alias("largest"), F.col("largest.n").alias("n_in"), F.col("largest.total").alias("total_in"),
                         (F.col("n") - F.col("largest.n")).alias("n_out"), (F.col("total") - F.col("largest.total")).alias("total_out"))
    nodes = nodes.select("node", "largest", _n_blocks("n_in", "total_in").alias("inside"), _n_blocks("n_out", "total_out").alias("outside"))
    placed = split.join(nodes, "node").withColumn("spread", F.xxhash64("set_id"))
    placed = placed.withColumn("block", F.expr("if(part = largest, outside + pmod(spread, inside), pmod(spread, outside))"))
    placed = placed.withColumn("other", F.expr("explode(sequence(0L, if(part = largest, outside, outside + inside) - 1))"))
    placed = placed.select("node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "part")
    return _with_shingles(placed, texts).groupBy("node", "low", "high").applyInArrow(connect, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id, class_id, set_id, n_links``.

    ``class_id`` is the smallest id among the documents connected by links
    of ``threshold`` or more, ``set_id`` the smallest id with the same
    shingle set, and ``n_links`` the number of other shingle sets with a
    similarity of ``threshold`` or more. A document alone in its class has
    its own id and no links.

    Texts that are NULL or without words stand alone. Rows that repeat an id
    count once for it and each get a row; if their texts differ, the class
    joins what any of them matches. Rows with a NULL id stand alone. An empty
    table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    lengths = prefix_lengths(threshold, recall)
    signed = written(_signatures(texts.where("doc_id IS NOT NULL")), "signatures")
    sets = signed.groupBy("digest").agg(F.min("doc_id").alias("set_id"), F.first("size").alias("size"), F.first("labels").alias("labels"))
    sets = written(sets, "distinct-sets")
    member = signed.select("doc_id", "digest").join(sets.select("digest", "set_id"), "digest").select("doc_id", "set_id")

    forest = sets.select("set_id", "size", F.explode("labels").alias("label")).withColumn("node", F.substring("label", 1, lengths[-1] + 1))
    trie = written(forest.join(forest.groupBy("node").count().where("count > 1").select("node"), "node").drop("node"), "shared-labels")
    links = None
    for length in lengths:
        split = _under_split_nodes(trie, links, length).where("part != first.part")
        found = written(verified(split.select(F.col("first.set_id").alias("a"), F.col("set_id").alias("b")), texts, threshold), "links")
        links = found if links is None else links.union(found)
    links = written(links.union(_links_between_parts(_under_split_nodes(trie, links, lengths[-1]), texts, threshold)), "links")

    copies = member.where("doc_id != set_id").select(F.col("set_id").alias("a"), F.col("doc_id").alias("b"))
    classes = connected_components(links.union(copies)).toDF("doc_id", "class_id")
    linked = links.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.groupBy("set_id").agg(F.max("size").alias("size")), "set_id")
    degree = _link_counts(linked.join(classes.withColumnRenamed("doc_id", "set_id"), "set_id"), texts, threshold)
    facts = member.groupBy("doc_id").agg(F.min("set_id").alias("set_id")).join(classes, "doc_id", "left").join(degree, "set_id", "left")
    return texts.select("doc_id").join(facts, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def near_duplicates_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_documents(spark, data_dir))
