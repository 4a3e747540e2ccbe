"""Exact deduplication against a history of distinct texts.

Texts are equal when they are identical after every run of ASCII white space
becomes one space. The history is kept as an index of its distinct SHA-256
digests: the digests are dealt to shards, and each shard holds a minimal
perfect hash function (collision-free bits level by level) whose slots store
the full digest, the id of the document that stays and the number of copies.
A lookup computes one slot and compares all 32 bytes, so a text outside the
history is never taken for a member. Texts outside the history are grouped
among themselves.

Copies are counted per digest before they are shuffled, so a text that makes
up a third of the corpus costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_documents

KEYS_PER_SHARD = 50_000
INDEX_SCHEMA = "shard int, level_bits array<binary>, digests binary, winners array<bigint>, copies array<bigint>"
FOUND_SCHEMA = "digest binary, first_id bigint, n_new bigint, winner bigint, n_known bigint"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest`` per row; a NULL text counts as empty."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _slots_at(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Position of each digest, given as four 64-bit words, on one level."""
    mixed = words[:, 0] + words[:, 1] * np.uint64(2 * level + 1)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Bit arrays, one per level, that give each distinct digest a bit of its own.

    A digest stays on the first level where no other remaining digest shares
    its position; the number of set bits before its own is its slot.
    """
    levels = []
    while len(words):
        size = max(8, -(-2 * len(words) // 8) * 8)
        at = _slots_at(words, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[at]]
    return levels


def perfect_slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """Slot of each digest, or -1 where no level has a bit for it."""
    slots = np.full(len(words), -1, dtype=np.int64)
    open_rows, before = np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        at = _slots_at(words[open_rows], level, len(bits))
        hit = bits[at]
        rank = np.cumsum(bits) - 1
        slots[open_rows[hit]] = before + rank[at[hit]]
        open_rows, before = open_rows[~hit], before + int(bits.sum())
    return slots


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, dtype=np.uint64).reshape(-1, 4)


def _shard(n_shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int").alias("shard")


def _build_shard(table: pa.Table) -> pa.Table:
    words = _words(table["digest"])
    levels = perfect_hash(words)
    order = np.argsort(perfect_slots(levels, words))
    return pa.table(
        {
            "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
            "level_bits": pa.array([[np.packbits(bits).tobytes() for bits in levels]], pa.list_(pa.binary())),
            "digests": pa.array([words[order].tobytes()], pa.binary()),
            "winners": pa.array([table["winner"].take(order).to_pylist()], pa.list_(pa.int64())),
            "copies": pa.array([table["copies"].take(order).to_pylist()], pa.list_(pa.int64())),
        }
    )


def build_index(digests: DataFrame, n_shards: int) -> DataFrame:
    """Index of the distinct digests of a history, one row per shard.

    The smallest id of equal texts is the one that stays. The index can be
    written as a table and used for later batches with the same ``n_shards``.
    """
    distinct = digests.groupBy("digest").agg(F.min("doc_id").alias("winner"), F.count("*").alias("copies"))
    return distinct.withColumn("shard", _shard(n_shards)).groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA)


def _look_up_shard(batch: pa.Table, index: pa.Table) -> pa.Table:
    n = batch.num_rows
    winner, known = [None] * n, [0] * n
    if n and index.num_rows:
        words = _words(batch["digest"])
        levels = [np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in index["level_bits"][0].as_py()]
        stored = np.frombuffer(index["digests"][0].as_py(), np.uint64).reshape(-1, 4)
        slots = perfect_slots(levels, words)
        rows = np.flatnonzero(slots >= 0)
        rows = rows[(stored[slots[rows]] == words[rows]).all(axis=1)]
        winners, copies = index["winners"][0].as_py(), index["copies"][0].as_py()
        for row, slot in zip(rows.tolist(), slots[rows].tolist()):
            winner[row], known[row] = winners[slot], copies[slot]
    return pa.table(
        {
            "digest": batch["digest"].cast(pa.binary()),
            "first_id": batch["first_id"],
            "n_new": batch["n_new"],
            "winner": pa.array(winner, pa.int64()),
            "n_known": pa.array(known, pa.int64()),
        }
    )


def look_up(new_groups: DataFrame, index: DataFrame, n_shards: int) -> DataFrame:
    """Winner and copies in the history of each distinct digest of ``new_groups``."""
    sharded = new_groups.withColumn("shard", _shard(n_shards))
    return sharded.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_look_up_shard, FOUND_SCHEMA)


def deduplicate(docs: DataFrame, is_history=None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``is_history`` is a condition on ``doc_id`` that tells the documents
    already in the corpus from newly arrived ones; a text of the history
    always beats a new one. By default the older half of the id range is the
    history. Every document is looked up, so history and new documents get
    their rows the same way.

    NULL texts count as empty. Rows that repeat an id and its text share the
    outcome of that id. A NULL id never wins over another id; if a group has
    no other, ``keep_id`` is NULL and its rows are kept. An empty table gives
    no rows. Columns other than the id and the text are not read.
    """
    rows = text_digests(docs, id_col, text_col).checkpoint()
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    n_shards = max(1, -(-n // KEYS_PER_SHARD))
    if is_history is None:
        is_history = F.col("doc_id") <= F.lit(None if low is None else (low + high) // 2).cast("bigint")
    is_history = F.coalesce(is_history, F.lit(False))
    index = build_index(rows.where(is_history), n_shards)
    groups = rows.groupBy("digest").agg(
        F.min(F.when(~is_history, F.col("doc_id"))).alias("first_id"),
        F.count(F.when(~is_history, F.lit(1))).alias("n_new"),
    )
    found = look_up(groups, index, n_shards).select(
        "digest",
        F.coalesce("winner", "first_id").alias("keep_id"),
        (F.col("n_new") + F.col("n_known")).alias("group_size"),
    )
    return rows.join(found, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, the smallest id of each text kept."""
    return deduplicate(read_documents(spark, data_dir))
