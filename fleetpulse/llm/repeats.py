"""Removal of long byte strings that already occur earlier in a corpus.

A byte goes when it lies in a string of ``min_length`` bytes that also starts
earlier: in a document with a smaller id, or further ahead in the same one.

Equal strings have the same smallest hash of ``ANCHOR`` bytes inside them. Each
text is cut where that hash changes from one string to the next, so equal
strings lie in pieces of the same key. A key that occurs once rules its piece
out, unless the piece may repeat a string of its own. Of pieces that are the same throughout, the earliest stands for all.
Different pieces of a key go to one shard, which builds a run-length index: the
Burrows-Wheeler transform kept as runs, with text positions sampled where
matches of the full length begin and where pieces end. Every piece is streamed
backwards over the runs, and strings whose match starts earlier are marked.

A key with more different text than a shard should hold, as at the edges of a
passage that a third of all documents share, is resolved string by string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_documents, written

ANCHOR = 32
LONGEST_PIECE = 1 << 12
BLOCK = 1 << 17
SHARD_BYTES = 1 << 20
BATCH_BYTES = 1 << 22
SEPARATOR = b"\xff"  # never part of UTF-8
LAST_ID = (1 << 63) - 1
PLACE = "id bigint, tag int, start bigint, n int"


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(text) - 7, "<u8", text, strides=(1,))


def _smallest_hashes(text: bytes, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string of ``min_length`` bytes, the smallest hash of ``ANCHOR`` bytes in it.

    Also the strings that have this hash at their start, and those that have it at their end.
    """
    words, n = _words(text), len(text) - ANCHOR + 1
    low = np.zeros(n, np.uint64)
    for i in range(0, ANCHOR, 8):
        low = (low ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        low ^= low >> np.uint64(29)
    low *= np.uint64(0xBF58476D1CE4E5B9)
    hashes, width, wanted = low, 1, min_length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    return low, np.flatnonzero(hashes[: len(low)] == low), np.flatnonzero(hashes[wanted - 1 :] == low)


def cut_pieces(texts: list[bytes], min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``keys, owners, starts, counts, loops``: runs of consecutive strings of one text that share a key.

    ``loops`` tells that the piece holds its key's hash twice. Of two equal
    strings in a piece, the hash in the first lies where a string of the piece
    starts and the hash in the second where one ends, so only pieces with two
    such places can repeat a string of their own.

    Every text has ``min_length`` bytes or more. They are hashed as one, a block at a time.
    """
    joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]])
    cuts, keys, last = [begins, ends - min_length + 1], [], None
    at_start, at_end = [], []
    for at in range(0, len(joined) - min_length + 1, BLOCK):
        low, opening, closing = _smallest_hashes(joined[at : at + BLOCK + min_length - 1], min_length)
        at_start.append(opening + at)
        at_end.append(closing + at)
        changes = np.flatnonzero(low[1:] != low[:-1]) + 1
        cuts.append(changes + at if low[0] == last else np.append(changes, 0) + at)
        keys.append(low)
        last = low[-1]
    keys, firsts = np.concatenate(keys), np.unique(np.concatenate(cuts))
    counts = np.diff(firsts, append=len(joined))
    owners = np.searchsorted(begins, firsts, side="right") - 1
    inside = firsts <= ends[owners] - min_length
    firsts, counts, owners = firsts[inside], counts[inside], owners[inside]

    parts = -(-counts // LONGEST_PIECE)
    part = np.repeat(np.arange(len(firsts)), parts)
    skipped = (np.arange(len(part)) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_PIECE
    counts = np.minimum(counts[part] - skipped, LONGEST_PIECE).astype(np.int32)
    firsts, owners = firsts[part] + skipped, owners[part]

    none = len(joined)
    at_start, at_end = np.concatenate([*at_start, [none]]), np.concatenate([[-none], *at_end])
    opening = at_start[np.searchsorted(at_start, firsts)]
    closing = at_end[np.searchsorted(at_end, firsts + counts) - 1]
    loops = (opening < firsts + counts) & (closing >= firsts) & (opening != closing + min_length - ANCHOR)
    return keys[firsts].view(np.int64), owners, firsts - begins[owners], counts, loops


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of pieces, each followed by a separator.

    The pieces must differ from each other and come in the order of their origins.
    """

    def __init__(self, pieces: list[bytes], min_length: int):
        text = SEPARATOR.join(pieces) + SEPARATOR
        n = len(text)
        rank = np.unique(_words(text + (text * (7 // n + 1))[:7]).byteswap(), return_inverse=True)[1].astype(np.int64)
        depth, shared, shared_depth = 8, rank, 8
        at_once = 3 if n < 1 << 21 else 2  # ranks that fit into one 64-bit number
        while True:
            joined = rank
            for i in range(1, at_once):
                joined = joined * n + np.roll(rank, -i * depth)
            order = np.argsort(joined)
            ordered = joined[order]
            new = np.concatenate([[False], ordered[1:] != ordered[:-1]])
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new)
            depth *= at_once
            if depth <= min_length:
                shared, shared_depth = rank, depth
            elif new[1:].all():
                break

        before = np.frombuffer(text, np.uint8)[order - 1]
        self.run_starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        lengths = np.diff(self.run_starts, append=n)
        by_symbol = np.argsort(before[self.run_starts], kind="stable")
        self.run_targets = np.empty(len(lengths), np.int64)
        self.run_targets[by_symbol] = np.cumsum(lengths[by_symbol]) - lengths[by_symbol]

        differs = np.zeros(n, bool)
        differs[0] = True
        for offset in [*range(0, min_length - shared_depth, shared_depth), min_length - shared_depth]:
            ranks = np.roll(shared, -offset)[order]
            differs[1:] |= ranks[1:] != ranks[:-1]
        self.match_starts = np.flatnonzero(differs)
        self.earliest = np.minimum.reduceat(order, self.match_starts)
        self.sizes = np.array([len(p) for p in pieces])
        self.ends = np.cumsum(self.sizes + 1) - 1
        self.end_rows = rank[self.ends]
        self.min_length = min_length

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """``piece, offset`` of every string with an earlier match of the full length."""
        longest_first = np.argsort(-self.sizes, kind="stable")
        sizes, ends, rows = self.sizes[longest_first], self.ends[longest_first], self.end_rows[longest_first]
        pieces, offsets = [], []
        for back in range(1, int(sizes[0]) + 1):
            live = int(np.searchsorted(-sizes, -back, side="right"))
            run = np.searchsorted(self.run_starts, rows[:live], side="right") - 1
            rows = self.run_targets[run] + rows[:live] - self.run_starts[run]
            if back >= self.min_length:
                match = np.searchsorted(self.match_starts, rows, side="right") - 1
                hit = np.flatnonzero(self.earliest[match] < ends[:live] - back)
                pieces.append(longest_first[hit])
                offsets.append(sizes[hit] - back)
        return np.concatenate(pieces), np.concatenate(offsets)


def _batch(schema: dict[str, pa.DataType], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


def _pieces(texts: DataFrame, min_length: int) -> DataFrame:
    """``key, id, tag, start, n, loops`` of every piece of every text."""
    schema = {"key": pa.int64(), "id": pa.int64(), "tag": pa.int32(), "start": pa.int64(), "n": pa.int32(), "loops": pa.bool_()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            sizes = np.cumsum([len(t) for t in texts]) // BATCH_BYTES
            for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1):
                if len(group):
                    keys, owners, starts, counts, loops = cut_pieces(texts[group[0] : group[-1] + 1], min_length)
                    yield _batch(schema, [keys, ids[group][owners], tags[group][owners], starts, counts, loops])

    long_enough = texts.where(F.octet_length("text") >= min_length).select("id", "tag", F.col("text").cast("binary"))
    return long_enough.mapInArrow(cut, f"key bigint, {PLACE}, loops boolean")


def _with_bytes(texts: DataFrame, places: DataFrame, min_length: int, name: str, of: Callable[[bytes], bytes]) -> DataFrame:
    """Add the column ``name``, made from the bytes of each place, to ``key, id, tag, start, n, mark``."""
    schema = {"key": pa.int64(), "id": pa.int64(), "tag": pa.int32(), "start": pa.int64(), "n": pa.int32(), "mark": pa.bool_(), name: pa.binary()}

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, tag, text, places in zip(*(batch.column(i) for i in range(4))):
                doc_id, tag, text = doc_id.as_py(), tag.as_py(), text.as_py()
                for key, start, n, mark in zip(*(places.values.field(i).to_pylist() for i in range(4))):
                    made = of(text[start : start + n + min_length - 1])
                    rows.append((key, doc_id, tag, start, n, mark, made))
                    size += len(made) + 32
                    if size > BATCH_BYTES:
                        yield _batch(schema, list(zip(*rows)))
                        rows, size = [], 0
            if rows:
                yield _batch(schema, list(zip(*rows)))

    by_text = places.groupBy("id", "tag").agg(F.collect_set(F.struct("key", "start", "n", "mark")).alias("places"))
    joined = texts.join(by_text, ["id", "tag"]).select("id", "tag", F.col("text").cast("binary"), "places")
    return joined.mapInArrow(take, f"key bigint, {PLACE}, mark boolean, {name} binary")


def _index_shard(min_length: int):
    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("tag", "ascending"), ("start", "ascending")])
        place = np.stack([table[c].to_numpy() for c in ("id", "tag", "start")])
        table = table.take(np.flatnonzero(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))))
        piece, offset = RunLengthIndex(table["piece"].to_pylist(), min_length).repeated()
        starts = table["start"].to_numpy()[piece] + offset
        return pa.table({"id": table["id"].take(piece), "tag": table["tag"].take(piece), "start": starts, "n": np.ones(len(piece), np.int32)})

    return find


def _single_strings(pieces: DataFrame, min_length: int) -> DataFrame:
    """Strings of ``pieces`` that start earlier as well, found by grouping the strings themselves."""
    each = pieces.select("id", "tag", "start", "piece", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at"))
    string = F.unhex(F.sha2(F.substring("piece", F.col("at") + 1, F.lit(min_length)), 256))
    each = each.select(string.alias("string"), F.struct("id", "tag", (F.col("start") + F.col("at")).alias("start")).alias("place"))
    first = each.groupBy("string").agg(F.min("place").alias("first"), F.count("*").alias("uses")).where("uses > 1")
    return each.join(first, "string").where("place > first").select("place.*", F.lit(1).alias("n"))


def repeated_strings(texts: DataFrame, min_length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``id, tag, start, n``: runs of ``n`` strings of ``texts`` that each start earlier as well."""
    pieces = _pieces(texts, min_length)
    keys = pieces.groupBy("key").agg(F.count("*").alias("uses"), F.max("loops").alias("loops"))
    keys = written(keys.where("uses > 1 OR loops").select("key"), "repeated-keys")
    repeated = pieces.join(keys, "key", "left_semi").withColumnRenamed("loops", "mark")
    found = written(_with_bytes(texts, repeated, min_length, "digest", xxhash.xxh3_128_digest).withColumnRenamed("mark", "loops"), "repeated-pieces")

    distinct = found.groupBy("key", "digest").agg(F.min(F.struct("id", "tag", "start")).alias("first"), F.max("n").alias("n"), F.max("loops").alias("loops"))
    distinct = written(distinct, "distinct-pieces")
    place = F.struct("id", "tag", "start")
    copies = found.join(distinct.select("key", "digest", "first"), ["key", "digest"]).where(place > F.col("first")).select("id", "tag", "start", "n")

    sizes = distinct.groupBy("key").agg(F.count("*").alias("kinds"), F.sum(F.col("n") + min_length).alias("size"), F.max("loops").alias("loops"))
    sizes = written(sizes.where("kinds > 1 OR loops").select("key", "size"), "mixed-keys")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # Most repeated pieces are copies throughout, so only the bytes of the others are written down.
    firsts = distinct.join(sizes, "key").select("key", "first.*", "n", (F.col("size") > shard_bytes).alias("mark"))
    mixed = written(_with_bytes(texts, firsts, min_length, "piece", bytes), "mixed-pieces")
    shard = F.pmod(F.xxhash64("key"), F.lit(total // shard_bytes + 1))
    indexed = mixed.where("NOT mark").withColumn("shard", shard).groupBy("shard").applyInArrow(_index_shard(min_length), PLACE)
    return copies.unionByName(indexed).unionByName(_single_strings(mixed.where("mark"), min_length))


def _remove(min_length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                text, runs = text.as_py(), runs.values
                merged, rest, end = [], [], 0
                if runs is not None and len(runs):
                    starts, counts = runs.field(0).to_numpy(), runs.field(1).to_numpy()
                    order = np.argsort(starts, kind="stable")
                    starts, ends = starts[order], np.maximum.accumulate((starts + counts + min_length - 1)[order])
                    new = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))
                    merged = list(zip(starts[new].tolist(), ends[np.append(new[1:] - 1, len(ends) - 1)].tolist()))
                for start, stop in merged:
                    rest.append(text[end:start])
                    end = stop
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(rest) + text[end:])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return remove


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 100, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, spans, kept``.

    ``spans`` are the removed byte ranges (``start, end``, end exclusive) in
    order, ``kept`` the remaining bytes, which may begin or end inside a
    character. ``min_length`` is at least 32.

    NULL texts count as empty; a text shorter than ``min_length`` stays whole.
    A NULL id counts as larger than any other. Of rows that repeat an id,
    those with the same text share one result, and different texts are
    ordered by their hash. An empty table gives no rows; other columns are
    not read.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumns({"id": F.coalesce("doc_id", F.lit(LAST_ID)), "tag": F.hash("text")})
    runs = repeated_strings(texts, min_length, shard_bytes).groupBy("id", "tag").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    joined = texts.join(written(runs, "repeated-runs"), ["id", "tag"], "left")
    return joined.select("doc_id", F.col("text").cast("binary"), "runs").mapInArrow(
        _remove(min_length), "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )


def repeated_passages_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
