"""Packing documents into training sequences of equal cost.

A sequence of attention costs more for one long document than for many short
ones, since each token attends only to its own document. The cost of ``n``
tokens of one document is estimated as ``n + n * n / (6 * hidden_size)``, the
ratio of the attention to the matrix products of a transformer layer.

Documents are packed where they are read, a few million tokens at a time, so
nothing is shuffled. Documents longer than a sequence first fill sequences of
their own; the remainders go, longest first, to the sequence of the lowest
cost that has room. What does not fit is cut and goes on in the next such
sequence, so no sequence has a gap. Tokens left over at the end of a batch
form at most one sequence for each power of two below the capacity; these need
no padding either.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.storage import read_documents

CAPACITY = 2048
TOKENS_AT_ONCE = 1 << 22
WORDS_KEPT = 1 << 20
PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
PIECE_COLUMNS = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]


class Letters(dict):
    """What a tokenizer passes to its model for one letter, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter = self[code] = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chr(code)))[0][0]
        return letter


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers; common words are tokenized once.

    Most new words are letters, perhaps with a mark behind them. Their letters
    go straight to the tokenizer's model, which is several times faster than
    its general path and gives the same ids.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.letters = self.tokenizer.model, Letters(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(",.;:!?")
        if len(letters) < len(word) and letters.isalpha():
            return self[letters] + self[word[len(letters) :]]
        if not letters.lower().isalpha() or not is_normalized("NFC", letters):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            ids = array("I", [token.id for token in self.model.tokenize(word.translate(self.letters))]).tobytes()
        if len(self) < WORDS_KEPT:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The words already tokenized by this Python worker."""
    return WordIds(tokenizer_json)


def sequence_rooms(n_tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences for so many tokens: full ones, then powers of two."""
    rest = n_tokens % capacity
    return [capacity] * (n_tokens // capacity) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def place(lengths: list[int], rooms: list[int], hidden_size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``item, start, length, sequence, offset`` that fill ``rooms`` with the items, longest first."""
    open_sequences, used = [(0.0, k) for k in range(len(rooms))], [0] * len(rooms)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        start = 0
        while start < lengths[item]:
            cost, k = open_sequences[0]
            n = min(lengths[item] - start, rooms[k] - used[k])
            yield item, start, n, k, used[k]
            start, used[k] = start + n, used[k] + n
            if used[k] < rooms[k]:
                heapq.heapreplace(open_sequences, (cost + n + n * n / (6 * hidden_size), k))
            else:
                heapq.heappop(open_sequences)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    hidden_size: int = 2048,
) -> DataFrame:
    """The pieces of all documents with their place in a sequence and their token ids.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``:
    ``start`` and ``length`` are the piece's tokens in its document, ``offset``
    is its place in the sequence, ``doc_tokens`` the length of the document.
    ``end_id`` closes every document. The tokenizer, given as its JSON text,
    must split texts at white space and between letters and other characters.

    NULL and empty texts are the closing token alone. Rows that repeat an id,
    or have none, are packed as documents of their own. An empty table gives
    no pieces; other columns are not read. ``capacity`` must be a power of two.
    """
    end = array("I", [end_id]).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, next_sequence = word_ids(tokenizer_json), TaskContext.get().partitionId() << 33
        if len(words) >= WORDS_KEPT:
            words.clear()  # the next documents may be in another language

        def packed(waiting: list[tuple]) -> pa.RecordBatch:
            nonlocal next_sequence
            rooms = sequence_rooms(sum(len(ids) // 4 for *_, ids in waiting), capacity)
            rows = []
            for item, start, n, k, offset in place([len(ids) // 4 for *_, ids in waiting], rooms, hidden_size):
                doc_id, before, doc_tokens, ids = waiting[item]
                rows.append((doc_id, before + start, n, doc_tokens, next_sequence + k, offset, ids[4 * start : 4 * (start + n)]))
            next_sequence += len(rooms)
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], PIECE_COLUMNS)

        waiting, n_waiting = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids, doc_id = words.of_text(text.as_py() or "") + end, doc_id.as_py()
                doc_tokens = len(ids) // 4
                # Whole sequences have the length of the room they fill, so they never meet other documents.
                for start in range(0, doc_tokens, capacity):
                    waiting.append((doc_id, start, doc_tokens, ids[4 * start : 4 * (start + capacity)]))
                n_waiting += doc_tokens
                if n_waiting >= TOKENS_AT_ONCE:
                    yield packed(waiting)
                    waiting, n_waiting = [], 0
        yield packed(waiting)

    return docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).mapInArrow(pieces, PIECE_SCHEMA)


def packed_documents_from(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces, with a checksum of their token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = pack(read_documents(spark, data_dir), file.read(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
