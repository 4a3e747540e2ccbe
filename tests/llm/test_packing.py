"""Packing: every token in exactly one place, with the ids of the tokenizer itself."""

import os
from array import array

import pytest
from tokenizers import Tokenizer

from fleetpulse.llm.packing import WordIds, pack, place, sequence_rooms

TEXTS = [
    "A plain sentence, with a comma.", "", None, "Été ÉTÉ, Straße! don't can't 12a ab12 ... a.b", "x\ty\nz  \n",
    "İstanbul ΟΔΟΣ ﬁn 한국어 한 ×÷ (well), <|endoftext|>.", "word " * 5000, "same text", "same text",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_of_words_are_those_of_the_text(tokenizer_json):
    tokenizer, words = Tokenizer.from_str(tokenizer_json), WordIds(tokenizer_json)
    for text in filter(None, TEXTS):
        assert list(array("I", words.of_text(text))) == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_restore_every_document(spark, tokenizer_json):
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(TEXTS)] + [(None, "no id", 0)], "doc_id int, text string, length int")
    pieces = pack(docs, tokenizer_json, end_id=1, capacity=256).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert list(array("I", b"".join(p["ids"] for p in own))) == ids
        assert [p["start"] for p in own] == [sum(p["length"] for p in own[:i]) for i in range(len(own))]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    sequences = {}
    for piece in sorted(pieces, key=lambda p: p["offset"]):
        assert piece["offset"] == sequences.get(piece["sequence_id"], 0)
        sequences[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert all(n <= 256 and n.bit_count() == 1 for n in sequences.values())


def test_costs_are_balanced():
    lengths = [700, 20, 30, 650, 10, 600, 40, 500, 500, 45] * 40
    rooms = sequence_rooms(sum(lengths), 2048)
    costs = [0.0] * len(rooms)
    for _, _, n, k, _ in place(lengths, rooms, hidden_size=64):
        costs[k] += n + n * n / (6 * 64)
    full = [cost for cost, room in zip(costs, rooms) if room == 2048]
    assert max(full) < 1.25 * min(full)


def test_no_documents(spark, tokenizer_json):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json, end_id=1).count() == 0
