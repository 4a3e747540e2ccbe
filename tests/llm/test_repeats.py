"""Removal of repeated strings against a plain search over made-up texts."""

import random

import pytest

from fleetpulse.llm import repeats


def plain_removal(texts, length):
    """Removed positions of each text, in the order of the ids."""
    seen, removed = set(), []
    for text in texts:
        gone = set()
        for i in range(len(text) - length + 1):
            string = text[i : i + length]
            if string in seen:
                gone.update(range(i, i + length))
            seen.add(string)
        removed.append(gone)
    return removed


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, long = prose(60), prose(300)
    texts = [prose(20) + shared + prose(rng.randint(0, 40)) for _ in range(25)]
    texts += [None, "", "short", long, long, long[:700] + "x" + long[700:], "a" * 9000, "b" + "a" * 400, "ab" * 300, shared[50:200] * 3]
    texts += [long[rng.randint(0, 300) :][:500] for _ in range(10)]
    return texts


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 2000])
def test_removal_matches_a_plain_search(spark, shard_bytes):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id int, text string, id string, start string")
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs, shard_bytes=shard_bytes).collect()}
    whole = [(t or "").encode() for t in texts]
    assert len(rows) == len(texts)
    for i, gone in enumerate(plain_removal(whole, 100)):
        assert {p for s in rows[i].spans for p in range(s.start, s.end)} == gone, i
        assert bytes(rows[i].kept) == bytes(b for p, b in enumerate(whole[i]) if p not in gone)
        assert all(a.end < b.start for a, b in zip(rows[i].spans, rows[i].spans[1:]))


def test_short_periodic_runs_are_removed(spark):
    units = ["=", "are ", "-+", "0123456789", "seven, ", "a longer unit of the text, with 41 bytes; "]
    texts = [(unit * 168)[:n] for unit, n in zip(units, (120, 113, 101, 168, 140, 160))]
    texts += ["Before it " + "#" * 110 + " and after it", "*" * 130, "*" * 130, "~." * 60 + "end", "~." * 60 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, gone in enumerate(plain_removal([t.encode() for t in texts], 100)):
        assert {p for s in rows[i].spans for p in range(s.start, s.end)} == gone, i
    assert [tuple(s) for s in rows[0].spans] == [(1, 120)]


def test_blocks_do_not_change_the_pieces(monkeypatch):
    texts = [b"".join(b"%d," % (i * i) for i in range(200)), b"a" * 9000, b"b" * 100]
    whole = repeats.cut_pieces(texts, 100)
    monkeypatch.setattr(repeats, "BLOCK", 150)
    keys, owners, starts, counts, loops = repeats.cut_pieces(texts, 100)
    assert all((a == b).all() for a, b in zip(whole, (keys, owners, starts, counts, loops)))
    for i, text in enumerate(texts):
        mine = owners == i
        ends = starts[mine] + counts[mine]
        assert starts[mine][0] == 0 and (starts[mine][1:] == ends[:-1]).all() and ends[-1] == len(text) - 99


def test_repeated_and_missing_ids(spark):
    text = "".join(f"{i} " for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id bigint, text string")
    rows = sorted((r.doc_id or 9, len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert rows == [(1, len(text)), (1, len(text)), (2, 0), (9, 0)]


def test_an_empty_table_gives_no_rows(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_bytes_of_plain_copies_are_not_written_down(spark, monkeypatch):
    text = " ".join(str(i * i) for i in range(900))
    kept, written = [], repeats.written

    def watched(df, name):
        table = written(df, name)
        if "piece" in table.columns:
            kept.append(table.count())
        return table

    monkeypatch.setattr(repeats, "written", watched)
    docs = spark.createDataFrame([(i, text) for i in range(20)], "doc_id int, text string")
    assert sorted(len(r.kept) for r in repeats.remove_repeats(docs).collect()) == [0] * 19 + [len(text)]
    assert kept == [0]
