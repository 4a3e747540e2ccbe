"""Operators on small made-up texts, with NULLs, empty texts, ties and clashing columns."""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import decontaminate, exact_dedup, language, licenses, mixing, near_duplicates, secrets, site_lines, tool_calls

WORDS = [f"w{i}" for i in range(60)]
DOCS = "doc_id bigint, text string, lang string, source string, kept string, score string, size string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def test_exact_copies_keep_the_smallest_id(spark):
    rows = exact_dedup.deduplicate(documents(spark, ["a b", None, "a \n b", "", "c", "a\tb", "c"])).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        0: (0, 3, True), 2: (0, 3, False), 5: (0, 3, False), 1: (1, 2, True), 3: (1, 2, False), 4: (4, 2, True), 6: (4, 2, False)
    }


def test_near_copies_share_a_class(spark):
    changed = WORDS[:30] + ["other"] + WORDS[31:]
    rows = near_duplicates.near_duplicates(documents(spark, [" ".join(WORDS), None, " ".join(changed), " ".join(WORDS).upper(), "", "quite another text than this"])).collect()
    assert {r.doc_id: r.class_id for r in rows} == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5}
    assert {r.doc_id: r.n_links for r in rows} == {0: 1, 1: 0, 2: 1, 3: 1, 4: 0, 5: 0}


@pytest.mark.parametrize("block_sets", [near_duplicates.BLOCK_SETS, 7])
def test_every_link_inside_a_class_is_counted(spark, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    rng = random.Random(3)
    texts = []
    for i in range(40):
        words = [f"w{k}" for k in range(200)]
        for k in rng.sample(range(200), rng.choice([1, 1, 2, 5])):
            words[k] = f"other{i}"
        texts.append(words)
    texts += [texts[0], ["a", "b", "c"]]
    shingles = [frozenset(tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))) for t in texts]
    expected = {i: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in set(shingles)) for i, a in enumerate(shingles)}
    rows = near_duplicates.near_duplicates(documents(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: r.n_links for r in rows} == expected
    assert len(set(expected.values())) > 3


def test_questions_with_other_values_are_found(spark):
    item = "Every morning Alice buys 5 kg of apples, and then Alice sells 3 of them to her friend"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id int, text string")
    docs = documents(spark, ["Intro. " + item, item.replace("Alice", "Robert").replace("5", "12.5"), item.replace("Alice", "Robert", 1), None, ""])
    rows = decontaminate.contaminated(docs, items).collect()
    assert {r.doc_id: (r.item_id, r.changed) for r in rows} == {0: (1, False), 1: (1, True)}


def test_partly_held_questions_are_found(spark):
    item = (
        "Every morning the baker Alice fills 12 baskets with bread and takes them to the market, where the farmer Bruno buys 7 of them "
        "for his guests while the others are sold to people passing by, so how many baskets does Alice take home with 12 loaves each"
    )
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    words = item.split()
    cut = " ".join(words[:-5]) + " and nothing else was ever written about it by anyone"
    added = " ".join(words[:28] + ["hungry"] + words[28:]).replace("Alice", "Clara")
    mixed = " ".join(words[:28] + ["hungry"] + words[28:]).replace("Alice", "Clara", 1)
    rows = decontaminate.contaminated(documents(spark, [cut, added, mixed]), items).collect()
    assert {r.doc_id: r.changed for r in rows} == {0: False, 1: True}


def test_numbers_change_each_by_itself(spark):
    items = spark.createDataFrame([(1, "My aunt keeps 2 cats and 2 dogs in her house"), (2, "There were 3 red apples and 5 green pears left")], "item_id int, text string")
    docs = documents(spark, ["My aunt keeps 3 cats and 4 dogs in her house", "There were 4 red apples and 4 green pears left"])
    rows = decontaminate.contaminated(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in rows} == {(0, 1, True), (1, 2, True)}


def test_names_that_open_a_sentence_are_found(spark):
    item = "Alice has 3 apples. Bob has 4 apples. How many apples do they have together?"
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    asked = item.replace("Alice", "Carol").replace("Bob", "David").replace("3", "7")
    rows = decontaminate.contaminated(documents(spark, [asked, "Carol has 3 pens. How many pens are there in the house of her aunt?"]), items).collect()
    assert {(r.doc_id, r.changed) for r in rows} == {(0, True)}


def test_texts_full_of_numbers_match_by_their_values(spark):
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10_000)) for _ in range(2000)) for _ in range(4)]
    items = spark.createDataFrame([(1, " ".join(texts[2].split()[700:900]))], "item_id int, text string")
    assert [(r.doc_id, r.changed) for r in decontaminate.contaminated(documents(spark, texts), items).collect()] == [(2, False)]


def test_noise_and_other_languages_score_low(spark):
    known = ["the house and the dog are in the garden", "das haus und der hund sind in dem garten"]
    docs = spark.createDataFrame([(i, known[i % 2], "ende"[i % 2 * 2 :][:2]) for i in range(6)], "doc_id int, text string, lang string")
    rng = random.Random(2)
    noise = " ".join("".join(rng.choices("bcfjkpqvwxyz", k=6)) for _ in range(500))
    rows = language.identify(documents(spark, ["the dog and the garden " * 50, noise]), language.fit(docs)).orderBy("doc_id").collect()
    assert rows[0].score > 0.9 and rows[1].score < 0.3


def test_flow_fills_overlapping_sources_with_fewest_repeats():
    supply = {"a": (["x"], 10), "ab": (["x", "y"], 10), "b": (["y"], 1)}
    assert mixing.route(supply, {"x": 15, "y": 6}) == {"a": 10, "ab": 10, "b": 1}
    assert mixing.route(supply, {"x": 60, "y": 3}) == {"a": 30, "ab": 30, "b": 3}


def test_mix_meets_its_targets(spark):
    docs = documents(spark, ["a b c", None, "d e", "f"]).withColumn("sources", F.when(F.col("doc_id") < 3, F.array(F.lit("s"))))
    rows = mixing.mix(docs).collect()
    assert sum(r.taken for r in rows) == 6 and all(r.taken <= 3 * r.size for r in rows)


def test_languages_are_told_apart(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("the house and the dog", "en"), ("das haus und der hund", "de")] * 3)], "doc_id int, text string, lang string")
    model = language.fit(docs)
    rows = language.identify(documents(spark, ["the dog", "der hunde", None, "12 !"]), model).collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und"] and all(0 <= r.score <= 1 for r in rows)


def test_secrets_match_a_plain_search(spark):
    # The credentials are made up for the test.
    texts = ["é password=abcdefgh1 and token: short", "AKIA" + "B" * 16 + " " + "0123456789abcdef" * 2, None, "secret=token=abcdefgh", "password: token: abcdefgh12"]
    rows = secrets.scan_secrets(documents(spark, texts)).collect()
    rules = [r for r in secrets.RULES if r.kind in ("assign", "access", "hex")]
    for r in rows:
        text = texts[r.doc_id] or ""
        expected = sorted((m.start(), i, m.end()) for i, rule in enumerate(rules) for m in re.finditer(rule.pattern, text) if len(m.group(rule.group)) >= rule.shortest)
        assert [(s.start, s.place, s.end) for s in r.spans] == expected


def test_site_menus_are_dropped(spark):
    pages = [(i, f"http://a.example/{i}", f"<nav>Menu</nav><p>Page {i}</p>") for i in range(4)] + [(9, None, "<p>Menu</p>"), (10, "http://b.example/", None)]
    rows = site_lines.drop_site_lines(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"Page {i}" for i in range(4)} | {9: "Menu", 10: ""}


def test_license_notices_are_found_inside_texts(spark):
    long = licenses.NOTICES["MIT"]
    rows = licenses.find_notices(documents(spark, [" ".join(WORDS) + ". Released under the MIT License. End", long.replace("merge", "join"), None, "a license"])).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(0, "MIT (short)"), (1, "MIT")}


def test_tool_calls_are_linked_and_checked(spark):
    # The transcript is made up for the test.
    call = '{"tool_calls": [{"id": "%s", "name": "add", "arguments": %s, "after": %s}]}'
    said = [
        (1, 1, "assistant", call % ("a", '{"y": 2, "x": 1}', "null")), (1, 2, "tool", '{"tool_call_id": "a", "content": "3"}'),
        (1, 3, "assistant", call % ("b", '{"x": "1", "z": 0}', '["a"]')), (1, 4, "tool", '{"tool_call_id": "q", "content": "?"}'),
        (2, 1, "assistant", "plain text"), (2, 2, None, None),
    ]
    params = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, param string, type string, required boolean")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(spark.createDataFrame(said, "conv_id int, turn int, role string, text string"), params).collect()}
    assert {k: r.status for k, r in rows.items()} == {"a": "ok", "b": "invalid", "q": "orphan"}
    assert rows["b"].errors == ["missing y", "mistyped x", "unknown z"] and (rows["a"].level, rows["b"].level) == (0, 1)
    assert rows["a"].json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_identifiers_may_start_again_in_every_turn(spark):
    # The transcript is made up for the test.
    call = '{"tool_calls": [{"id": "call_0", "name": "f", "arguments": {}}, {"id": "call_1", "name": "f", "arguments": {}, "after": ["call_0"]}]}'
    answer = '{"tool_call_id": "call_%d", "content": "%s"}'
    said = [(1, 0, "tool", answer % (0, "early"))]
    for turn in (1, 4, 7):
        said += [(1, turn, "assistant", call), (1, turn + 1, "tool", answer % (0, f"a{turn}")), (1, turn + 2, "tool", answer % (1, f"b{turn}"))]
    params = spark.createDataFrame([("f", "x", "integer", False)], "name string, param string, type string, required boolean")
    rows = tool_calls.link_tool_calls(spark.createDataFrame(said[:-1], "conv_id int, turn int, role string, text string"), params).collect()
    linked = {(r.call_id, r.turn, r.result_turn, r.level) for r in rows}
    assert len(rows) == 7 and linked == {
        ("call_0", None, 0, None), ("call_0", 1, 2, 0), ("call_1", 1, 3, 1), ("call_0", 4, 5, 0), ("call_1", 4, 6, 1), ("call_0", 7, 8, 0), ("call_1", 7, None, 1)
    }


@pytest.mark.parametrize("operator", [exact_dedup.deduplicate, near_duplicates.near_duplicates, secrets.scan_secrets, licenses.find_notices])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
