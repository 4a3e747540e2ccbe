"""Grouping of spelling variants: words one edit apart, led by the common form.

The vocabulary is searched with FM-indexes. Of two words one edit apart, the
first or the last half of the one stands unchanged in the other. A search
therefore starts at one end of a word, matches that half exactly, and extends
across the other half allowing one error. The end comes from the delimiter
between the words: one index holds them as written, to start from their last
letter, and one holds them reversed, to start from their first. Every step
narrows an interval of suffix ranks; it ends when only the word itself is left.

Words are dealt to indexes by the half that must match, so a search meets all
of its candidates in one index. The number of indexes grows with the
vocabulary. A half shared by very many words is split over several indexes,
and its words are searched in each of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import written

SHORTEST = 6
WORDS_PER_INDEX = 1 << 14
FOUND_SCHEMA = "word string, n_near bigint, form string, form_n bigint"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, word`` for every run of at least ``shortest`` Latin letters, A to Z in lower case.

    A NULL text has no words. Letters are A to Z and U+00C0 to U+00FF.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))
    plain = F.when(F.col("word").rlike("[\\u00C0-\\u00DE]"), F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return rows.select("doc_id", plain.otherwise(F.lower("word")).alias("word"))


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, each followed by a delimiter (0), and where each word begins."""
    text = np.frombuffer("".join(word + "\0" for word in words).encode("utf-32-le"), "<u4").astype(np.int64)
    return text, np.concatenate([[0], np.flatnonzero(text == 0)[:-1] + 1]) if words else np.zeros(0, np.int64)


class WordIndex:
    """FM-index over the letters of distinct words in ascending order."""

    def __init__(self, words: list[str]):
        text, self.starts = letters_of(words)
        self.n_words, self.width = len(words), len(text) + 1
        self.letters = np.unique(text[text > 0])
        # Delimiters are ranked by the word that follows them, so no two suffixes are equal.
        rank = np.searchsorted(self.letters, text) + len(words)
        rank[text == 0] = (np.arange(len(words)) + 1) % max(len(words), 1)
        step, longest = 1, np.diff(self.starts, append=len(text)).max(initial=0)
        while step < longest:
            pair = rank * (len(text) + len(self.letters)) + np.roll(rank, -step)
            order = np.argsort(pair)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) > 0)
            step *= 2
        self.suffixes = np.argsort(rank)
        # Sorted by letter and then by rank, so the place of a letter and a rank in
        # this list is the rank that the suffix has with the letter put before it.
        self.preceding = np.sort(text[self.suffixes - 1] * self.width + np.arange(len(text)))

    def extend(self, matches: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Put a letter before each match; matches are columns of a word's number and an interval of ranks."""
        asked, low, high = matches
        low, high = np.searchsorted(self.preceding, letters * self.width + np.stack([low, high]))
        return np.stack([asked, low, high])

    def words_at(self, ranks: np.ndarray) -> np.ndarray:
        """Numbers of the words that follow the delimiters of these ranks."""
        return np.searchsorted(self.starts, (self.suffixes[ranks] + 1) % (self.width - 1))


def one_edit_apart(asked: list[str], index: WordIndex, is_held: np.ndarray) -> np.ndarray:
    """Columns of an asked and an indexed word whose last half is the same and that are one edit apart.

    The half has as many letters as the asked word has pairs of letters.
    ``is_held`` says which of the asked words are in the index themselves.
    """
    text, starts = letters_of(asked)
    sizes = np.diff(starts, append=len(text)) - 1
    found = [np.zeros((2, 0), np.int64)]
    same = np.stack([np.arange(len(asked)), np.zeros(len(asked), np.int64), np.full(len(asked), index.n_words)])
    changed = same[:, :0]
    for done in range(int(sizes.max(initial=0)) + 1):
        # An interval that holds the asked word alone leads to no other.
        same = same[:, same[2] - same[1] > is_held[same[0]]]
        free = same[:, done >= sizes[same[0]] // 2]
        letters = np.tile(index.letters, free.shape[1])
        longer = index.extend(np.repeat(free, len(index.letters), axis=1), letters)
        some = longer[1] < longer[2]
        longer, letters = longer[:, some], letters[some]
        changed = np.concatenate([changed, longer], axis=1)

        ended = sizes[changed[0]] == done
        whole = index.extend(changed[:, ended], np.int64(0))
        whole = whole[:, whole[1] < whole[2]]
        found.append(np.stack([whole[0], index.words_at(whole[1])]))

        same, free, changed = (m[:, sizes[m[0]] > done] for m in (same, free, changed))
        letters, longer = letters[sizes[longer[0]] > done], longer[:, sizes[longer[0]] > done]
        at = starts + sizes - 1 - done
        replaced = longer[:, letters != text[at[longer[0]]]]
        changed = np.concatenate([index.extend(changed, text[at[changed[0]]]), replaced, free], axis=1)
        changed = changed[:, changed[1] < changed[2]]
        same = index.extend(same, text[at[same[0]]])
    return np.unique(np.concatenate(found, axis=1), axis=1)


def _search(table: pa.Table) -> pa.Table:
    """Near words of the asked words of one index: their number, and the most frequent of them."""
    from_start = table["from_start"][0].as_py()
    rows = {}
    for word, n, asks, holds in zip(*(table[c].to_pylist() for c in ("word", "n", "asks", "holds"))):
        _, asked, held = rows.get(word, (n, False, False))
        rows[word] = n, asked or asks, held or holds
    turned = {word[::-1] if from_start else word: word for word in rows}
    held = sorted(t for t, word in turned.items() if rows[word][2])
    asked = [t for t, word in turned.items() if rows[word][1]]
    pairs = one_edit_apart(asked, WordIndex(held), np.array([rows[turned[t]][2] for t in asked], np.int64))
    near = {}
    for a, b in pairs.T.tolist():
        word, other = turned[asked[a]], turned[held[b]]
        half = len(word) // 2
        # A pair that also shares its first half is counted from the start only.
        if from_start or word[:half] != other[:half]:
            count, best = near.get(word, (0, (0, "")))
            near[word] = count + 1, min(best, (-rows[other][0], other))
    return pa.table(
        {
            "word": pa.array(near, pa.string()),
            "n_near": pa.array([count for count, _ in near.values()], pa.int64()),
            "form": pa.array([form for _, (_, form) in near.values()], pa.string()),
            "form_n": pa.array([-n for _, (n, _) in near.values()], pa.int64()),
        }
    )


def _places(word: Column, shortest: int) -> Column:
    """Where a word is asked for and held: by its first and last half, and by those of words a letter shorter or longer."""
    half = F.floor(F.length(word) / 2).cast("int")
    other = F.when(F.length(word) % 2 == 0, half - 1).otherwise(half + 1)
    places = [
        F.struct(F.lit(start).alias("from_start"), (F.left if start else F.right)(word, n).alias("half"), F.lit(asks).alias("asks"))
        for start in (True, False)
        for n, asks in ((half, True), (other, False))
    ]
    return F.filter(F.array(*places), lambda p: F.length(p["half"]) >= shortest // 2)


def near_words(words: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, n_near, form, form_n`` of the distinct ``word, n`` that have a word one edit away.

    ``n_near`` counts those words, ``form`` is the one with the largest ``n``,
    the smallest in code-point order among equals. All words must have
    ``shortest`` letters or more.
    """
    placed = words.select("word", "n", F.inline(_places(F.col("word"), shortest)))
    crowds = placed.groupBy("from_start", "half").count().where(F.col("count") > WORDS_PER_INDEX)
    n_indexes = words.count() // WORDS_PER_INDEX + 1
    placed = placed.join(written(crowds, "crowded-halves"), ["from_start", "half"], "left")
    blocks = F.coalesce(F.ceil(F.col("count") / WORDS_PER_INDEX), F.lit(1))
    own = F.pmod(F.xxhash64("word"), blocks)
    copies = placed.withColumn("own", own).withColumn("block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(F.array("own"))))
    indexed = copies.select(
        "word", "n", "asks", (F.col("own") == F.col("block")).alias("holds"), "from_start",
        F.when(F.col("count").isNull(), F.pmod(F.xxhash64("half"), F.lit(n_indexes))).otherwise(F.col("block")).alias("part"),
        F.when(F.col("count").isNotNull(), F.col("half")).alias("crowd"),
    )
    found = indexed.groupBy("from_start", "part", "crowd").applyInArrow(_search, FOUND_SCHEMA)
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def follow_forms(forms: DataFrame, n_steps: int) -> DataFrame:
    """``word, root``: the last word reached from each ``word, form`` in at most ``n_steps`` steps."""
    roots = written(forms.toDF("word", "root"), "forms")
    for _ in range(max(n_steps - 1, 0).bit_length()):
        further = roots.toDF("root", "next")
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")
    return roots


def spelling_variants(words: DataFrame, at_least: int = 5, lead: int = 5, shortest: int = SHORTEST) -> DataFrame:
    """One row per distinct ``word`` with ``shortest`` letters that occurs ``at_least`` times.

    Returns ``word, form, root, n, n_near, form_n``. Words are near if they
    differ by one inserted, deleted or replaced character. ``form`` is the
    most frequent near word if it occurs at least ``lead`` times as often,
    else NULL; ``root`` is the word reached by following forms to the last.

    Every row of ``words`` is one occurrence. NULL words are ignored, other
    columns are not read, and an empty table gives no rows.
    """
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= at_least)
    counts = written(counts, "vocabulary")
    near = written(near_words(counts, shortest), "near-words")
    forms = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(F.col("form_n") >= lead * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")]
    )
    # Each form occurs ``lead`` times as often as the word before it, which bounds the steps.
    most = counts.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(forms.where("form IS NOT NULL").select("word", "form"), math.ceil(math.log(most, lead)))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
