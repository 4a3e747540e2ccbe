"""Language identification: known words first, then shorter and shorter n-grams.

The model holds, for each language, the log frequency of its words and of the
character n-grams inside them. A known word is scored by its own frequencies.
An unseen word is scored by the longest n-grams of it that are known. The
model is fitted on a bounded number of labelled texts per language and is
small enough to be sent to every executor.

The score of a prediction is the language's probability times the familiarity
of the text: the mean over its words of 1 for a known word, and less the
shorter and rarer the known n-grams of an unseen one are. It does not grow
with the length of the text, so letter noise and languages that were not
learned score low however long they are.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import columns, read_documents

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
CACHED_WORDS = 1 << 15


class WordModel:
    """Log frequencies of words and n-grams, one value per language."""

    def __init__(self, counts: dict[str, dict[str, int]], longest: int = 5):
        self.languages = sorted(counts)
        self.longest = longest
        self.rows: list[np.ndarray] = []
        self.words = self._table(counts)
        self.grams = [self._table({lang: self._gram_counts(words, n) for lang, words in counts.items()}) for n in range(1, longest + 1)]
        self.logs = np.concatenate(self.rows) if counts else np.zeros((0, 0))
        self.rows = []
        self._unseen: dict[str, tuple[tuple[int, ...], float]] = {}

    @staticmethod
    def _gram_counts(words: dict[str, int], n: int) -> Counter:
        found: Counter = Counter()
        for word, times in words.items():
            padded = f" {word} "
            for i in range(len(padded) - n + 1):
                found[padded[i : i + n]] += times
        found.pop(" ", None)
        return found

    def _table(self, counts: dict[str, dict[str, int]]) -> dict[str, int]:
        """Row of each key in the matrix of log frequencies, which grows by the keys."""
        before = sum(map(len, self.rows))
        known = {key: before + i for i, key in enumerate(sorted({key for words in counts.values() for key in words}))}
        seen = np.full((len(known), len(self.languages)), 0.5)
        for i, lang in enumerate(self.languages):
            for key, times in counts[lang].items():
                seen[known[key] - before, i] += times
        self.rows.append(np.log(seen / seen.sum(axis=0)))
        return known

    def _back_off(self, word: str) -> tuple[tuple[int, ...], float]:
        """Rows of the longest known n-grams of an unseen word, none if no part of it is known, and its familiarity."""
        padded = f" {word} "
        for n in range(min(self.longest, len(padded)), 0, -1):
            table, places = self.grams[n - 1], len(padded) - n + 1
            if known := tuple(table[g] for i in range(places) if (g := padded[i : i + n]) in table):
                return known, n / (self.longest + 1) * len(known) / places
        return (), 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language, and its probability given equal priors times the familiarity of the text."""
        found = Counter(WORD.findall((text or "").lower()))
        if not self.languages or not any(map(str.isalpha, "".join(found))):
            return UNDETERMINED, 0.0
        rows, weights, familiar = [], [], 0.0
        for word, times in found.items():
            if (row := self.words.get(word)) is not None:
                rows.append(row)
                weights.append(times)
                familiar += times
                continue
            if (seen := self._unseen.get(word)) is None:
                if len(self._unseen) >= CACHED_WORDS:
                    self._unseen.clear()
                seen = self._unseen[word] = self._back_off(word)
            parts, known = seen
            familiar += times * known
            rows += parts
            weights += [times / len(parts)] * len(parts) if parts else []
        likely = np.array(weights, np.float64) @ self.logs[np.array(rows, np.int64)]
        chance = np.exp(likely - likely.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum()) * familiar / found.total()


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 1000) -> WordModel:
    """Count words in about ``docs_per_language`` different labelled texts of each language, or all if there are fewer.

    Texts are drawn by a hash of their content, so reruns agree, and copies
    of a text count once. Rows without text or language are not used.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    n_texts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("n")).collect()}
    if not n_texts:
        return WordModel({})
    share = F.create_map(*[F.lit(x) for lang, n in n_texts.items() for x in (lang, min(1.0, docs_per_language / n))])
    drawn = labelled.where(F.xxhash64("text") / 2.0**64 + 0.5 <= share[F.col("lang")]).distinct()
    counts = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word")).groupBy("lang", "word").count()
    words: dict[str, dict[str, int]] = defaultdict(dict)
    for r in counts.collect():
        words[r.lang][r.word] = r["count"]
    return WordModel(words)


def identify(docs: DataFrame, model: WordModel, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score from 0 to 1.

    A text that is NULL or has no letter gets ``und`` and 0. Columns of the
    input named like the two new ones are replaced. Whole texts are read.
    """
    kept = docs.select(columns(docs, leave_out=(lang_out, score_out)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in batches:
            found = [scorer.predict(t.as_py()) for t in batch.column(text_col)]
            columns = [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, lang_out, score_out])

    schema = kept.withColumns({lang_out: F.lit(""), score_out: F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id"):
    """Documents kept from training: the CRC-32 of the id as text is a multiple of 5."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def document_languages_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = read_documents(spark, data_dir)
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
