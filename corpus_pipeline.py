"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before it kept and returns those
that it keeps itself; the last returns the mix. ``run`` writes every stage's
documents as a table in the shared checkpoint folder and goes on from there,
so a stage never repeats the work of an earlier one.

All stages accept NULLs in any column, empty texts, empty tables and further
columns, which are carried along. Rows that repeat an id share its outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontaminate, exact_dedup, language, mixing, near_duplicates
from fleetpulse.llm.storage import columns, new_name, read_documents, without, written

# Texts in a learned language score above 0.9, letter noise and other languages about 0.2.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in no known language: noise, or words unlike any of the labelled texts."""
    lang, score = new_name(docs, "found_lang"), new_name(docs, "found_score")
    named = language.identify(docs, language.fit(docs), lang_out=lang, score_out=score)
    return named.where((F.col(lang) != language.UNDETERMINED) & (F.col(score) >= LEAST_LANGUAGE_SCORE)).select(columns(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each text."""
    return without(docs, exact_dedup.deduplicate(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each near-duplicate class."""
    return without(docs, near_duplicates.near_duplicates(docs).where("doc_id != class_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return without(docs, decontaminate.contaminated(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with their words (``size``) and the words taken, repeats counted."""
    mixed = mixing.mix(docs.select("doc_id", "text", F.array("source").alias("sources")))
    amounts = mixed.where("taken > 0").groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    kept, mixed_id = docs.select(columns(docs, leave_out=("size", "taken"))), new_name(docs, "mixed_id")
    return kept.join(amounts.withColumnRenamed("doc_id", mixed_id), F.col("doc_id").eqNullSafe(F.col(mixed_id))).drop(mixed_id)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of all documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
