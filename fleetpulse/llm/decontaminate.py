"""Benchmark decontamination by canonical templates.

Numbers, names and units become typed placeholders, so a question asked again
with other values has the same template. Five-word windows of the templates
are hash-joined between documents and benchmark items. A window of nothing but
placeholders says nothing, so it is matched by its values as written. Where an item has
names, they must be replaced consistently: the same name by the same name
everywhere, and different names by different ones. Numbers and units change
each by itself. Only places in
matched windows are compared. Where words were added or left out, the parts of
the item are read together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_documents, written

WINDOW_WORDS = 5
# Units of measure and currency that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi miles inches feet metres meters kilometres kilometers g kg mg lb lbs oz grams kilograms pounds tons "
    "ml l litres liters gallons s sec seconds min minutes h hours days weeks months years mph kmh percent dollars cents euros usd eur gbp"
).split()
PLACEHOLDERS = ("_unit_", "_num_", "_name_")
# Common words that often start a sentence and so are no names, in English, German, French and Spanish.
OPENERS = (
    "A After All An And Any Are As At Because Before Both But By Can Did Do Does Each Every For From Given Had Has Have He Her His How I If In Is It Its "
    "Let My No Not Of On One Or Our She So Some Suppose That The Their Then There These They This Those To Under Was We Were What When Where Which While Who "
    "Why Will With You Your Aber Am Auf Aus Bei Da Das Dass Dem Den Der Die Ein Eine Er Es Für Ich Ihr Im Ist Mit Nach Und Von Wann Warum Was Wenn Wer Wie Wir "
    "Wo Zu Au Aux Avec Ce Ces Combien Dans De Des Du Elle En Est Et Il Ils Je La Le Les Nous Où Par Pour Quand Que Qui Si Sur Un Une Vous Con Cuando El Ella "
    "Ellos Las Los Para Pero Por Se Su Una Y"
).split()
_UNIT = "(?:" + "|".join(sorted(UNITS, key=len, reverse=True)) + r")\b"


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}_]+"), F.lit(0))


def _separated(text: Column) -> Column:
    """Text in which each number and each unit is one word of its own."""
    whole = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\d)[.,](?=\d)", "_")
    return F.regexp_replace(whole, rf"(?<=\d)(?={_UNIT})", " ")


def values(text: Column) -> Column:
    """Words as written, place by place with ``template``."""
    return _tokens(_separated(text))


def template(text: Column) -> Column:
    """Words in lower case, with placeholders for units, numbers and names.

    A name is any capitalised word but those that commonly open a sentence.
    """
    text = F.regexp_replace(_separated(text), rf"(?<=\d ){_UNIT}", "_unit_")
    text = F.regexp_replace(text, r"\b\d[\d_]*\b", "_num_")
    text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}_])(?!(?:{'|'.join(OPENERS)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}+", "_name_")
    return _tokens(F.lower(text))


def _windows(words: str, written_as: str) -> Column:
    """Hash of every window of a template, or of its values if it has placeholders only."""
    starts = F.when(F.size(words) >= WINDOW_WORDS, F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1))).otherwise(F.array().cast("array<int>"))

    def hashed(i: Column) -> Column:
        window = F.slice(words, i, WINDOW_WORDS)
        return F.when(F.forall(window, lambda w: w.isin(*PLACEHOLDERS)), F.xxhash64(F.slice(written_as, i, WINDOW_WORDS))).otherwise(F.xxhash64(window))

    return F.transform(starts, hashed)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", coverage: float = 0.8) -> DataFrame:
    """``doc_id, item_id, covered, n_slots, changed`` for each benchmark item found in a document.

    ``covered`` is the share of the item's different windows that the document holds,
    at least ``coverage``. ``changed`` tells that values were replaced. Items
    under five words are too short to tell from chance and are not searched.
    NULL texts hold nothing, and rows with a NULL id are not reported. Rows
    that repeat an id are searched as one document. An empty table on either
    side gives no rows; other columns are not read.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
    items = items.withColumn("words", template(F.col("item_text"))).where(F.size("words") >= WINDOW_WORDS)
    slots = F.filter(
        F.transform(F.arrays_zip(F.col("words").alias("kind"), values(F.col("item_text")).alias("value")), lambda x, i: F.struct(i.alias("at"), x.kind.alias("kind"), x.value.alias("value"))),
        lambda s: s.kind.isin(*PLACEHOLDERS),
    )
    hashed = items.withColumn("values", values(F.col("item_text"))).select("item_id", F.posexplode(_windows("words", "values")).alias("item_at", "window"))
    hashed = written(hashed.groupBy("item_id", "window").agg(F.min("item_at").alias("item_at")), "benchmark-windows")
    sizes = hashed.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    seen = texts.select("doc_id", template(F.col("text")).alias("words"), values(F.col("text")).alias("values"))
    seen = seen.select("doc_id", F.posexplode(_windows("words", "values")).alias("at", "window"))
    hits = written(seen.join(hashed, "window").select("doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift")), "benchmark-hits")
    found = hits.groupBy("doc_id", "item_id").agg(F.countDistinct("item_at").alias("n")).join(sizes, "item_id")
    found = found.withColumn("covered", F.col("n") / F.col("n_windows")).where(F.col("covered") >= coverage)

    with_slots = items.select("item_id", F.explode(slots).alias("slot"))
    placed = hits.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("item_at").alias("windows"))
    placed = placed.join(found.select("doc_id", "item_id", "n_windows"), ["doc_id", "item_id"]).join(with_slots, "item_id")
    matched = F.arrays_overlap("windows", F.sequence(F.col("slot.at") - (WINDOW_WORDS - 1), F.col("slot.at")))
    whole = F.size("windows") >= coverage * F.col("n_windows")
    placed = placed.select("doc_id", "item_id", "shift", "slot", F.size("windows").alias("held"), whole.alias("whole"), matched.alias("matched"))
    placed = written(placed, "benchmark-slots")
    needed = written(placed.select("doc_id").distinct(), "benchmark-slot-documents")
    words = texts.join(needed, "doc_id", "left_semi").select("doc_id", values(F.col("text")).alias("words"))
    here = F.when(F.col("matched"), F.struct("shift", F.get("words", F.col("slot.at") + F.col("shift")).alias("value")))
    filled = placed.join(words, "doc_id").select("doc_id", "item_id", "shift", "held", "whole", "slot", here.alias("here"))
    # A shift that does not hold enough by itself takes its other slots from the nearest shift that matches them.
    same_slot = Window.partitionBy("doc_id", "item_id", "slot.at").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("below", F.last("here", ignorenulls=True).over(same_slot.orderBy("shift")))
    filled = filled.withColumn("above", F.last("here", ignorenulls=True).over(same_slot.orderBy(F.desc("shift"))))
    below_is_nearer = F.col("above").isNull() | (F.col("shift") - F.col("below.shift") <= F.col("above.shift") - F.col("shift"))
    new_value = F.when(F.col("whole"), F.col("here.value")).when(below_is_nearer, F.col("below.value")).otherwise(F.col("above.value"))
    filled = filled.select("doc_id", "item_id", "shift", "held", F.col("slot.kind").alias("kind"), F.col("slot.value").alias("old"), new_value.alias("new")).where("new IS NOT NULL")
    old_name, new_name = (F.when(F.col("kind") == "_name_", F.col(c)) for c in ("old", "new"))
    by_place = filled.groupBy("doc_id", "item_id", "shift").agg(
        F.max("held").alias("held"), F.count("*").alias("n_slots"), F.countDistinct(old_name, new_name).alias("n_pairs"),
        F.countDistinct(old_name).alias("n_old"), F.countDistinct(new_name).alias("n_new"), F.max(F.col("old") != F.col("new")).alias("changed"),
    )
    consistent = (F.col("n_pairs") == F.col("n_old")) & (F.col("n_pairs") == F.col("n_new"))
    best = by_place.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct(consistent.alias("consistent"), "n_slots", "changed"), F.struct(consistent, "held", "shift")).alias("best")
    )
    return found.join(best, ["doc_id", "item_id"], "left").where("best IS NULL OR best.consistent").select(
        "doc_id", "item_id", "covered", F.coalesce("best.n_slots", F.lit(0)).alias("n_slots"), F.coalesce("best.changed", F.lit(False)).alias("changed")
    )


def benchmark_leaks_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, asked as they are or with other values."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return contaminated(read_documents(spark, data_dir), benchmark)
