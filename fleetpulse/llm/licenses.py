"""Licence notices in documents, retrieved with MinHash bands over text windows.

Notices and documents are cut into shingles of five words. Windows lie over a
document's shingles, each overlapping the next by half and at most four times
as long as the notices it is meant for, so a whole notice stands in some
window and makes up a quarter of it or more. With ``BANDS`` one-row bands, a
window that holds four fifths of a notice shares a band with it in 999 of
1,000 cases. Retrieved notices are then checked by exact containment.

A window without any shingle of a notice cannot share a band with one, so
MinHash runs only where a document holds at least one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.license_notices import NOTICES
from fleetpulse.llm.storage import read_documents, written
from fleetpulse.llm.windows import window_hashes

SHINGLE_WORDS = 5
BANDS = 36


def _worded(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``words``, a column of their own so that they are cut once a text."""
    return texts.withColumn("words", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).drop("text")


def _shingles() -> Column:
    return window_hashes(F.col("words"), SHINGLE_WORDS)


def _bands(shingles: str) -> Column:
    """Smallest shingle under each hash function, as ``band, low``."""
    lows = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, k))))
    return F.posexplode(lows).alias("band", "low")


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text", containment: float = 0.8) -> DataFrame:
    """``doc_id, license, contained, at_word`` for each notice found in a document.

    ``contained`` is the share of the notice's shingles in the best window,
    at least ``containment``, and ``at_word`` the first word of that window.
    Notices under five words are not searched. NULL texts hold none, and rows
    with a NULL id are not reported. Rows that repeat an id are searched as
    one document. An empty table gives no rows; other columns are not read.
    """
    known = docs.sparkSession.createDataFrame(list(notices.items()), "license string, text string")
    known = _worded(known).select("license", F.array_distinct(_shingles()).alias("wanted"))
    known = written(known, "notices").where(F.size("wanted") > 0)
    known = known.withColumn("half", F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted")))).cast("int"))
    single = known.select("half", F.explode("wanted").alias("shingle")).groupBy("shingle").agg(F.collect_set("half").alias("halves"))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    seen = _worded(texts).select("doc_id", F.explode(_shingles()).alias("shingle"))
    holding = written(seen.join(F.broadcast(single), "shingle", "left_semi").select("doc_id").distinct(), "notice-candidates")
    shingled = written(_worded(texts.join(holding, "doc_id", "left_semi")).select("doc_id", _shingles().alias("shingles")), "notice-shingles")
    hits = shingled.select("doc_id", "shingles", F.posexplode("shingles").alias("at", "shingle")).join(F.broadcast(single), "shingle")
    near = hits.select("doc_id", "shingles", "at", F.explode("halves").alias("half"))
    near = near.withColumn("place", F.explode(F.array(F.floor(F.col("at") / F.col("half")), F.floor(F.col("at") / F.col("half")) - 1))).where("place >= 0 OR at < half")
    near = near.withColumn("start", F.greatest("place", F.lit(0)) * F.col("half"))
    windows = near.groupBy("doc_id", "half", "start").agg(
        F.first(F.slice("shingles", (F.col("start") + 1).cast("int"), F.col("half") * 2)).alias("window")
    )
    banded = written(windows, "notice-windows").select("doc_id", "half", "start", "window", _bands("window"))
    retrieved = banded.join(F.broadcast(known.select("license", "half", "wanted", _bands("wanted"))), ["half", "band", "low"])
    checked = retrieved.withColumn("contained", F.size(F.array_intersect("wanted", "window")) / F.size("wanted")).where(F.col("contained") >= containment)
    best = F.max(F.struct("contained", (-F.col("start")).alias("before"))).alias("best")
    return checked.groupBy("doc_id", "license").agg(best).select("doc_id", "license", "best.contained", (-F.col("best.before")).alias("at_word"))


def document_licenses_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_documents(spark, data_dir))
