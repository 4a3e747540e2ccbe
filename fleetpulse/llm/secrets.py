"""Secret scanning with a trigram index in front of the regular expressions.

Each rule's expression gives a Boolean trigram query: alternatives of
trigrams that every match must contain. Postings of those trigrams are
intersected per document, and only the documents that satisfy a rule's query
are searched with its expression. A rule without mandatory trigrams searches
every document.
"""

from __future__ import annotations

from re import _constants as code
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_documents, written


class Rule(NamedTuple):
    """``group`` of a match must have ``shortest`` characters; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int
    shortest: int


ASSIGN = Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", 0, 16)
HEX = Rule("hex", r"[0-9a-f]{32,}", 0, 32)
RULES = (
    ASSIGN,
    ACCESS,
    HEX,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]+", 0, 39),
)
MOST_ALTERNATIVES = 64


def _literals(parsed, runs: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """Extend alternatives of literal runs by a parsed expression; the last run of each is still open."""
    for kind, value in parsed:
        if kind is code.LITERAL:
            choices = [(chr(value).lower(),)]
        elif kind is code.SUBPATTERN:
            choices = _literals(value[3], [("",)])
        elif kind is code.BRANCH:
            choices = [run for branch in value[1] for run in _literals(branch, [("",)])]
        elif kind is code.IN and len(value) <= 8 and all(k is code.LITERAL for k, _ in value):
            choices = [(chr(v).lower(),) for _, v in value]
        else:
            choices = [("", "")]
        if len(choices) * len(runs) > MOST_ALTERNATIVES:
            choices = [("", "")]
        runs = [(*run[:-1], run[-1] + new[0], *new[1:]) for run in runs for new in choices]
    return runs


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match holds in full.

    Empty if some match may have no mandatory trigram.
    """
    clauses = {frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)) for runs in _literals(parser.parse(pattern), [("",)])}
    return [] if frozenset() in clauses else sorted(clauses, key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, kinds``: rules whose trigram query a document satisfies."""
    terms = [(t, r.kind, i, len(clause)) for r in rules for i, clause in enumerate(trigram_query(r.pattern)) for t in clause]
    query = texts.sparkSession.createDataFrame(terms, "trigram string, kind string, clause int, n_terms int")
    lowered = texts.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in sorted({t[0] for t in terms})])
    postings = lowered.select("doc_id", F.explode(F.array_compact(present)).alias("trigram"))
    met = postings.join(F.broadcast(query), "trigram").groupBy("doc_id", "kind", "clause").agg(F.size(F.collect_set("trigram")).alias("n"), F.max("n_terms").alias("n_terms"))
    return met.where("n = n_terms").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans of the leftmost non-overlapping matches, as ``start, place, kind, end`` in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.gap)
        end = start + F.length(part.match)
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long_enough = F.length(part.value) >= rule.shortest
        return F.struct(F.coalesce(end, start).alias("at"), F.when(long_enough, F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"))

    empty = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state.spans)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` per row: matches of all rules by start, then in the order of the rules.

    A NULL text counts as empty. Each row is searched by itself, also if ids
    repeat or are NULL. An empty table gives no rows; other columns are not
    read.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = written(candidates(texts, rules), "secret-candidates").withColumnRenamed("doc_id", "found_id")
    both = texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    lists = []
    for place, rule in enumerate(rules):
        wanted = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.col("text").rlike(rule.pattern)
        lists.append(F.when(wanted, _spans(F.col("text"), rule, place)).otherwise(none))
    return both.select("doc_id", F.array_sort(F.concat(*lists)).alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")


def document_secrets_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    base = (ASSIGN.kind, ACCESS.kind, HEX.kind)
    found = scan_secrets(read_documents(spark, data_dir))
    listed = F.sha2(_listed(F.filter("spans", lambda s: s.kind.isin(*base))), 256).alias("base_sha256")
    return found.select("doc_id", *[_count("spans", kind) for kind in base], listed, _listed(F.col("spans")).alias("spans"))
