"""Mixing overlapping sources to target weights by min-cost flow.

Documents are grouped by the set of sources they belong to. Each group is a
supply of words that can be used up to ``repeats`` times, every further pass
costing more than the one before, and each source is a demand. The cheapest
flow that fills the demands tells how many words of each group the mix takes.
Only these group totals reach the driver; documents are then chosen in a
seeded order by distributed running sums.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_documents

ROWS_PER_BUCKET = 10_000


def word_count(text) -> F.Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def weighted_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), repeats: int = 3) -> dict[str | None, float]:
    """Share all words among the sources by weight.

    Sources in code point order, NULL last, take the weights in turn. A
    target stops at ``repeats`` times its source's size, and what is over is
    shared again among the others until none is above its limit.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values())), order, {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > repeats * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def route(supply: dict[str, tuple[Iterable, int]], demand: dict, repeats: int = 3) -> dict[str, int]:
    """Words to take from each group so that the demands are met at least cost.

    ``supply`` maps a group to its sources and its words. The costs are
    convex and lie on the groups alone, so the cheapest flow is found by
    filling what first passes can reach, then adding second passes, and so
    on; within a pass, augmenting paths may reroute earlier flow.
    """
    left = {s: int(q) for s, q in demand.items()}
    flow: dict[tuple, int] = defaultdict(int)
    groups_of = defaultdict(list)
    for group, (sources, _) in supply.items():
        for s in sources:
            groups_of[s].append(group)
    taken = dict.fromkeys(supply, 0)
    for _ in range(repeats):
        for start, (_, words) in supply.items():
            spare = words
            while spare:
                came, queue, end = {("group", start): None}, deque([("group", start)]), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "source" and left[node]:
                        end = at
                        break
                    steps = supply[node][0] if kind == "group" else (g for g in groups_of[node] if flow[g, node])
                    for step in steps:
                        nxt = ("source" if kind == "group" else "group", step)
                        if nxt not in came:
                            came[nxt] = at
                            queue.append(nxt)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[path[i + 1][1], path[i][1]] for i in range(1, len(path) - 1, 2)]
                amount = min([spare, left[end[1]], *back])
                for i in range(len(path) - 1):
                    (kind, a), (_, b) = path[i], path[i + 1]
                    flow[(a, b) if kind == "group" else (b, a)] += amount if kind == "group" else -amount
                left[end[1]] -= amount
                taken[start] += amount
                spare -= amount
    return taken


def select_documents(docs: DataFrame, taken: dict[str, int], totals: dict[str, int], n_rows: int, seed: int = 0) -> DataFrame:
    """Add ``taken`` to ``doc_id, pattern, size``: words the mix takes of each document.

    Whole passes over a group take every document; the rest is taken in a
    seeded order, the last document in part, so that the group gives exactly
    its words. The order is cut into hash ranges that grow in number with the
    rows, so no task sorts a whole group.
    """
    spark = docs.sparkSession
    n_buckets = max(1, -(-n_rows // ROWS_PER_BUCKET))
    plan = spark.createDataFrame(
        [(p, taken[p] // w if w else 0, taken[p] % w if w else 0) for p, w in totals.items()],
        "pattern string, passes bigint, rest bigint",
    )
    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = docs.withColumn("place", order).withColumn("bucket", F.floor((F.col("place") / 2.0**64 + 0.5) * n_buckets))
    before = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        dealt.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
        .select("pattern", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("words_before"))
        .join(plan, "pattern")
    )
    inside = Window.partitionBy("pattern", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    running = F.coalesce(F.sum("size").over(inside), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("words_before") - F.col("running")))
    return (
        dealt.withColumn("running", running)
        .join(ranges, ["pattern", "bucket"])
        .withColumn("taken", F.col("passes") * F.col("size") + part)
        .drop("place", "bucket", "words_before", "running", "passes", "rest")
    )


def mix(docs: DataFrame, sources_col: str = "sources", id_col: str = "doc_id", text_col: str = "text",
        weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 0) -> DataFrame:
    """Per document ``doc_id, sources, size, taken`` and its sources' ``source_sizes`` and ``targets``.

    ``sources_col`` is an array: a document may belong to several sources,
    whose sizes all count it. NULL is a source of its own, as is an array
    with no element. NULL texts have size 0 and are never taken. Rows that
    repeat an id are separate documents with equal places in the order. An
    empty table gives no rows. The driver holds one row per set of sources.
    """
    spark = docs.sparkSession
    sources = F.array_sort(F.array_distinct(F.col(sources_col)))
    sources = F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    sized = (
        docs.select(F.col(id_col).alias("doc_id"), sources.alias("sources"), word_count(F.col(text_col)).alias("size"))
        .withColumn("pattern", F.to_json("sources"))
        .checkpoint()
    )
    groups = sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    sizes: dict[str | None, int] = defaultdict(int)
    for g in groups:
        for s in g.sources:
            sizes[s] += g.words
    total = sum(g.words for g in groups)
    shares = weighted_targets(sizes, weights, repeats)
    scale = total / (sum(sizes.values()) or 1)
    targets = {s: t * scale for s, t in shares.items()}
    totals = {g.pattern: g.words for g in groups}
    taken = route({g.pattern: (g.sources, g.words) for g in groups}, {s: round(t) for s, t in targets.items()}, repeats)
    facts = spark.createDataFrame(
        [(g.pattern, [sizes[s] for s in g.sources], [targets[s] for s in g.sources]) for g in groups],
        "pattern string, source_sizes array<bigint>, targets array<double>",
    )
    return select_documents(sized, taken, totals, sum(g.n for g in groups), seed).join(facts, "pattern").drop("pattern")


def source_mix_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes of every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", F.array("source").alias("sources"))
    return mix(docs).select(
        "doc_id", "size", F.element_at("source_sizes", 1).alias("source_size"), F.element_at("targets", 1).alias("target"), "taken"
    )
