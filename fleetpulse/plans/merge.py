"""Keeping the two reports current as rows arrive in batches.

Three kinds of table, all append-only (see :mod:`fleetpulse.sources.parts`):

- ``totals``: each batch's rows in an additive form. For the CPU and memory
  report these are counts and sums per exact clock time and server (sums of
  32-bit floats are exact in double precision), for the network and disk
  report maxima and counts per server window.
- ``report``: the report rows that each batch inserted, updated or deleted.
  The newest row of a server window is the one that counts.
- ``changes``: the same rows without their values, kept as a log.

A batch reads only the hours that its windows lie in, and recomputes only the
windows that its own rows fall into, and those that enter the report with them:
windows of a longer grid, or former warm-up windows. Everything becomes visible
at once, when the new version is committed; a batch that died before that is
simply run again, and a batch that was committed is skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.clock import clock_label, lenient_clock_seconds, strict_clock_seconds
from fleetpulse.functions.ids import normalize_server_id
from fleetpulse.functions.numbers import measure_value, to_float32
from fleetpulse.operators.ranking import first_of_each
from fleetpulse.operators.sizing import deal_out, partitions_for
from fleetpulse.operators.windows import WINDOW_SIZE, WINDOW_SLIDE, assign_windows
from fleetpulse.plans.cpu_mem import CPU_MEM_ALERTS_SQL, cells_from_pairs, cells_to_report, pairs_from_state, side_totals
from fleetpulse.plans.cpu_mem import REPORT_COLUMNS as CPU_MEM_COLUMNS
from fleetpulse.plans.net_disk import NET_DISK_ALERTS_UNCAPPED_SQL, WARMUP_WINDOWS, label_stats
from fleetpulse.plans.net_disk import REPORT_COLUMNS as NET_DISK_COLUMNS
from fleetpulse.session import run_folder
from fleetpulse.sources.parts import Version, commit, current_version, latest_rows, merge_parts, read_parts, staged, write_part
from fleetpulse.sources.tables import read_table

REPORT_KEY = ["server_id", "window_start"]
CELL = ["server_id", "window_start_sec"]
PAIR_KEY = ["t", "server_id"]
NOON = 12 * 3600


def _hour(seconds: str) -> Column:
    return F.floor(F.col(seconds) / 3600).cast("int").alias("hour")


def _in_hours(rows: DataFrame, cells: DataFrame, after: int = 0) -> DataFrame:
    """Rows of the hours that the cells start in, and of those up to ``after`` seconds later."""
    hours = cells.select(F.explode(F.array(_hour("window_start_sec"), F.floor((F.col("window_start_sec") + after) / 3600).cast("int")))).distinct()
    return rows.where(F.col("hour").isin([row[0] for row in hours.collect()]))


def _merged(rows: DataFrame, key: list[str], n_rows: int | None = None) -> DataFrame:
    """Totals of equal keys put together: ``max_`` columns by their maximum, others by their sum."""
    values = [c for c in rows.columns if c not in key]
    return deal_out(rows, *key, n_rows=n_rows).groupBy(*key).agg(*[(F.max if c.startswith("max_") else F.sum)(c).alias(c) for c in values])


def _rows_at(rows: DataFrame, places: DataFrame, n_places: int, a_place: int = 1) -> tuple[DataFrame, int]:
    """Rows of a table in parts at the ``places``, of which each has up to ``a_place`` rows, and a bound to their number.

    The places of a small batch are looked up. A large one touches most places of
    its hours, so all rows are returned and none is sorted for a join.
    """
    if partitions_for(n_places) > 1:
        return rows, rows.count()
    return rows.join(F.broadcast(places.distinct()), places.columns, "left_semi"), n_places * a_place


def report_changes(old: DataFrame | None, new: DataFrame, batch: int) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values, and those of ``old`` that have gone.

    ``new`` has a row for every cell that can have changed, without a
    ``window_end`` where the report has none. ``change`` says what happened:
    ``insert``, ``update`` or ``delete``. NULL equals NULL.
    """
    if old is None:
        return new.where("window_end IS NOT NULL").withColumns({"batch": F.lit(batch), "change": F.lit("insert")})
    values = [c for c in new.columns if c not in CELL]
    both = new.select(*CELL, F.struct(*values).alias("new")).join(old.where("change != 'delete'").select(*CELL, F.struct(*values).alias("old")), CELL, "left")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    is_there = F.col("new.window_end").isNotNull()
    change = F.when(F.col("old").isNull() & is_there, "insert").when(F.col("old").isNotNull() & ~is_there, "delete").when(F.col("old").isNotNull() & ~same, "update")
    kept = F.when(is_there, F.col("new")).otherwise(F.col("old"))
    changed = both.withColumn("change", change).where("change IS NOT NULL")
    return changed.select(*[F.col(c) if c in CELL else kept[c].alias(c) for c in new.columns], F.lit(batch).alias("batch"), "change")


def _old_report(spark: SparkSession, root: str, version: Version, cells: DataFrame, n_cells: int) -> tuple[DataFrame | None, int]:
    """Report rows written so far at the cells, and perhaps at others, with a bound to their number."""
    old = read_parts(spark, root, "report", version.parts.get("report", []))
    return (None, 0) if old is None else _rows_at(_in_hours(old, cells), cells, n_cells)


def _add_report_changes(spark: SparkSession, root: str, version: Version, old: DataFrame | None, new: DataFrame, n_rows: int) -> None:
    """Append what differs between the report's old rows and those computed anew, both dealt out by cell for ``n_rows`` rows."""
    new = new.withColumn("hour", _hour("window_start_sec"))
    part = write_part(report_changes(None if old is None else latest_rows(old, CELL, n_rows), new, version.batch), root, "report")
    changed = read_parts(spark, root, "report", [part])
    version.parts.setdefault("report", []).append(part)
    version.parts.setdefault("changes", []).append(write_part(changed.select("batch", *REPORT_KEY, "change", "hour"), root, "changes"))


def _finish(spark: SparkSession, root: str, version: Version, totals_key: list[str]) -> None:
    commit(spark, root, version)
    merge_parts(
        spark, root, version,
        {"totals": lambda rows: _merged(rows, [*totals_key, "hour"]), "report": lambda rows: latest_rows(rows, REPORT_KEY), "changes": lambda rows: rows},
    )


# -- CPU and memory ----------------------------------------------------------------


def cpu_mem_rows(cpu: DataFrame, mem: DataFrame) -> DataFrame:
    """Rows of both tables in the shape of a batch: ``is_cpu, ts, server_id, cpu_pct, mem_pct``."""
    cpu = cpu.select(F.lit(True).alias("is_cpu"), "ts", "server_id", "cpu_pct")
    return cpu.unionByName(mem.select(F.lit(False).alias("is_cpu"), "ts", "server_id", "mem_pct"), allowMissingColumns=True)


def cpu_mem_totals(rows: DataFrame, root: str) -> DataFrame:
    """Rows, values and sum of each side per exact clock time and server.

    Few rows share a key, so they are dealt out before they are added up.
    """
    cpu, mem = (F.round(to_float32(measure_value(F.col(c), rows.schema[c].dataType)), 2).alias(c) for c in ("cpu_pct", "mem_pct"))
    typed = rows.select("is_cpu", strict_clock_seconds(F.col("ts")).alias("t"), "server_id", cpu, mem).where("t IS NOT NULL AND server_id IS NOT NULL")
    return side_totals(deal_out(staged(typed, root), *PAIR_KEY)).withColumn("hour", _hour("t"))


def _pairs_in(totals: DataFrame, cells: DataFrame, n_cells: int) -> DataFrame:
    """Pairs per clock time and server, for all that lie in the cells, and perhaps others."""
    slot = F.explode(F.sequence("window_start_sec", F.col("window_start_sec") + WINDOW_SIZE - WINDOW_SLIDE, F.lit(WINDOW_SLIDE).cast("bigint")))
    slotted = _in_hours(totals, cells, after=WINDOW_SIZE).withColumn("slot", F.col("t") - F.pmod(F.col("t"), F.lit(WINDOW_SLIDE)))
    near, n_rows = _rows_at(slotted, cells.select("server_id", slot.alias("slot")), n_cells, WINDOW_SLIDE)
    return pairs_from_state(_merged(near.drop("slot", "hour"), PAIR_KEY, n_rows))


def _n_windows(first: int, last: int) -> int:
    return max(0, (last - first) // WINDOW_SLIDE + 1)


def _spread(servers: DataFrame, first: int, last: int) -> DataFrame:
    """All windows of the servers that start from ``first`` up to ``last``.

    The servers, a table in parts, are dealt out before their windows are made.
    """
    dealt = deal_out(servers, n_rows=servers.count() * _n_windows(first, last))
    return dealt.select("server_id", F.explode(F.sequence(*[F.lit(n).cast("bigint") for n in (first, last, WINDOW_SLIDE)])).alias("window_start_sec"))


def apply_cpu_mem_batch(spark: SparkSession, root: str, batch: int, rows: DataFrame) -> None:
    """Bring the CPU and memory report under ``root`` up to date with one batch of rows."""
    version = current_version(spark, root)
    if version.batch >= batch:
        return
    version.batch = batch
    part = write_part(cpu_mem_totals(rows, root), root, "totals")
    version.parts.setdefault("totals", []).append(part)
    totals = read_parts(spark, root, "totals", version.parts["totals"])
    own = read_parts(spark, root, "totals", [part])
    n_touched = WINDOW_SIZE // WINDOW_SLIDE * own.count()
    touched = deal_out(assign_windows(own.select(*PAIR_KEY), "t").select(*CELL), *CELL, n_rows=n_touched).distinct()
    if len(version.parts["totals"]) == 1:
        pairs = pairs_from_state(own)
    else:
        touched = touched.checkpoint()
        pairs = _pairs_in(totals, touched, n_touched).checkpoint()
    low, high, n_pairs = pairs.agg(F.min("t"), F.max("t"), F.count("t")).first()
    if low is not None:
        _extend_cpu_mem(spark, root, version, totals, touched, n_touched, pairs, n_pairs, low - low % WINDOW_SLIDE, high - high % WINDOW_SLIDE)
    _finish(spark, root, version, PAIR_KEY)


def _extend_cpu_mem(spark: SparkSession, root: str, version: Version, totals: DataFrame, touched: DataFrame, n_touched: int,
                    pairs: DataFrame, n_pairs: int, first: int, last: int) -> None:
    """Report rows of the touched windows, of servers paired for the first time, and of a longer grid."""
    known = read_parts(spark, root, "servers", version.parts.get("servers", []))
    new = pairs.select("server_id").distinct()
    new_servers = write_part((new if known is None else new.join(known, "server_id", "left_anti")).withColumn("hour", F.lit(0)), root, "servers")
    new = read_parts(spark, root, "servers", [new_servers])
    if known is None:
        cells, n_cells = _spread(new, first, last), new.count() * _n_windows(first, last)
    else:
        old_first, old_last = version.facts["grid"]
        first, last = min(first, old_first), max(last, old_last)
        n_cells = n_touched + new.count() * _n_windows(first, last) + known.count() * (_n_windows(first, last) - _n_windows(old_first, old_last))
        cells = touched.where(F.col("window_start_sec").between(old_first, old_last)).join(known, "server_id", "left_semi").union(_spread(new, first, last))
        if last > old_last:
            cells = cells.union(_spread(known, old_last + WINDOW_SLIDE, last))
        if first < old_first:
            # Windows that start before the old grid can hold samples of servers that are not in this batch.
            earlier = _spread(known, first, old_first - WINDOW_SLIDE)
            more = _pairs_in(totals, earlier, known.count() * _n_windows(first, old_first - WINDOW_SLIDE)).checkpoint()
            n_pairs += more.count()
            cells, pairs = cells.union(earlier), deal_out(pairs.union(more), *PAIR_KEY, n_rows=n_pairs).distinct()
    version.parts.setdefault("servers", []).append(new_servers)
    version.facts["grid"] = [first, last]
    old, n_old = _old_report(spark, root, version, cells, n_cells)
    n_rows = max(n_old, n_cells + WINDOW_SIZE // WINDOW_SLIDE * n_pairs)
    report = cells_to_report(cells_from_pairs(pairs, cells, n_rows)).select(*CPU_MEM_COLUMNS, "window_start_sec")
    _add_report_changes(spark, root, version, old, report, n_rows)


# -- network and disk --------------------------------------------------------------


def net_disk_rows(net: DataFrame, disk: DataFrame) -> DataFrame:
    """Rows of both tables in the shape of a batch: ``is_net, ts, server_id, net_in, disk_io``."""
    net = net.select(F.lit(True).alias("is_net"), "ts", "server_id", "net_in")
    return net.unionByName(disk.select(F.lit(False).alias("is_net"), "ts", "server_id", "disk_io"), allowMissingColumns=True)


def net_disk_totals(rows: DataFrame, root: str) -> DataFrame:
    """Rows of each family and the two maxima per server window."""
    net, disk = (measure_value(F.col(c), rows.schema[c].dataType).alias(c) for c in ("net_in", "disk_io"))
    typed = rows.select("is_net", lenient_clock_seconds(F.col("ts")).alias("t"), normalize_server_id(F.col("server_id")).alias("server_id"), net, disk)
    usable = staged(typed.where("t IS NOT NULL AND server_id IS NOT NULL"), root)
    return deal_out(assign_windows(usable, "t"), *CELL, n_rows=WINDOW_SIZE // WINDOW_SLIDE * usable.count()).groupBy(*CELL).agg(
        F.count_if("is_net").alias("n_net"), F.count_if(~F.col("is_net")).alias("n_disk"),
        F.max("net_in").alias("max_net_in"), F.max("disk_io").alias("max_disk_io"),
    ).withColumn("hour", _hour("window_start_sec"))


def _totals_of_cells(totals: DataFrame, cells: DataFrame, n_cells: int) -> tuple[DataFrame, int]:
    """Totals of each of the cells, and a bound to the rows that went into them."""
    own, n_rows = _rows_at(_in_hours(totals, cells), cells, n_cells)
    n_rows += n_cells
    merged = _merged(own.drop("hour").unionByName(cells.withColumn("n_cells", F.lit(1)), allowMissingColumns=True), CELL, n_rows)
    return merged.where("n_cells > 0").drop("n_cells"), n_rows


def apply_net_disk_batch(spark: SparkSession, root: str, batch: int, rows: DataFrame) -> None:
    """Bring the uncapped network and disk report under ``root`` up to date with one batch of rows.

    The first windows of each server are kept apart as its warm-up. Earlier
    windows can take their place, which brings them into the report.
    """
    version = current_version(spark, root)
    if version.batch >= batch:
        return
    version.batch = batch
    part = write_part(net_disk_totals(rows, root), root, "totals")
    version.parts.setdefault("totals", []).append(part)
    totals = read_parts(spark, root, "totals", version.parts["totals"])
    cells = read_parts(spark, root, "totals", [part]).select(*CELL)
    n_cells = cells.count()
    warmup = read_parts(spark, root, "warmup", version.parts.get("warmup", []))
    if warmup is not None:
        cells = cells.union(warmup.join(cells.select("server_id").distinct(), "server_id", "left_semi").select(*CELL))
        n_cells += warmup.count()
    sums, n_rows = _totals_of_cells(totals, cells, n_cells)
    sums = sums.withColumn("is_shared", (F.col("n_net") > 0) & (F.col("n_disk") > 0)).checkpoint()
    first = first_of_each(sums.where("is_shared").select(*CELL), "server_id", "window_start_sec", WARMUP_WINDOWS).withColumn("hour", F.lit(0))
    others = None if warmup is None else warmup.join(first, "server_id", "left_anti")
    warmup_part = write_part(first if others is None else first.unionByName(others), root, "warmup")
    version.parts["warmup"] = [warmup_part]
    old, n_old = _old_report(spark, root, version, cells, n_cells)
    n_rows = max(n_rows, n_old)
    warmup = read_parts(spark, root, "warmup", [warmup_part]).select(*CELL, F.lit(True).alias("is_warmup"))
    stats = deal_out(sums, *CELL, n_rows=n_rows).join(deal_out(warmup, *CELL, n_rows=n_rows), CELL, "left")
    end = F.when(F.col("is_shared") & F.col("is_warmup").isNull(), F.col("window_start_sec") + WINDOW_SIZE)
    _add_report_changes(spark, root, version, old, label_stats(stats.withColumn("window_end_sec", end)).select(*NET_DISK_COLUMNS, "window_start_sec"), n_rows)
    _finish(spark, root, version, CELL)


# -- reading -----------------------------------------------------------------------


def read_report_table(spark: SparkSession, root: str, columns) -> DataFrame:
    """The merged report; no rows if no batch has produced any."""
    rows = read_parts(spark, root, "report", current_version(spark, root).parts.get("report", []))
    if rows is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'double' if c.startswith(('avg_', 'max_')) else 'string'}" for c in columns))
    return latest_rows(rows, REPORT_KEY).where("change != 'delete'").select(*columns)


def read_change_log(spark: SparkSession, root: str) -> DataFrame:
    """``batch, server_id, window_start, change`` of every change to the report."""
    rows = read_parts(spark, root, "changes", current_version(spark, root).parts.get("changes", []))
    if rows is None:
        return spark.createDataFrame([], "batch int, server_id string, window_start string, change string")
    return rows.drop("hour")


# -- queries over a data folder ------------------------------------------------------


def _split(table: DataFrame, is_first: Column) -> tuple[DataFrame, DataFrame]:
    is_first = F.coalesce(is_first, F.lit(False))
    return table.where(is_first), table.where(~is_first)


def cpu_mem_stand_in_batches(cpu: DataFrame, mem: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Batch 1: rows with a strict clock before noon; batch 2: all other rows."""
    before_noon = strict_clock_seconds(F.col("ts")) < NOON
    return list(zip(_split(cpu, before_noon), _split(mem, before_noon)))


def net_disk_stand_in_batches(net: DataFrame, disk: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Batch 1: rows with a usable clock below 43,200 s; batch 2: all other rows."""
    before_noon = lenient_clock_seconds(F.col("ts")) < NOON
    return list(zip(_split(net, before_noon), _split(disk, before_noon)))


def merge_cpu_mem_report_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CPU and memory report after two batches, divided at noon."""
    root = run_folder(spark, "merge_cpu_mem_report")
    for batch, tables in enumerate(cpu_mem_stand_in_batches(read_table(spark, data_dir, "cpu_data"), read_table(spark, data_dir, "mem_data"))):
        apply_cpu_mem_batch(spark, root, batch, cpu_mem_rows(*tables))
    return read_report_table(spark, root, CPU_MEM_COLUMNS)


def merge_net_disk_report_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uncapped network and disk report after two batches, divided at noon."""
    root = run_folder(spark, "merge_net_disk_report")
    for batch, tables in enumerate(net_disk_stand_in_batches(read_table(spark, data_dir, "net_data"), read_table(spark, data_dir, "disk_data"))):
        apply_net_disk_batch(spark, root, batch, net_disk_rows(*tables))
    return read_report_table(spark, root, NET_DISK_COLUMNS)


def merge_change_log_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """What late rows change in both reports.

    Rows of every tenth minute arrive late, as batch 2. The log names each
    server window that a batch inserted, updated or deleted.
    """
    logs = []
    for report, names, clock, shape, apply in (
        ("cpu_mem", ("cpu_data", "mem_data"), strict_clock_seconds, cpu_mem_rows, apply_cpu_mem_batch),
        ("net_disk", ("net_data", "disk_data"), lenient_clock_seconds, net_disk_rows, apply_net_disk_batch),
    ):
        root = run_folder(spark, f"merge_change_log_{report}")
        on_time = F.coalesce(F.floor(clock(F.col("ts")) / 60) % 10 != 0, F.lit(True))
        for batch, tables in enumerate(zip(*[_split(read_table(spark, data_dir, name), on_time) for name in names]), 1):
            apply(spark, root, batch, shape(*tables))
        logs.append(read_change_log(spark, root).select(F.lit(report).alias("report"), "batch", *REPORT_KEY, "change"))
    return logs[0].unionByName(logs[1])


# Reference SQL (DuckDB dialect): after the last batch each table equals its
# report over all rows received.
MERGE_CPU_MEM_REPORT_SQL = CPU_MEM_ALERTS_SQL
MERGE_NET_DISK_REPORT_SQL = NET_DISK_ALERTS_UNCAPPED_SQL
