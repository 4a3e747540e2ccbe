"""Tables kept in appended parts, with a pointer to the parts that are current.

A job that keeps tables up to date writes only new parts, each a folder of its
own, and then commits a small version file that lists the parts of every table.
Readers take the newest version file, so they see all of a batch or nothing of
it. A job that dies earlier leaves folders that no version lists; running the
batch again is all it takes.

Once eight parts of a table have the same level, they are merged into one of
the next level. A row is thus rewritten as often as the logarithm of the number
of batches, and a table never has more than a few dozen parts. Parts that no
version needs any more stay on disk; ``unused_parts`` lists them for removal.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.sizing import deal_out

PARTS_TO_MERGE = 8


@dataclass
class Version:
    """Current parts of each table (``path`` and ``level``) and facts about them, after batch ``batch``."""

    batch: int = -1
    revision: int = 0
    parts: dict[str, list[dict]] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, path: str) -> list[str]:
    folder, files = _folder(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def current_version(spark: SparkSession, root: str) -> Version:
    """The newest committed version under ``root``; an empty one if there is none."""
    names = [name for name in _names(spark, f"{root}/versions") if name.endswith(".json")]
    if not names:
        return Version()
    path, files = _folder(spark, f"{root}/versions/{names[-1]}")
    stream = files.open(path)
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def commit(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` the current one, by renaming a complete file."""
    version.revision += 1
    text = json.dumps(asdict(version))
    draft, files = _folder(spark, f"{root}/versions/{uuid.uuid4().hex}.draft")
    stream = files.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    final, _ = _folder(spark, f"{root}/versions/{version.revision:012d}.json")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another job has committed version {version.revision} of {root}")


def write_part(df: DataFrame, root: str, table: str, level: int = 0) -> dict:
    """Write a new part of ``table``, split by its ``hour`` column."""
    name = f"part={uuid.uuid4().hex}"
    df.write.partitionBy("hour").parquet(f"{root}/{table}/{name}")
    return {"path": name, "level": level, "schema": df.schema.json()}


def staged(rows: DataFrame, root: str) -> DataFrame:
    """Write the rows of a batch to a part that no version will list, and read them back.

    They are parsed once, and their number is known before they are dealt out.
    """
    path = f"{root}/staged/part={uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parts(spark: SparkSession, root: str, table: str, parts: list[dict]) -> DataFrame | None:
    """Rows of the given parts; None without parts."""
    from pyspark.sql.types import StructType

    if not parts:
        return None
    schema = StructType.fromJson(json.loads(parts[0]["schema"]))
    paths = [f"{root}/{table}/{part['path']}" for part in parts]
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*paths).select(schema.names)


def merge_parts(spark: SparkSession, root: str, version: Version, merged: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Merge parts of equal level where there are enough, by each table's function, and commit."""
    changed = False
    for table, merge in merged.items():
        for level in range(64):
            same = [part for part in version.parts.get(table, []) if part["level"] == level]
            if len(same) < PARTS_TO_MERGE:
                break
            whole = write_part(merge(read_parts(spark, root, table, same)), root, table, level + 1)
            version.parts[table] = [part for part in version.parts[table] if part not in same] + [whole]
            changed = True
    if changed:
        commit(spark, root, version)


def unused_parts(spark: SparkSession, root: str) -> list[str]:
    """Folders that the current version does not list: merged and staged parts, and those of batches that failed or still run."""
    parts = current_version(spark, root).parts
    return [
        f"{root}/{table}/{name}"
        for table in _names(spark, root)
        for name in _names(spark, f"{root}/{table}")
        if name.startswith("part=") and name not in {part["path"] for part in parts.get(table, [])}
    ]


def latest_rows(rows: DataFrame, key: list[str], n_rows: int | None = None) -> DataFrame:
    """The row of the newest ``batch`` for each key of a table in parts (see :func:`deal_out` for ``n_rows``)."""
    values = [c for c in rows.columns if c not in key]
    newest = deal_out(rows, *key, n_rows=n_rows).groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*[F.col(c) if c in key else F.col(f"newest.{c}").alias(c) for c in rows.columns])
