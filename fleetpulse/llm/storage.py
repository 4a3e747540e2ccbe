"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The copy cuts the lineage, survives lost executors, and has a size that
    Spark knows when it plans, so a join broadcasts it only while it is
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def columns(df: DataFrame, leave_out: tuple[str, ...] = ()) -> list[Column]:
    """Columns of a table by their exact names, which may hold dots."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns if name not in leave_out]


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table has it, in either case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``; rows with a NULL id stay."""
    return docs.join(written(dropped.select(id_col).distinct(), "dropped-ids"), id_col, "left_anti").select(columns(docs))
