"""Raw layer: aligning the raw tables and keeping only committed rows.

Raw loads are append-only Parquet written by the loader. A load becomes
visible only once its ledger row exists, so every reader semi-joins the raw
rows to the ledger. Loads written with an older schema (fewer columns, 32-bit
counts) are aligned to the current schema by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_by_name(current: DataFrame, *older: DataFrame) -> DataFrame:
    """Union raw tables by column name onto ``current``'s schema.

    Columns an older table lacks become typed NULLs; columns it has are cast
    to ``current``'s type (32-bit counts widen to BIGINT). Columns only an
    older table has are kept, NULL in ``current``'s rows.
    """
    target = {f.name: f.dataType for f in current.schema.fields}
    out = current
    for df in older:
        cols = [F.col(c).cast(target[c]).alias(c) if c in target else F.col(c) for c in df.columns]
        out = out.unionByName(df.select(cols), allowMissingColumns=True)
    return out


def with_source_table(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn("source_table", F.lit(name))


def committed(raw: DataFrame, ledger: DataFrame, load_col: str = "_load_id") -> DataFrame:
    """Rows whose load has a ledger row. Uncommitted loads are invisible.

    A semi join: the planner broadcasts the ledger's load ids when they are
    below the broadcast threshold and shuffles both sides otherwise.
    """
    loads = ledger.select(F.col("load_id").alias(load_col))
    return raw.join(loads, load_col, "left_semi")


def once_per_row_id(df: DataFrame, row_id: str = "_row_id") -> DataFrame:
    """Keep one copy of rows landed twice under the same row id."""
    return df.dropDuplicates([row_id])


def committed_raw(
    raw: DataFrame,
    early: DataFrame,
    ledger: DataFrame,
    dedupe: bool = True,
) -> DataFrame:
    """Committed rows of both raw tables, aligned by name.

    ``dedupe=False`` skips removing copies of a row id. Callers that only
    keep the latest row per key can skip it: copies are identical, so they
    never change which row wins, and skipping saves a full shuffle.
    """
    rows = committed(align_by_name(raw, early), ledger)
    return once_per_row_id(rows) if dedupe else rows
