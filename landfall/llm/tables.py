"""Small helpers on DataFrames that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall import workspace


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that
    several readers, or a retry after a lost executor, start from the files."""
    workspace.shared_root(df.sparkSession)
    return df.checkpoint()


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer name if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: like ``saved``, but compressed, for
    results with long arrays."""
    path = workspace.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
