"""Column selection that fails loudly instead of ignoring unknown names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove exactly the named columns; an unknown name is an error.

    Names are checked against the schema before any row is read.
    """
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    drop = set(columns)
    return df.select(*[f"`{c}`" for c in df.columns if c not in drop])
