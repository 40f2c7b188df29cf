"""Small relational helpers used across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def drop_repeated_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (frames built by concatenating column
    blocks can repeat names). Columns are renamed by position first, so the repeated
    names never need resolving."""
    names = df.columns
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    seen, keep = set(), []
    for i, n in enumerate(names):
        if n not in seen:
            seen.add(n)
            keep.append(F.col(f"_c{i}").alias(n))
    return positional.select(*keep)


def attach_total(df: DataFrame, total: Column, name: str) -> DataFrame:
    """Copy one table-wide aggregate (for example a distinct count) onto every row.
    The aggregate is a single row, so broadcasting it is always safe."""
    return df.crossJoin(F.broadcast(df.agg(total.alias(name))))


def where_key_in(small: DataFrame, large: DataFrame, keys: list[str], large_keys: list[str] | None = None,
                 present: bool = True) -> DataFrame:
    """Rows of a small table whose key occurs (``present=False``: does not occur) in a
    large table.

    A semi-join written from the small side can only broadcast the large side, so the
    large table would be shuffled. Here the large table is instead streamed against the
    small table's distinct keys (a left semi-join whose right side is the small one and
    can be broadcast), and the few keys found then filter the small table."""
    large_keys = large_keys or keys
    wanted = small.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    found = (large.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(large_keys)])
             .join(wanted, [f"_k{i}" for i in range(len(keys))], "left_semi").distinct())
    cond = None
    for i, k in enumerate(keys):
        c = small[k] == found[f"_k{i}"]
        cond = c if cond is None else cond & c
    return small.join(found, cond, "left_semi" if present else "left_anti")
