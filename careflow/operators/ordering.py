"""Global positions without a single-partition window, and cut-offs without any sort.

``first_rows`` and ``value_at`` find the k-th smallest key from counts alone: a histogram over the
keys' leading bits tells which range holds it, and the next one looks into that range only. Three
or four scans of the key column suffice for any number of rows, and no row is moved or written.

A ``row_number()`` over an unpartitioned window moves every row into one task. Here
rows are range-partitioned on the order keys and sorted within each partition;
``monotonically_increasing_id`` then gives each row its position inside its
partition (partition id in the upper bits), and a per-partition offset is added.
Range boundaries come from a sample and can differ when a plan runs again, so the rows are
written with their partition and position, and counts and offsets are taken from that table.
Only the per-partition counts (one number per partition) reach the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from careflow.session import fresh_folder

_LOW_BITS = (1 << 33) - 1


def _orders(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


#: A histogram splits 16 bits of the keys.
_STEP_BITS = 16
_LEAST = -(1 << 63)


def _selected(df: DataFrame, key: Column, position: int) -> tuple[int, int, int] | None:
    """The key at ``position`` (from 0) in ascending order, how many rows have a smaller one, and
    how many have this one; None if there are not so many rows."""
    # With the sign bit flipped, keys sort as unsigned numbers, so that their leading bits do too.
    keys = df.select(key.bitwiseXOR(F.lit(_LEAST)).alias("k"))
    rows, least, most = keys.agg(F.count("*"), F.min(F.col("k").bitwiseXOR(F.lit(_LEAST))),
                                 F.max(F.col("k").bitwiseXOR(F.lit(_LEAST)))).first()
    if position >= rows:
        return None
    below, shift = 0, max((least ^ most) & ((1 << 64) - 1), 1).bit_length()
    prefix = ((least - _LEAST) >> shift) if shift < 64 else None
    while True:
        inside = keys if prefix is None else keys.where(F.shiftrightunsigned("k", shift) == prefix)
        shift = 0 if rows <= 1 << _STEP_BITS else max(0, shift - _STEP_BITS)
        counts = inside.groupBy(F.shiftrightunsigned("k", shift).alias("p")).count().collect()
        for p, n in sorted((p & ((1 << 64) - 1), n) for p, n in counts):
            if below + n > position:
                break
            below += n
        prefix, rows = p if p < 1 << 63 else p - (1 << 64), n
        if shift == 0:
            return p + _LEAST, below, n


def _whole(column: str) -> Column:
    """A whole-number key; null sorts last."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(-_LEAST - 1))


def value_at(df: DataFrame, column: str, position: int) -> int | None:
    """The value of a whole-number column at ``position`` (from 0) in ascending order, or None."""
    found = _selected(df, _whole(column), position)
    return found[0] if found else None


def first_rows(df: DataFrame, order: list[str], count: int) -> Column:
    """Whether a row of ``df`` is among the first ``count`` in the order of some whole-number
    columns, which together are unique. Nulls sort last."""
    if count <= 0:
        return F.lit(False)
    key = _whole(order[0])
    found = _selected(df, key, count - 1)
    if found is None:
        return F.lit(True)
    value, below, equal = found
    if len(order) == 1 or below + equal == count:
        return key <= value
    return (key < value) | ((key == value) & first_rows(df.where(key == value), order[1:], count - below))


def with_row_number(df: DataFrame, order: list[str | Column], name: str = "row_number",
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add a gap-free position ``start, start+1, ...`` in the given total order.

    The order keys should be unique (add a key as the last tie-breaker) so that the
    numbering is deterministic."""
    cols = _orders(order)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))))
    path = fresh_folder(df.sparkSession, "numbered")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = dict(ranged.groupBy("_pid").count().collect())
    offsets, running = [], start
    for pid in range(max(counts.keys(), default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                             F.col("_pid") + 1)
    return ranged.withColumn(name, offset_of + F.col("_local")).drop("_pid", "_local")
