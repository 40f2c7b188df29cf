"""Edit handling shared by the workflow stages.

An edit row is one user-entered change (a grid row or an uploaded line). A stage
keeps one row per edit_id (copies of a resubmission are identical), then the latest
edit per target key by (entered_at, edit_id). ``max_by`` is an ordinary aggregate,
so the reduction is partial before the shuffle and a hot key costs nothing extra."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from careflow.functions.columns import is_missing


def latest_edits(edits: DataFrame, stage: str, key: str = "delivery_id") -> DataFrame:
    """The latest edit of ``stage`` per ``key`` (ties: larger edit_id); null keys dropped."""
    staged = edits.where((F.col("stage") == F.lit(stage)) & F.col(key).isNotNull())
    cols = [c for c in staged.columns if c != key]
    latest = (staged.groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.struct("entered_at", "edit_id")).alias("_e")))
    return latest.select(key, *[F.col("_e")[c].alias(c) for c in cols])


def drop_rejected_batches(accepted: DataFrame, required: list[str]) -> DataFrame:
    """Reject a whole batch when any of its accepted edits has a required field that is
    null or the text 'None' ('' passes). Returns the accepted edits of clean batches."""
    if not required:
        return accepted
    failing = is_missing(required[0])
    for c in required[1:]:
        failing = failing | is_missing(c)
    bad = accepted.where(failing).select("batch_id").distinct()
    return accepted.join(bad, accepted["batch_id"].eqNullSafe(bad["batch_id"]), "left_anti")


def merge_changes(base: DataFrame, changes: DataFrame, key: str = "id", insert: bool = False) -> DataFrame:
    """Overwrite the changed columns of matching base rows; other columns stay.

    A match marker decides, so an edit can set a value to null. The changes side is
    small and joins the base with a left join, which adaptive execution broadcasts once
    the size is known, so the base is never shuffled. With ``insert``, change rows
    whose key the base lacks are appended (other columns null); finding them streams
    the base's key column against the changes' keys.
    """
    changed = [c for c in changes.columns if c != key]
    right = changes.select(F.col(key).alias("_k"), F.lit(True).alias("_hit"),
                           *[F.col(c).alias(f"_new_{c}") for c in changed])
    joined = base.join(right, base[key] == right["_k"], "left")
    out = []
    for field in base.schema.fields:
        c = field.name
        if c in changed:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}").cast(field.dataType))
                       .otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    merged = joined.select(*out)
    if not insert:
        return merged
    from careflow.operators.relational import where_key_in
    new_rows = where_key_in(changes, base, [key], present=False)
    return merged.unionByName(new_rows, allowMissingColumns=True)


def as_column(value) -> Column:
    """A parameter given either as a literal value or as a column expression."""
    return value if isinstance(value, Column) else F.lit(value)
