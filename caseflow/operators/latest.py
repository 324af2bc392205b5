"""Pick one row per key by a priority order, as an aggregate.

``max`` over a struct whose leading fields are the priority keys is an
ordinary aggregate, so Spark combines it map-side before the shuffle: a key
that holds a third of all rows still reaches its reducer as one partial row
per map task, unlike a window that ships every row of the key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_nulls(c: Column | str) -> list[Column]:
    """Sort fields that place a null above every value in a ``max``."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    priority: Sequence[Column],
) -> DataFrame:
    """One row per ``keys``: the row that is greatest in ``priority``.

    ``priority`` lists columns compared in order, larger wins, nulls lowest
    (use :func:`high_nulls` to rank a null highest).  Rows tied on the whole
    priority are broken by their remaining columns, so the pick is
    deterministic and exact copies collapse to one row.  The output keeps the
    input's columns and order.
    """
    rest = [c for c in df.columns if c not in keys]
    fields = [p.alias(f"_p{i}") for i, p in enumerate(priority)]
    fields += [F.col(c).alias(c) for c in rest]
    best = F.max(F.struct(*fields)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def current_versions(requests: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current version of each request: latest ``updated_at``, then latest ``loaded_at``.

    Values are kept as they are; exact re-exports count once.  ``columns``
    limits the carried columns (in the table's order) so that a report that
    needs no free text never reads it; versions tied on both times are then
    told apart by the carried columns only.
    """
    if columns is not None:
        keep = {"request_id", "updated_at", "loaded_at", *columns}
        requests = requests.select(*[c for c in requests.columns if c in keep])
    return top_row_per_key(requests, ["request_id"], [F.col("updated_at"), F.col("loaded_at")])
