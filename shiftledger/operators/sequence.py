"""Previous and next rows of a key in arrival order, without one window per key.

A ``lag`` over ``Window.partitionBy(key)`` sorts all rows of a key in one
task, so a key holding a large share of the rows stalls the job. Here the
window is partitioned by ``(key, chunk)``, where ``chunk`` is the leading
ordering column (the load day): only the first row of each chunk needs a value
from outside its chunk, and that comes from a per-(key, chunk) summary with
one row per chunk. The largest window is then one key's rows of one load day,
and the summary window holds one row per load day of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """``df`` plus ``<prefix><c>`` for each of ``columns``: that column on the key's neighbouring row.

    ``order`` gives the row order within a key; its first column is the chunk
    (rows of a key in one chunk are ordered by the remaining columns, and
    chunks follow each other in that first column's order). ``direction`` is
    ``"previous"`` or ``"next"``. The first (or last) row of a key gets NULLs.
    ``key`` must not be NULL: filter such rows out first.
    """
    order = list(order)
    columns = list(columns)
    chunk = order[0]
    forward = direction == "previous"
    inner = Window.partitionBy(key, chunk).orderBy(*order)
    pick = F.lag if forward else F.lead
    edge = F.row_number().over(inner if forward else Window.partitionBy(key, chunk).orderBy(*[F.desc(c) for c in order]))
    rows = df.select(
        "*",
        *[pick(c).over(inner).alias(f"__in_{c}") for c in columns],
        (edge == 1).alias("__edge"),
    )
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in columns])
    ends = df.groupBy(key, chunk).agg((F.max(packed) if forward else F.min(packed)).alias("__end"))
    across = Window.partitionBy(key).orderBy(chunk)
    handed = ends.select(key, chunk, (F.lag if forward else F.lead)("__end").over(across).alias("__from"))
    joined = rows.join(handed, [key, chunk], "left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("__edge"), F.col(f"__from.{c}")).otherwise(F.col(f"__in_{c}")).alias(f"{prefix}{c}")
            for c in columns
        ],
    )
    return out
