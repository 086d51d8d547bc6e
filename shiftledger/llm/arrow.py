"""Add columns computed from a text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_ROWS = 1000  # rows whose results are in memory at once
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
SPARKS_LIMIT = "67108864b"  # what a session reports that sets no limit of its own
BATCH_BYTES = "4m"


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` with small batches, so that long texts don't fill an executor's memory.

    Every task holds several copies of a batch, in the JVM and in Python, and Spark lets one
    grow to 64 MB. The limit is lowered for the session, unless it has set its own.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_LIMIT) == SPARKS_LIMIT:
        conf.set(BATCH_LIMIT, BATCH_BYTES)
    return df.mapInArrow(run, schema)


def with_text_columns(
    df: DataFrame, text: str, schema: str, compute: Callable[[pa.Array], list[pa.Array]], of: str | None = "string"
) -> DataFrame:
    """``df`` with the columns of ``schema`` that ``compute`` makes from column ``text``.

    The column is cast to type ``of`` first, unless that is None. Columns of ``df`` that have one of the new names are replaced.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in df.columns if c not in added.names]
    source = df[text].cast(of) if of else df[text]
    carried = df.select(*(df[c] for c in kept), source.alias("__text"))
    names = [*kept, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                columns = batch.slice(start, SLICE_ROWS).columns
                yield pa.RecordBatch.from_arrays([*columns[:-1], *compute(columns[-1])], names=names)

    return map_batches(carried, run, StructType([*carried.schema.fields[:-1], *added.fields]))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1) -> Iterator[pa.Table]:
    """Tables of ``rows`` rows or more that end where a group ends.

    ``batches`` are sorted by their first column, an integer that numbers the groups.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if sum(map(len, held)) >= rows:
            cut = int(np.searchsorted(batch.column(0).to_numpy(), held[-1].column(0)[-1].as_py(), side="right"))
            if cut < len(batch):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def edges_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
