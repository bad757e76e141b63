"""Asking queries of an index that is split into shards, each held by one task at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ask_shards(index: DataFrame, queries: DataFrame, load: Callable[[dict], object],
               answer: Callable[[object, pa.Table], pa.Table], schema: str, partitions: int) -> DataFrame:
    """The answers of every shard to the queries sent to it.

    ``index`` has one row a ``shard``; ``queries`` has a row for each query and shard
    to ask.  Each shard is sent to one task, once, and its queries stream past it in
    batches, so a task holds one shard and one batch however many queries there are.
    ``load`` turns a shard's row (its columns as Arrow scalars) into what ``answer``
    gets with each table of queries.
    """
    held, asked = ([name for name in df.columns if name != "shard"] for df in (index, queries))
    shard_rows = index.select("shard", F.struct(*held).alias("held"))
    query_rows = queries.select("shard", F.struct(*asked).alias("asked"))
    both = (shard_rows.unionByName(query_rows, allowMissingColumns=True)
            .repartition(partitions, "shard")
            .sortWithinPartitions("shard", F.col("asked").isNotNull()))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = None
        for batch in batches:
            is_shard = batch.column("held").is_valid()
            starts = [place for place, is_new in enumerate(is_shard.to_pylist()) if is_new]
            for start, end in zip([-1, *starts], [*starts, len(batch)]):
                if start >= 0:
                    row = batch.column("held")[start]
                    loaded = load({name: row[name] for name in held})
                if end > start + 1:
                    rows = batch.column("asked").slice(start + 1, end - start - 1)
                    table = pa.table([pc.struct_field(rows, name) for name in asked], names=asked)
                    yield from answer(loaded, table).to_batches()

    return both.select("held", "asked").mapInArrow(stream, schema)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a column of equally long lists."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
