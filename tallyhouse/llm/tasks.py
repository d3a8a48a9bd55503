"""Helpers for applying vectorised functions to a DataFrame's text column and materialising intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.cluster import materialize
from tallyhouse.llm.arrays import run_start_mask
from tallyhouse.llm.texts import Texts

# Takes a batch of texts and the matching rows of any extra input columns; returns one array per output column.
Compute = Callable[..., Sequence]

# Target bytes of text per vectorised call, regardless of Spark's batch size.
SLICE_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of at most `target_bytes` plus one text. Individual texts are never split."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(ends // target_bytes)).tolist(), len(texts)]
        )
    ]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except `names`, escaping special characters. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Compute,
    *input_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed from each row's `text`, replacing any columns with the same names."""
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_slice(compute, arrow_type, columns, row_slice)
                for row_slice in slice_by_bytes(columns[0], slice_bytes)
            ]
        )

    result_col = F.arrow_udf(compute_batch, output_schema)(
        F.col("text").cast("string"), *input_cols
    )
    # Catalyst would copy a plain projection into any downstream filter on it, evaluating the UDF twice.
    return df.select(
        *columns_except(df, output_schema.names), F.inline(F.array(result_col))
    )


def flat_map_texts(
    df: DataFrame,
    schema: StructType | str,
    compute: Compute,
    *input_cols: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each `text` to zero or more rows of a new DataFrame."""
    arrow_type = to_arrow_type(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name] for name in ("text", *input_cols)]
            for row_slice in slice_by_bytes(columns[0], slice_bytes):
                yield pa.RecordBatch.from_struct_array(
                    _compute_slice(compute, arrow_type, columns, row_slice)
                )

    return df.mapInArrow(map_batches, schema)


def _compute_slice(
    compute: Compute,
    arrow_type: pa.StructType,
    columns: Sequence[pa.Array],
    row_slice: slice,
) -> pa.StructArray:
    results = compute(
        Texts.of(columns[0][row_slice]), *(column[row_slice] for column in columns[1:])
    )
    arrays = [
        pa.array(result, field.type)
        for result, field in zip(results, arrow_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))


def store(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the cluster's shared storage and read it back, so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
