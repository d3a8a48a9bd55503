"""Stream a task's Arrow batches by key without loading an entire group into memory."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield the key values and an iterator of batch slices for each run of consecutive rows with equal `keys`."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            run_ends = {
                end
                for key in keys
                for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
            }
            for start, end in pairwise(sorted({0, *run_ends})):
                yield tuple(batch[key][start].as_py() for key in keys), batch.slice(
                    start, end - start
                )

    for key_values, group in groupby(iter_slices(), lambda item: item[0]):
        yield key_values, (batch_slice for _, batch_slice in group)
