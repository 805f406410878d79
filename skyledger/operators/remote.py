"""Per-row calls to a remote service from the executors, with a bounded number of connections."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def call_for_each(
    df: DataFrame,
    input_col: str,
    request_fn: Callable[[Any], Mapping[str, Any]],
    result_schema: StructType,
    num_partitions: int,
    connections_per_task: int,
) -> DataFrame:
    """Call ``request_fn`` on each row's ``input_col`` and append the result as the ``result_schema`` columns.

    Fields missing from a result are null. ``request_fn`` should report failures in its result rather than raise.
    """
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections_per_task) as pool:
            for batch in batches:
                results = list(pool.map(request_fn, batch[input_col].to_pylist()))
                output = pa.RecordBatch.from_pylist(results, arrow_schema)
                yield pa.record_batch(
                    batch.columns + output.columns,
                    names=batch.schema.names + output.schema.names,
                )

    return df.repartition(num_partitions).mapInArrow(
        process_batches, StructType([*df.schema, *result_schema])
    )
