"""Helpers for applying NumPy functions to image-sized rows or bounded groups of rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackatlas.session import get_task_count


def _from_arrow(cell: pa.Scalar):
    if not isinstance(cell, pa.ListScalar):
        return cell.as_py()
    if isinstance(cell.values, pa.StructArray):
        return tuple(
            field.to_numpy(zero_copy_only=False) for field in cell.values.flatten()
        )
    return cell.values.to_numpy()


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    if not (pa.types.is_list(data_type) and pa.types.is_struct(data_type.value_type)):
        return pa.array(values, data_type)
    fields = list(data_type.value_type)
    field_arrays = [
        pa.array(np.concatenate(chunks), f.type)
        for chunks, f in zip(zip(*values), fields)
    ]
    offsets = np.cumsum([0, *(len(value[0]) for value in values)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(field_arrays, fields=fields)
    )


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_schema: str,
    keep: Sequence[str] = (),
    rows_at_once: int = 32,
) -> DataFrame:
    """Apply ``func`` to each row, appending its results and dropping input columns not in ``keep``.

    Arrays are passed and returned as NumPy arrays, and arrays of structs as a tuple with one array
    per field. A result can be a thousand times larger than its input, so results are emitted in
    batches of ``rows_at_once``. A scalar UDF would have to buffer them for an entire input batch.
    """
    passthrough_fields = [
        field
        for field in df.schema
        if field.name in keep or field.name not in input_cols
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    result_schema = StructType.fromDDL(output_schema)
    result_types = to_arrow_schema(result_schema).types
    output_cols = passthrough_cols + result_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                chunk = batch.slice(start, rows_at_once)
                input_rows = zip(*chunk.select(list(input_cols)).columns)
                results = zip(*(func(*map(_from_arrow, row)) for row in input_rows))
                columns = [
                    _to_arrow_array(values, data_type)
                    for values, data_type in zip(results, result_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    chunk.select(passthrough_cols).columns + columns, output_cols
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + result_schema.fields)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting rows. Group sizes must be bounded.

    ``func`` takes a tuple of key values followed by one NumPy array per column in ``input_cols``.
    It returns one array per field in ``output_schema``. The key columns are prepended to each row.
    """
    schema = StructType(
        [df.schema[name] for name in keys] + StructType.fromDDL(output_schema).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        arrays = [group[name].to_numpy() for name in input_cols]
        results = func(tuple(value.as_py() for value in key), *arrays)
        key_arrays = [pa.repeat(value, len(results[0])) for value in key]
        return pa.Table.from_arrays([*key_arrays, *results], schema=arrow_schema)

    repartitioned = df.select(*keys, *input_cols).repartition(
        get_task_count(df.sparkSession), *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(process_group, schema)
