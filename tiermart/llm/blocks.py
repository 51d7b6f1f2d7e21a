"""Apply vectorised Python functions to a column in blocks, to bound each worker's memory use."""

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiermart.llm.strings import split_by_size
from tiermart.workers import prepare_workers

# A block's intermediate arrays take tens of times as much memory as the block itself.
BLOCK_SIZE = 1 << 20


def map_blocks(
    spark: SparkSession,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    block_size: int = BLOCK_SIZE,
) -> Column:
    """Apply `func` to blocks of `input_col` and return a struct column matching `schema_ddl`.

    `input_col` must contain non-null strings or lists. A block is a slice of whole values with at
    most `block_size` bytes or elements, or a single oversized value. `func` returns one array per
    output field. It is broadcast with the model it is bound to, so each worker loads the model once
    for all its tasks. Only `input_col` is serialized to Python.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for block in split_by_size(length_func(batch).to_numpy(), block_size):
                results = zip(broadcast_func.value(batch[block]), fields, strict=True)
                arrays = [
                    pa.array(values).cast(field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return process_batches(input_col)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the output fields of `map_blocks` to `df`, replacing any columns with the same names."""
    temp_col = f"_{uuid4().hex}"
    output_names = StructType.fromDDL(schema_ddl).names
    result_struct = map_blocks(df.sparkSession, input_col, func, schema_ddl, block_size)
    output_cols = {name: F.col(temp_col)[name] for name in output_names}
    return (
        df.withColumn(temp_col, result_struct).withColumns(output_cols).drop(temp_col)
    )
