"""DataFrame helpers shared by several corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

from windrow.llm.arrays import batch_slices
from windrow.operators.reuse import materialize, with_column_computed_once
from windrow.session import scoped_settings, new_work_dir
from windrow.storage import Location, ScratchDirectory

Materializer = Callable[[DataFrame], DataFrame]

# Maximum bytes of text a task converts to arrays at once. A longer text is still processed whole.
BATCH_BYTES = 2**20

SPANS_TYPE = "array<struct<start: long, end: long>>"

_STEP_CONF = {
    # Let AQE split skewed join keys across as many tasks as needed.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrow batches use off-heap memory in both the JVM and Python, and never split a row.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def use_step_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the Spark configuration used to materialize a step."""
    return scoped_settings(spark, _STEP_CONF)


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly materialize `rows` as Parquet, by default in the shared directory.

    Downstream steps read these files, so executor loss recomputes at most part of one step.
    """
    with use_step_conf(rows.sparkSession):
        return materialize(rows, path)


@contextmanager
def scratch_store(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `store` function for temporary results, deleted when the `with` block exits."""
    with ScratchDirectory(
        Location(spark, new_work_dir(spark, "steps")).parent
    ) as scratch_dir:
        step_ids = count()
        yield lambda rows: store(rows, str(scratch_dir / f"step-{next(step_ids)}"))


def document_key(id_column: str, text_column: str) -> Column:
    """Build `document`, a non-null join key that distinguishes different texts with the same id."""
    key = struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))
    return key.alias("document")


def key_by_document(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Key each row by `document`, nesting its columns in a `row` struct to avoid name collisions."""
    return docs.select(document_key(id_column, text_column), struct("*").alias("row"))


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns with the same names."""
    field_names = rows.select(struct_column).schema[0].dataType.names
    computed = with_column_computed_once(rows, field_names[0], struct_column)
    return computed.withColumns(
        {name: col(field_names[0])[name] for name in field_names}
    )


def text_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split `texts` into slices of at most `max_bytes`. An oversized text gets its own slice."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in batches of bounded size."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [func(texts[batch]) for batch in text_batch_slices(texts, max_bytes)]
        return pa.concat_arrays(results or [func(texts)])

    return arrow_udf(apply_in_batches, result_type)(text)
