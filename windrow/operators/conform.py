"""Enforce a table's column types and NOT NULL constraints, which Parquet does not do itself."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, when
from pyspark.sql.types import DataType, StructField, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing nullable ones with null.

    The job fails on a null in a required column or a value that cannot be cast. Jobs that must
    tolerate bad input should quarantine it upstream.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    if missing := [
        f.name for f in schema if f.name not in source_types and not f.nullable
    ]:
        raise ValueError(f"The rows lack the required columns {missing}")
    return df.select(
        *[_cast_and_validate(f, source_types.get(f.name)).alias(f.name) for f in schema]
    )


def _cast_and_validate(field: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return lit(None).cast(field.dataType)
    raw = value = col(f"`{field.name}`")
    if source_type != field.dataType:
        cast_error = raise_error(
            f"A value of {field.name} is no {field.dataType.simpleString()}"
        )
        value = when(
            raw.isNotNull(), coalesce(raw.try_cast(field.dataType), cast_error)
        )
    if field.nullable:
        return value
    return coalesce(value, raise_error(f"The required column {field.name} is null"))
