"""Wrap input rows in a struct to avoid name collisions with an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def packed(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the given working columns."""
    aliased = [column.alias(name) for name, column in working_columns.items()]
    return df.select(struct("*").alias("row"), *aliased)


def unpack_row_with_results(df: DataFrame, /, **results: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the results, replacing any columns with the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): column.alias(name) for name, column in results.items()}
    return df.select(*columns.values())


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with duplicate or null IDs."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def to_utf8_bytes(text_column: str) -> Column:
    """Cast text to UTF-8 bytes, mapping null to an empty byte string."""
    return coalesce(col(text_column).cast("binary"), lit(b""))
