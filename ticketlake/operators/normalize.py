"""Row-level normalization of raw records. These transformations never shuffle, and they skip missing columns."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from ticketlake.functions.coerce import wall_clock, whole_number
from ticketlake.functions.columns import build_select_list, quote


def iter_leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Recursively yield the path of every non-struct field."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in iter_leaf_paths(field.dataType))
        else:
            yield (field.name,)


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into ``parent_child`` columns. Null structs produce nulls; arrays are unchanged."""
    return df.selectExpr(
        *[
            f"{'.'.join(map(quote, path))} AS {quote(separator.join(path))}"
            for path in iter_leaf_paths(df.schema)
        ]
    )


def rename_if_present(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns according to ``names``, ignoring any that are missing."""
    return df.withColumnsRenamed(dict(names))


def coerce_timestamps(
    df: DataFrame, columns: Iterable[str], alternate_format: str | None = None
) -> DataFrame:
    """Parse string columns as wall-clock timestamps. Unparseable values become null."""
    return df.selectExpr(
        *build_select_list(
            df.columns,
            {name: wall_clock(quote(name), alternate_format) for name in columns},
        )
    )


def coerce_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as 64-bit integers. Non-integer values become null."""
    return df.selectExpr(
        *build_select_list(
            df.columns, {name: whole_number(quote(name)) for name in columns}
        )
    )


def nested_to_text(df: DataFrame) -> DataFrame:
    """Serialize array and map columns to compact JSON, including null fields."""
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType))
    ]
    return df.withColumns(
        {
            name: F.to_json(quote(name), {"ignoreNullFields": "false"})
            for name in nested_columns
        }
    )


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Add a literal column identifying the source system."""
    return df.withColumn(column, F.lit(value))


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN, which dataframe libraries use for missing values, with null. Empty strings are preserved."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {
            field.name: F.nanvl(quote(field.name), F.lit(None).cast(field.dataType))
            for field in float_fields
        }
    )
