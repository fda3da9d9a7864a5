"""Upserts and diffs between keyed tables. Callers must filter out rows with null keys first.

An upsert has two phases: resolve the batch into complete target rows, then apply them to the target.
Batches are reduced to one row per key by map-side aggregation before the shuffle, so hot keys
do not cause skew.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ticketlake.functions.columns import Sql, quote, sql_string
from ticketlake.operators.joins import prefilter_by_keys
from ticketlake.operators.skew import fits_broadcast, tasks_sized_for

# Row origins in ascending order of precedence. The highest value wins for each key.
_STORED, _DELETED, _DELIVERED = range(3)


def _struct_expr(columns: Sequence[str]) -> Sql:
    return f"struct({', '.join(map(quote, columns))})"


def _value_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def size_shuffle_for_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    lookup_columns: Sequence[str],
) -> AbstractContextManager[None]:
    """Apply :func:`tasks_sized_for` to the batch and the target's ``lookup_columns``, which the same tasks read.

    If the batch's keys can be broadcast, the target is prefiltered to matching rows and only the batch
    is counted. Otherwise the entire target may be shuffled.
    """
    if not lookup_columns or fits_broadcast(batch.select(*keys)):
        return tasks_sized_for(batch)
    return tasks_sized_for(
        batch, target.selectExpr(*map(quote, dict.fromkeys([*keys, *lookup_columns])))
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``. Nulls sort first."""
    latest = (
        f"max_by({_struct_expr(_value_columns(df, keys))}, {_struct_expr(order_by)})"
    )
    return df.groupBy(*keys).agg(F.expr(f"{latest} AS _row")).select(*keys, "_row.*")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``, using null-safe equality."""
    excluded_keys = other.selectExpr(
        *[f"{quote(key)} AS _key_{index}" for index, key in enumerate(keys)]
    )
    join_condition = " AND ".join(
        f"{quote(key)} <=> _key_{index}" for index, key in enumerate(keys)
    )
    return df.join(excluded_keys, F.expr(join_condition), "left_anti")


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all existing rows with matching keys."""
    return null_safe_anti_join(target, updates, keys).unionByName(
        updates.select(*target.columns)
    )


def upsert_sorted(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    deletes: DataFrame | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Remove the keys in ``deletes`` and upsert as :func:`upsert_rows` does, sorting each partition by key.

    Existing and new rows are merged in the same shuffle that sorts them, using ``num_ranges`` range partitions
    if given and hash partitioning otherwise. A join would have to broadcast every key in ``updates`` or
    shuffle the target's full rows a second time.
    """
    tagged = target.withColumn("_origin", F.lit(_STORED)).unionByName(
        updates.withColumn("_origin", F.lit(_DELIVERED))
    )
    if deletes is not None:
        target_keys = target.select(*keys)
        # Range boundaries depend on row counts, so deletes for keys missing from the target would skew them.
        tombstones = target_keys.intersect(deletes.select(*keys)).to(target_keys.schema)
        tagged = tagged.unionByName(
            tombstones.withColumn("_origin", F.lit(_DELETED)), allowMissingColumns=True
        )
    if num_ranges:
        tagged = tagged.repartitionByRange(num_ranges, *keys)
    return (
        tagged.withColumn(
            "_prevailing", F.max("_origin").over(Window.partitionBy(*keys))
        )
        .filter(f"_origin = _prevailing AND _prevailing != {_DELETED}")
        .drop("_origin", "_prevailing")
    )


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``target``, inserting new keys and overwriting existing ones. No keys are deleted."""
    return upsert_rows(target, resolve_by_arrival(target, batch, keys, order_by), keys)


def resolve_by_arrival(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Resolve ``batch`` into rows to upsert, using last-write-wins for each key.

    Nulls in the batch overwrite existing values. Columns missing from the batch keep the target's value,
    or are null for new keys. The target is read only if columns are missing.
    """
    return fill_missing_columns(
        get_latest_per_key(batch, keys, order_by), target, batch, keys
    )


def fill_missing_columns(
    updates: DataFrame, target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Align ``updates`` with the target's columns, filling those missing from ``batch`` with target values."""
    missing_columns = [name for name in target.columns if name not in batch.columns]
    if missing_columns:
        updates = updates.join(
            prefilter_by_keys(target, batch, keys).select(*keys, *missing_columns),
            list(keys),
            "left",
        )
    return updates.selectExpr(*map(quote, target.columns))


def resolve_by_version(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the highest-version batch row for each key, unless the target has a newer version.

    A null version is older than any other. Ties within the batch are resolved by ``tie_break``.
    """
    existing = prefilter_by_keys(target, batch, keys).selectExpr(
        *map(quote, keys), f"{_struct_expr(version_columns)} AS _stored"
    )
    return (
        get_latest_per_key(batch, keys, [*version_columns, *tie_break])
        .join(existing, list(keys), "left")
        .filter(f"_stored IS NULL OR {_struct_expr(version_columns)} >= _stored")
        .drop("_stored")
    )


def resolve_partial_updates(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    mask: str,
    column_bits: Mapping[str, int],
) -> DataFrame:
    """Resolve a batch of partial updates and return the changed rows with an ``is_new`` flag.

    A row updates a column in ``column_bits`` only if that column's bit is set in its ``mask``. Other columns
    are always updated. The result is equivalent to applying the rows in order, but for each key only the
    latest full update and the latest partial update to each column need to be kept.
    """
    value_columns = _value_columns(target, keys)
    sort_key = _struct_expr(order_by)
    full_mask = sum(column_bits.values())
    is_full_update = f"{mask} & {full_mask} = {full_mask}"

    def latest_partial_expr(name: str) -> Sql:
        is_updated = (
            f"{mask} & {column_bits[name]} != 0" if name in column_bits else "true"
        )
        cell = f"struct({sort_key} AS at, {quote(name)} AS value)"
        return f"max(IF(NOT {is_full_update} AND {is_updated}, {cell}, NULL)) AS {quote(name)}"

    def merged_value_expr(name: str) -> Sql:
        cell = f"_cells.{quote(name)}"
        return f"IF({cell} IS NULL OR {cell}.at < _whole.at, _base.{quote(name)}, {cell}.value) AS {quote(name)}"

    existing = prefilter_by_keys(target, batch, keys).selectExpr(
        *map(quote, keys), f"{_struct_expr(value_columns)} AS _old"
    )
    if not column_bits:
        latest = get_latest_per_key(batch, keys, order_by).join(
            existing, list(keys), "left"
        )
        changed = latest.filter(f"NOT {_struct_expr(value_columns)} <=> _old")
        return changed.selectExpr(
            *map(quote, [*keys, *value_columns]), "_old IS NULL AS is_new"
        )
    latest_full_expr = f"max(IF({is_full_update}, struct({sort_key} AS at, {_struct_expr(value_columns)} AS row), NULL))"
    changed_expr = f"filter(array(struct({', '.join(map(merged_value_expr, value_columns))})), _new -> NOT _new <=> _old)"
    return (
        batch.groupBy(*keys)
        .agg(
            F.expr(f"{latest_full_expr} AS _whole"),
            F.expr(
                f"struct({', '.join(map(latest_partial_expr, value_columns))}) AS _cells"
            ),
        )
        .join(existing, list(keys), "left")
        .selectExpr("*", "coalesce(_whole.row, _old) AS _base")
        .selectExpr(
            *map(quote, keys), f"inline({changed_expr})", "_old IS NULL AS is_new"
        )
    )


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ``insert``, ``update`` or ``delete`` row per changed key. Deletes contain the old values."""
    value_columns = _value_columns(old, keys)
    change_type = F.expr(
        "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END"
    )
    return (
        old.selectExpr(*map(quote, keys), f"{_struct_expr(value_columns)} AS _old")
        .join(
            new.selectExpr(*map(quote, keys), f"{_struct_expr(value_columns)} AS _new"),
            list(keys),
            "full",
        )
        .filter("NOT _old <=> _new")
        .withColumn("_row", F.coalesce("_new", "_old"))
        .select(change_type.alias("change_type"), *keys, "_row.*")
    )


def diff_columns(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return the column-level changes that upserting ``updates`` would make, with values as strings.

    Emits one ``insert`` per new key and one ``update`` per changed value.
    """
    value_columns = _value_columns(target, [key])

    def change_expr(name: str, change_type: str, old: str, new: str) -> str:
        return f"struct({sql_string(name)} column_name, '{change_type}' change_type, {old} old_value, {new} new_value)"

    def update_expr(name: str) -> str:
        old = f"_old.{quote(name)}"
        new = f"_new.{quote(name)}"
        is_timestamp = target.schema[name].dataType == TimestampNTZType()
        template = (
            "substring_index(STRING({}), '.', 1)" if is_timestamp else "STRING({})"
        )
        return f"IF({old} <=> {new}, NULL, {change_expr(name, 'update', template.format(old), template.format(new))})"

    insert_expr = change_expr(key, "insert", "STRING(NULL)", f"STRING({quote(key)})")
    changes = f"IF(_old IS NULL, array({insert_expr}), array_compact(array({', '.join(map(update_expr, value_columns))})))"
    existing = prefilter_by_keys(target, updates, [key]).selectExpr(
        quote(key), f"{_struct_expr(value_columns)} AS _old"
    )
    return (
        updates.selectExpr(quote(key), f"{_struct_expr(value_columns)} AS _new")
        .join(existing, key, "left")
        .selectExpr(quote(key), f"inline({changes})")
    )
