"""Equi-joins that handle data skew by detecting and salting hot keys."""

import operator
import re
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.sizing import (
    MEGABYTE,
    estimate_input_bytes,
    is_small,
    is_broadcastable,
)

_PROBE_BYTES = 2 * MEGABYTE
_MIN_PROBE_FRACTION = 1e-5
_MIN_PROBE_HITS = 50
_SALTS_PER_PARTITION = 4
_LARGEST_TOP_K_SKETCH = 1_000_000


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_hash(parts: Sequence[Column | str]) -> Column:
    """Hash the key columns into one value. Return null if any is null, since such a key never matches in a join."""
    return F.when(reduce(operator.and_, map(F.isnotnull, parts)), F.xxhash64(*parts))


@lru_cache(maxsize=4)
def hot_keys(rows: DataFrame, *key: str) -> tuple[int | None, ...]:
    """Return the ``key_hash`` of each key estimated, from a small sample, to fill at least half a shuffle partition.

    The result only affects join partitioning. An undetected hot key is still joined correctly, so joins derived from
    the same DataFrame can safely share one sample.
    """
    if rows.isStreaming or is_small(rows):
        return ()
    top_k = 2 * _get_shuffle_partitions(rows)
    sketch_size = min(max(10_000, 16 * top_k), _LARGEST_TOP_K_SKETCH)
    fraction = max(
        _PROBE_BYTES / max(estimate_input_bytes(rows), _PROBE_BYTES),
        _MIN_PROBE_FRACTION,
    )
    sampled_keys = (
        rows.select(*key).sample(fraction, seed=0).select(key_hash(key).alias("key"))
    )
    total, top_keys = sampled_keys.agg(
        F.count("*"), F.expr(f"approx_top_k(key, {top_k}, {sketch_size})")
    ).first()
    return tuple(
        value
        for value, count in top_keys
        if count >= max(total / top_k, _MIN_PROBE_HITS)
    )


def repartition_unless_skewed(
    rows: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` so that downstream aggregations and joins on it reuse a single shuffle.

    If the key is skewed, return the input unchanged. Each downstream step then shuffles separately, after reducing
    its data where possible, which costs more but keeps partitions balanced.
    """
    return (
        rows
        if hot_keys(rows if keys_from is None else keys_from, key)
        else rows.repartition(key)
    )


def split_off_hot_keys(
    rows: DataFrame, *key: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split the input into regular rows and rows with ``hot_keys``. The latter is None if there are no hot keys.

    All rows for a key end up in the same DataFrame, so each can be processed with a different plan.
    """
    if not (hot := hot_keys(rows, *key)):
        return rows, None
    hashed = key_hash(key)
    is_hot = F.when(hashed.isNull(), None in hot).otherwise(
        hashed.isin([value for value in hot if value is not None])
    )
    return rows.where(~is_hot), rows.where(is_hot)


def _coerce_join_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> list[Column]:
    """Cast the join keys to the common types of both sides, since a value's hash depends on its type."""
    return [
        F.col(field.name).cast(field.dataType)
        for field in left.select(*on).union(right.select(*on)).schema
    ]


def _hashable_row(rows: DataFrame) -> Column:
    """Return the row as a struct, cast to string if it contains a map or variant, which Spark cannot hash."""
    row = F.struct("*")
    return (
        row.cast("string")
        if re.search(r"[:<,](?:map<|variant[,>])", rows.schema.simpleString())
        else row
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot: Sequence[int | None],
    how: str = "inner",
) -> DataFrame:
    """Join with salting, spreading ``left`` rows whose full join key is among the ``hot_keys`` across all partitions.

    Only the hot-key rows of ``right`` are replicated to those partitions. The salt is a hash of the row and its source
    partition ID, which separates exact duplicates. It is deterministic, so a task retried after an executor is lost
    sends every row to the same partition.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied rows more than once.")
    if how in ("inner", "left_semi"):
        hot = [value for value in hot if value is not None]
    if not hot:
        return left.join(right, list(on), how)
    num_salts = _SALTS_PER_PARTITION * _get_shuffle_partitions(left)
    key = key_hash(_coerce_join_keys(left, right, on))
    is_hot = key.isin([value for value in hot if value is not None])
    salt = F.pmod(F.hash(_hashable_row(left), F.spark_partition_id()), F.lit(num_salts))
    salted = left.withColumn("_salt", F.when(is_hot | key.isNull(), salt).otherwise(0))
    replicated = right.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``left.join(right, on, how)``, detecting and salting the hot keys of ``left``.

    Adaptive query execution cannot split a skewed partition when ``right`` was just aggregated on the join key, as
    most lookup tables are, but salting can. ``keys_from`` is a cheaper DataFrame to sample for hot keys than ``left``,
    such as its source table. Sampling and salting are skipped if Spark will broadcast ``right``.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_source = left if keys_from is None else keys_from
    if key_source.isStreaming or is_small(key_source) or is_broadcastable(right):
        return salted_join(left, right, join_keys, (), how)
    if key_source.select(*join_keys).dtypes != right.select(*join_keys).dtypes:
        key_source = key_source.select(_coerce_join_keys(left, right, join_keys))
    return salted_join(left, right, join_keys, hot_keys(key_source, *join_keys), how)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, so null keys match each other. The join columns come from ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
