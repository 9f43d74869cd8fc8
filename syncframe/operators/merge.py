"""Keyed upserts as DataFrame transforms, with additive schema evolution.

A merge pairs the target with staging on the key in one full outer join:
matched rows take every staged value (even older or NULL ones), new keys are
inserted, and target rows without a staged partner stay as they are. Target
columns that staging lacks keep the target's value; staging columns the
target lacks are added, reading NULL for rows that predate them. NULL keys
never match: a NULL staged key is dropped, a NULL target key stays untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, NullType, NumericType, StructField, StructType

from syncframe.operators.dedup import row_places, rows_at
from syncframe.operators.entries import conform_to_schema


class SchemaDrift(ValueError):
    """A staged column changed type against the target."""


@dataclass(frozen=True)
class Evolution:
    added: tuple[StructField, ...]
    drifted: tuple[tuple[str, DataType, DataType], ...]

    def columns(self, target: StructType) -> StructType:
        return StructType(list(target.fields) + list(self.added))


def _is_void(dt: DataType) -> bool:
    return isinstance(dt, NullType)


def evolve_schema(target: StructType, staging: StructType) -> Evolution:
    """Columns staging adds, with their full types, and columns whose type drifted."""
    have = {f.name: f.dataType for f in target.fields}
    added, drifted = [], []
    for f in staging.fields:
        if f.name not in have:
            added.append(f)
        elif have[f.name] != f.dataType and not _is_void(f.dataType) and not _is_void(have[f.name]):
            drifted.append((f.name, have[f.name], f.dataType))
    return Evolution(tuple(added), tuple(drifted))


def key_condition(t_key: Column, s_key: Column, null_safe: bool) -> Column:
    """Equality on the key; the null-safe form still never matches a NULL staged key."""
    if null_safe:
        return t_key.eqNullSafe(s_key) & s_key.isNotNull()
    return t_key == s_key


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(prefix + c) for c in df.columns])


def _alike(a: DataType, b: DataType) -> bool:
    """Equal types, whatever they say about nulls inside."""
    return a.simpleString() == b.simpleString()


def common_type(a: DataType, b: DataType) -> DataType | None:
    """The type that holds the values of both, or None: lists by element, structs by field, fields of ``a`` first."""
    if _alike(a, b) or _is_void(b):
        return a
    if _is_void(a):
        return b
    if isinstance(a, NumericType) and isinstance(b, NumericType):
        return DoubleType()
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        element = common_type(a.elementType, b.elementType)
        return None if element is None else ArrayType(element)
    if isinstance(a, StructType) and isinstance(b, StructType):
        theirs = {f.name: f.dataType for f in b.fields}
        kinds = {f.name: common_type(f.dataType, theirs[f.name]) if f.name in theirs else f.dataType for f in a.fields}
        kinds = {**kinds, **{n: t for n, t in theirs.items() if n not in kinds}}
        return None if None in kinds.values() else StructType([StructField(n, t) for n, t in kinds.items()])
    return None


def reshaped(value: Column, have: DataType, want: DataType) -> Column:
    """A value under a :func:`common_type` of its own; struct fields that it lacks are NULL."""
    if _alike(have, want):
        return value
    if isinstance(want, ArrayType) and isinstance(have, ArrayType):
        return F.transform(value, lambda x: reshaped(x, have.elementType, want.elementType))
    if isinstance(want, StructType) and isinstance(have, StructType):
        own = {f.name: f.dataType for f in have.fields}
        fields = [
            (reshaped(value.getField(f.name), own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want.fields
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value.cast(want)


def _widened(target: DataFrame, staging: DataFrame, name: str, staged_type: DataType) -> DataFrame:
    """The target, able to take the staged values of a column whose type differs without changing them."""
    kind = target.schema[name].dataType
    if isinstance(kind, (ArrayType, StructType)) and (both := common_type(kind, staged_type)) is not None:
        return target.withColumn(name, reshaped(F.col(f"`{name}`"), kind, both))
    if isinstance(kind, (ArrayType, MapType, StructType)) or isinstance(staged_type, (ArrayType, MapType, StructType)):
        return target
    value = F.col(f"`{name}`")
    if target.where(value.isNotNull()).isEmpty():
        # Nothing has typed the column yet: its first real values do.
        return target.withColumn(name, F.lit(None).cast(staged_type))
    if staging.where(~value.eqNullSafe(value.try_cast(kind).try_cast(staged_type))).isEmpty():
        return target
    if isinstance(kind, NumericType) and isinstance(staged_type, NumericType):
        return target.withColumn(name, value.cast("double"))
    raise SchemaDrift(f"staged values of {name} do not fit {kind.simpleString()}")


def merge_upsert(
    target: DataFrame,
    staging: DataFrame,
    key: str,
    null_safe: bool | None = None,
    conform: bool = False,
) -> DataFrame:
    """The target after upserting ``staging`` on ``key``.

    ``null_safe`` defaults to True for keys starting with ``_``. Type drift
    raises ``SchemaDrift`` unless ``conform`` is set, which coerces staging to
    the target's types first. Values that do not fit widen a numeric column
    to double, and lists and structs by element and field, new fields included;
    any other loss raises ``SchemaDrift`` all the same.
    """
    if null_safe is None:
        null_safe = key.startswith("_")
    evo = evolve_schema(target.schema, staging.schema)
    if evo.drifted:
        if not conform:
            names = ", ".join(f"{n}: {a.simpleString()} -> {b.simpleString()}" for n, a, b in evo.drifted)
            raise SchemaDrift(f"staged columns changed type: {names}")
        for name, _, staged_type in evo.drifted:
            target = _widened(target, staging, name, staged_type)
        tgt_types = {f.name: f for f in target.schema.fields}
        for name, _, staged_type in evo.drifted:
            # The target can hold nested values as they are; conforming would cut them down to one type's shape.
            kind = tgt_types[name].dataType
            both = common_type(kind, staged_type) if isinstance(staged_type, (ArrayType, StructType)) else None
            if both is not None and _alike(both, kind):
                staging = staging.withColumn(name, reshaped(F.col(f"`{name}`"), staged_type, kind))
        conformed = StructType([tgt_types.get(f.name, f) for f in staging.schema.fields])
        staging = conform_to_schema(staging, conformed)
    staged = staging.where(F.col(key).isNotNull()).withColumn("__staged", F.lit(True))
    t = _prefixed(target, "t__")
    s = _prefixed(staged, "s__")
    joined = t.join(s, key_condition(F.col("t__" + key), F.col("s__" + key), null_safe), "full_outer")
    hit = F.coalesce(F.col("s____staged"), F.lit(False))
    out = []
    s_cols = set(staging.columns)
    t_cols = set(target.columns)
    for name in [*target.columns, *[f.name for f in evo.added]]:
        if name in s_cols and name in t_cols:
            c = F.when(hit, F.col("s__" + name)).otherwise(F.col("t__" + name))
        elif name in s_cols:
            c = F.when(hit, F.col("s__" + name))
        else:
            c = F.col("t__" + name)
        out.append(c.alias(name))
    return joined.select(*out)


def untouched_rows(target: DataFrame, staging: DataFrame, key: str) -> DataFrame:
    """The rows of a target read from Parquet files that an upsert of ``staging`` leaves as they are.

    They are found from the keys alone, so the target need not be shuffled.
    """
    return rows_at(target, target.select(key, *row_places()).join(staging.select(key), key, "left_anti"))


def merge_classes(
    target_keys: DataFrame, staging_keys: DataFrame, key: str, null_safe: bool = False
) -> DataFrame:
    """Each key of either side as 'matched', 'new' (staging only) or 'untouched' (target only)."""
    t = target_keys.select(F.col(key).alias("_t")).distinct().withColumn("_in_t", F.lit(True))
    s = staging_keys.select(F.col(key).alias("_s")).where(F.col("_s").isNotNull()).distinct()
    s = s.withColumn("_in_s", F.lit(True))
    joined = t.join(s, key_condition(F.col("_t"), F.col("_s"), null_safe), "full_outer")
    cls = (
        F.when(F.col("_in_t") & F.col("_in_s"), "matched")
        .when(F.col("_in_s"), "new")
        .otherwise("untouched")
    )
    return joined.select(F.coalesce(F.col("_s"), F.col("_t")).alias(key), cls.alias("match_class"))


def merge_counts(classes: DataFrame) -> DataFrame:
    """Updated, inserted and untouched counts of a merge classification, in one row."""
    return classes.agg(
        F.count_if(F.col("match_class") == "matched").alias("updated"),
        F.count_if(F.col("match_class") == "new").alias("inserted"),
        F.count_if(F.col("match_class") == "untouched").alias("untouched"),
    )


def refresh_rows(target: StructType, staging: DataFrame) -> DataFrame:
    """Staged rows under the union of both schemas; target-only columns read NULL."""
    evo = evolve_schema(target, staging.schema)
    cols = []
    s_cols = set(staging.columns)
    for f in evo.columns(target).fields:
        cols.append(F.col(f"`{f.name}`") if f.name in s_cols else F.lit(None).cast(f.dataType).alias(f.name))
    return staging.select(*cols)
