"""Schema evolution: merging and comparing the schemas of files written at different times."""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Spark's Parquet reader can widen a stored type to any later type in the same chain.
TYPE_WIDENING_CHAINS = [
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [ByteType(), ShortType(), IntegerType(), DoubleType()],
    [FloatType(), DoubleType()],
    [DateType(), TimestampNTZType()],
]
MAX_DECIMAL_DIGITS = 38


class SchemaConflict(ValueError):
    """Raised when a column has incompatible types across files."""


def widen(old: DataType, new: DataType) -> DataType:
    """Return the narrowest type that can read both types. Struct fields are merged by case-insensitive name."""
    if old == new:
        return old
    if isinstance(old, StructType) and isinstance(new, StructType):
        fields = {field.name.lower(): field for field in old}
        for field in new:
            existing = fields.setdefault(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                existing.name, widen(existing.dataType, field.dataType)
            )
        return StructType(list(fields.values()))
    if isinstance(old, ArrayType) and isinstance(new, ArrayType):
        return ArrayType(widen(old.elementType, new.elementType))
    if isinstance(old, MapType) and isinstance(new, MapType):
        return MapType(
            widen(old.keyType, new.keyType), widen(old.valueType, new.valueType)
        )
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        scale = max(old.scale, new.scale)
        precision = scale + max(old.precision - old.scale, new.precision - new.scale)
        if precision <= MAX_DECIMAL_DIGITS:
            return DecimalType(precision, scale)
    for chain in TYPE_WIDENING_CHAINS:
        if old in chain and new in chain:
            return max(old, new, key=chain.index)
    raise SchemaConflict(
        f"Files hold both {old.simpleString()} and {new.simpleString()} in one column"
    )


def diff_schemas(
    old: StructType, new: StructType
) -> Iterator[tuple[str, str, str | None, str | None]]:
    """Yield (column, change, old type, new type) for each column that was added, removed or retyped."""
    old_fields, new_fields = (
        {field.name.lower(): field for field in schema} for schema in (old, new)
    )
    for key, field in (old_fields | new_fields).items():
        old_type, new_type = (
            fields[key].dataType.simpleString() if key in fields else None
            for fields in (old_fields, new_fields)
        )
        if old_type is None:
            yield field.name, "column_added", None, new_type
        elif new_type is None:
            yield field.name, "column_removed", old_type, None
        elif old_type != new_type:
            yield field.name, "column_retyped", old_type, new_type
