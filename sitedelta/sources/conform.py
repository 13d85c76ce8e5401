"""Cast source data to a declared schema and report values that fail validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

_NUMERIC_TYPES = (NumericType, BooleanType)
_TEMPORAL_TYPES = (DateType, TimestampNTZType)
_TEXT_TYPES = (StringType, BinaryType)
# At or above these magnitudes, floating-point values may already have lost precision upstream.
_EXACT_INTEGER_LIMITS = {FloatType(): 2.0**24, DoubleType(): 2.0**53}
_TIMEZONE_PATTERN = r":[0-9.]+ *[-+A-Za-z]"


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast to the target type, or return null if that would round, truncate or drop a time zone."""
    if source_type == target_type:
        return value
    if isinstance(target_type, StringType) and isinstance(
        source_type, _NUMERIC_TYPES + _TEMPORAL_TYPES + _TEXT_TYPES
    ):
        return F.try_validate_utf8(value.cast(target_type))
    type_family = next(
        (
            types
            for types in (_NUMERIC_TYPES, _TEMPORAL_TYPES)
            if isinstance(target_type, types)
        ),
        (),
    )
    if type_family and isinstance(source_type, _TEXT_TYPES):
        wide_type = (
            DecimalType(38, 18) if type_family is _NUMERIC_TYPES else TimestampNTZType()
        )
        text = value.cast("string")
        return cast_lossless(
            F.when(~text.rlike(_TIMEZONE_PATTERN), text.try_cast(wide_type)),
            wide_type,
            target_type,
        )
    if not isinstance(source_type, type_family):
        return F.lit(None).cast(target_type)
    is_exact = value.try_cast(target_type).try_cast(source_type) == value
    if (
        source_type in _EXACT_INTEGER_LIMITS
        and target_type not in _EXACT_INTEGER_LIMITS
    ):
        is_exact &= F.abs(value) < _EXACT_INTEGER_LIMITS[source_type]
    return F.when(is_exact, value.try_cast(target_type))


def conform_to_schema(
    source_df: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Return each row of a file scan as a typed ``row`` struct and as raw JSON in ``delivered``.

    ``misfits`` lists the columns that failed to cast and are null in ``row``, plus any null
    ``required`` columns. ``kept`` is false if a required column is null. Blank strings become null
    in non-string columns. Missing columns are null, and undeclared columns are left out of ``row``.
    """
    source_fields = {field.name.lower(): field for field in source_df.schema}
    values, violations = {}, []
    for field in schema:
        source_field = source_fields.get(field.name.lower())
        raw_value = (
            F.col(f"`{source_field.name}`")
            if source_field
            else F.lit(None).cast(field.dataType)
        )
        value = values[field.name] = cast_lossless(
            raw_value, (source_field or field).dataType, field.dataType
        )
        if field.name in required:
            violations.append(F.when(value.isNull(), field.name))
        elif source_field and source_field.dataType != field.dataType:
            is_non_blank = F.trim(raw_value.cast("string")) != ""
            violations.append(F.when(is_non_blank & value.isNull(), field.name))
    return source_df.select(
        F.struct(*(value.alias(name) for name, value in values.items())).alias("row"),
        F.col("_metadata.file_path").alias("file"),
        F.concat_ws(",", *violations).alias("misfits"),
        F.array_min(
            F.array(F.lit(True), *(values[c].isNotNull() for c in required))
        ).alias("kept"),
        F.to_json(F.struct("*")).alias("delivered"),
    )
