"""Convert a raw extract to typed rows without failing on invalid values."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, when

from martkit.functions.labels import all_matching_labels


@dataclass(frozen=True)
class Field:
    """An output column derived from `source`, which defaults to `name`.

    `convert` is a type to cast to, or a parser that returns null for invalid input. `default`
    fills missing values only, never values that failed to convert.
    """

    name: str
    convert: str | Callable[[Column], Column] | None = None
    source: str | None = None
    default: object = None


def prepare_rows(
    df: DataFrame, fields: Sequence[Field], where: Column | None = None
) -> DataFrame:
    """Filter raw rows by `where`, then select `fields` and a `cast_errors` array.

    `cast_errors` lists the fields that failed to convert. Nulls and blank strings are not errors.
    """
    conversions, output_cols, cast_errors = {}, [], {}
    for field in fields:
        raw = value = col(field.source or field.name)
        is_missing = raw.isNull()
        if convert := field.convert:
            temp_name = f"_{field.name}_converted"
            conversions[temp_name] = (
                convert(raw) if callable(convert) else raw.try_cast(convert)
            )
            value = col(temp_name)
            is_missing = value.isNull() & (
                is_missing | (trim(raw.cast("string")) == "")
            )
            cast_errors[field.name] = value.isNull() & ~is_missing
        if field.default is not None:
            value = when(is_missing, lit(field.default)).otherwise(value)
        output_cols.append(value.alias(field.name))
    filtered = df if where is None else df.filter(where)
    return filtered.withColumns(conversions).select(
        *output_cols, all_matching_labels(cast_errors).alias("cast_errors")
    )
