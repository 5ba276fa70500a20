"""SQL type compatibility checks based on lower-case type names."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
SAFE = "safe"
CONVERT = "convert"
LOSSY = "lossy"

# Maps each type to its family and its capacity before and after the decimal point: digits for numbers, characters for
# text, fractional-second digits for time. Binary ranges end between powers of ten, so their capacity is fractional.
_PRIMITIVE_TYPES = {
    "smallint": ("number", math.log10(2**15), 0),
    "int": ("number", math.log10(2**31), 0),
    "integer": ("number", math.log10(2**31), 0),
    "bigint": ("number", math.log10(2**63), 0),
    "float": ("number", math.log10(2**53), 0),
    "double": ("number", math.log10(2**53), 0),
    "string": ("text", math.inf, 0),
    "clob": ("text", math.inf, 0),
    "date": ("time", 0, -1),
    "timestamp": ("time", 0, 6),
}
# Float types represent integers exactly up to their capacity, but cast losslessly only to other float types.
_FLOAT_TYPES = ("float", "double")


def type_compatibility(source: Column, target: Column) -> Column:
    """Classify a cast from type ``source`` to type ``target``.

    Returns ``safe`` if the target represents every source value exactly, ``lossy`` if it is in the same family
    (number, text or time) but does not, ``convert`` for any other pair of types, and ``unknown`` if either is null.
    """
    source_capacity = _type_capacity(source)
    target_capacity = _type_capacity(target)
    is_lossless = (source_capacity["before"] <= target_capacity["before"]) & (
        source_capacity["after"] <= target_capacity["after"]
    )
    is_lossless = F.when(
        source.isin(*_FLOAT_TYPES), target.isin(*_FLOAT_TYPES)
    ).otherwise(is_lossless)
    return (
        F.when(source.isNull() | target.isNull(), UNKNOWN)
        .when(source == target, SAFE)
        .when(
            source_capacity["family"] == target_capacity["family"],
            F.when(is_lossless, SAFE).otherwise(LOSSY),
        )
        .otherwise(CONVERT)
    )


def _type_capacity(type_name: Column) -> Column:
    def build_capacity(
        family: str, before: float | Column, after: float | Column
    ) -> Column:
        sizes = (
            F.lit(size).cast("double").alias(field)
            for field, size in (("before", before), ("after", after))
        )
        return F.struct(F.lit(family).alias("family"), *sizes)

    precision, scale = (
        F.regexp_extract(type_name, f"[{delimiter}] *([0-9]+)", 1).try_cast("double")
        for delimiter in "(,"
    )
    return F.coalesce(
        *(
            F.when(type_name == primitive, build_capacity(*spec))
            for primitive, spec in _PRIMITIVE_TYPES.items()
        ),
        F.when(
            type_name.rlike(r"\Adecimal\( *[0-9]+ *, *[0-9]+ *\)\z"),
            build_capacity("number", precision - scale, scale),
        ),
        F.when(
            type_name.rlike(r"\A(var)?char\( *[0-9]+ *\)\z"),
            build_capacity("text", precision, 0),
        ),
        F.when(
            type_name.rlike(r"\Atimestamp\( *[0-9]+ *\)\z"),
            build_capacity("time", 0, precision),
        ),
    )
