"""Product weight expressions: free-form weight text to kilograms and a
shipping weight class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilograms per unit, matched without regard to case; any other unit weighs 0.
UNIT_TO_KG = {"kg": 1.0, "g": 0.001, "ml": 0.001, "oz": 0.0283495231}

# Shipping classes by lower bound in kilograms, heaviest first.
WEIGHT_CLASSES = [(140.0, "Truck_Required"), (40.0, "Heavy"), (2.0, "Mid_Sized"), (None, "Light")]
UNKNOWN_CLASS = "Unknown"

# "12 x 100g": a whole-text multipack of k items of a units each.
MULTIPACK_PATTERN = r"^([0-9]+) *x *([0-9]+)([A-Za-z]+)\z"
# "1.25kg", "77g .": a leading number directly followed by a unit.
SIMPLE_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)([A-Za-z]+)"


def unit_factor(unit: Column) -> Column:
    """Kilograms per unit; 0.0 for an unknown unit."""
    pairs = []
    for name, factor in UNIT_TO_KG.items():
        pairs += [F.lit(name), F.lit(factor)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.lower(unit)), F.lit(0.0))


def weight_to_kg(text: Column) -> Column:
    """Weight text to kilograms.

    A whole-text multipack ``k x a<unit>`` is tried first, then a leading
    ``<number><unit>``; anything else (a malformed number, a space before the
    unit, no unit) is null.
    """
    count = F.regexp_extract(text, MULTIPACK_PATTERN, 1).try_cast("double")
    each = F.regexp_extract(text, MULTIPACK_PATTERN, 2).try_cast("double")
    pack_unit = F.regexp_extract(text, MULTIPACK_PATTERN, 3)
    number = F.regexp_extract(text, SIMPLE_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(text, SIMPLE_PATTERN, 2)
    return (
        F.when(text.rlike(MULTIPACK_PATTERN), (count * each) * unit_factor(pack_unit))
        .when(text.rlike(SIMPLE_PATTERN), number * unit_factor(unit))
    )


def weight_category(kg: Column) -> Column:
    """Shipping class of a weight in kilograms; null is ``Unknown``."""
    value = F.when(~F.isnan(kg), kg)
    expr = None
    for bound, label in WEIGHT_CLASSES:
        condition = value >= bound if bound is not None else value.isNotNull()
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return expr.otherwise(UNKNOWN_CLASS)
