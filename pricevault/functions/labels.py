"""Names and display labels of the precious metals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metal codes of the central bank's precious-metal feed and their names in the fact table.
METAL_NAMES = {1: "gold", 2: "silver", 3: "platinum", 4: "palladium"}

# Display labels of the metals (Russian: "<metal> - price per 1 gram (roubles)").
METAL_LABELS = {
    "gold": "Золото — цена за 1 грамм (рубли)",
    "silver": "Серебро — цена за 1 грамм (рубли)",
    "platinum": "Платина — цена за 1 грамм (рубли)",
    "palladium": "Палладий — цена за 1 грамм (рубли)",
}


def metal_name(code: Column) -> Column:
    """Fact code of a metal: its name for codes 1-4, else the code's decimal digits."""
    expr = None
    for num, name in METAL_NAMES.items():
        expr = (F.when(code == num, F.lit(name)) if expr is None
                else expr.when(code == num, F.lit(name)))
    return expr.otherwise(code.cast("string"))


def lookup_label(code: Column, labels: Mapping[str, str] | None = None) -> Column:
    """Label of ``code`` by exact match; an unknown code gives NULL."""
    labels = METAL_LABELS if labels is None else labels
    pairs = []
    for key, value in labels.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), code)
