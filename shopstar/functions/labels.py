"""Report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstar.functions.text import col_of

# Portuguese month names, January to December, as the revenue-by-month
# report shows them.
MONTH_NAMES = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]


def month_name(month: Column | str) -> Column:
    """Portuguese name of a month number; null outside 1-12 or for null."""
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(number), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), col_of(month).cast("int"))
