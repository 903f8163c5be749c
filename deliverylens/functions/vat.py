"""Value-added tax included in shelf prices.

Prices include VAT.  A product whose name is exactly one of the reduced-rate
names below carries 10%, anything else 20%; the VAT inside one unit is
``price * r / (100 + r)`` rounded to cents per unit, before any summing.
Matching is exact: case, blanks, suffixes and Unicode normal form all matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 41 staple product names taxed at the reduced 10% rate, as the service lists them.
REDUCED_VAT_NAMES: tuple[str, ...] = (
    "ананас", "апельсины", "арбуз", "баранина", "батон", "бублики", "вафли",
    "виноград", "говядина", "горох", "гречка", "груши", "йогурт", "курица",
    "лаваш", "лепешка", "макароны", "мандарины", "масло кунжутное",
    "масло льняное", "масло оливковое", "масло подсолнечное", "молоко", "мука",
    "овсянка", "рис", "рыба вяленая", "рыба копченая", "сахар", "свинина",
    "сгущенка", "семечки", "сливки", "сметана", "соль", "сосиски", "сухарики",
    "сушки", "хлеб", "шпроты", "яблоки",
)

REDUCED_RATE = 10
STANDARD_RATE = 20


def vat_rate(name: Column | str = "name",
             reduced_names: Iterable[str] = REDUCED_VAT_NAMES,
             reduced: int = REDUCED_RATE, standard: int = STANDARD_RATE) -> Column:
    """Integer VAT rate for a product name (a NULL name gets the standard rate)."""
    n = F.col(name) if isinstance(name, str) else name
    return (F.when(n.isin(list(reduced_names)), F.lit(reduced))
            .otherwise(F.lit(standard)).cast("int"))


def unit_vat(price: Column | str = "price", rate: Column | str = "vat_rate") -> Column:
    """VAT included in one unit, ``round(price * rate / (100 + rate), 2)``, exact.

    The price is widened before the division so the quotient keeps enough
    digits for a correct half-away-from-zero rounding of ties such as 5.005.
    """
    p = (F.col(price) if isinstance(price, str) else price).cast("decimal(20,2)")
    r = (F.col(rate) if isinstance(rate, str) else rate).cast("decimal(5,0)")
    return F.round(p * r / (F.lit(100).cast("decimal(5,0)") + r), 2).cast("decimal(38,2)")
