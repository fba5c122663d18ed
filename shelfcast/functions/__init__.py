"""Column expressions: built-in Spark functions only, so they run inside
whole-stage code generation on the executors."""

from shelfcast.functions.columns import finite_or_null, pair_key
from shelfcast.functions.shops import LOCATION_RULES, shop_city, shop_location

__all__ = [
    "LOCATION_RULES",
    "finite_or_null",
    "pair_key",
    "shop_city",
    "shop_location",
]
