"""Predicates and amount expressions for order event columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ordertide.model import CANCELLED, CREATED, EVENT_TYPES, UPDATED

CENTS_TYPE = "decimal(38,0)"
_PRICE_TYPE = "decimal(26,0)"
# Below this threshold, the sum of ten trillion amounts in cents still fits in 38 digits.
_OVERFLOW_THRESHOLD = 1e23


def all_not_null(*columns: str) -> Column:
    """Return true where all of the columns are non-null."""
    condition = lit(True)
    for name in columns:
        condition &= col(name).isNotNull()
    return condition


def is_creation() -> Column:
    """Return true where `event_type` is exactly CREATED."""
    return col("event_type") == CREATED


def is_update() -> Column:
    """Return true where `event_type` is exactly UPDATED."""
    return col("event_type") == UPDATED


def is_cancellation() -> Column:
    """Return true where `event_type` is exactly CANCELLED."""
    return col("event_type") == CANCELLED


def is_active() -> Column:
    """Return true for any type except CANCELLED, including unknown types; null for a null type."""
    return ~is_cancellation()


def has_known_type() -> Column:
    """Return true where `event_type` is one of the three order lifecycle types."""
    return col("event_type").isin(*EVENT_TYPES)


def order_value() -> Column:
    """Return price times quantity, unrounded; null if either is null."""
    return col("price") * col("quantity")


def live_value() -> Column:
    """Return the order value for active events; null otherwise."""
    return when(is_active(), order_value())


def overflow_cents() -> Column:
    """Return cents as a double if too large for `order_cents`, infinite or NaN; null otherwise."""
    return when(F.abs(order_value()) >= _OVERFLOW_THRESHOLD, order_value() * 100)


def order_cents() -> Column:
    """Return price in cents (rounded half away from zero) times quantity; null if either is null.

    Uses a decimal for exact, overflow-safe sums. Amounts covered by `overflow_cents` become 0.
    """
    price_cents = F.round(col("price") * 100)
    price_decimal = coalesce(
        price_cents.try_cast("bigint").cast(_PRICE_TYPE),
        price_cents.try_cast(_PRICE_TYPE),
    )
    amount = when(overflow_cents().isNull(), price_decimal * col("quantity"))
    return when(
        all_not_null("price", "quantity"), coalesce(amount, lit(0)).cast(CENTS_TYPE)
    )


def effective_cents() -> Column:
    """Return an active order's amount in cents; 0 if it is cancelled or has no amount."""
    return coalesce(when(is_active(), order_cents()), lit(0))


def has_amount_overflow() -> Column:
    """Return true where `effective_cents` omits an amount only `overflow_cents` can represent."""
    return when(is_active(), overflow_cents()).isNotNull()


def cents_to_bigint(total: Column | str, has_overflow: Column) -> Column:
    """Cast a total to bigint; null if out of range or `has_overflow` flags one of its amounts."""
    return when(
        ~has_overflow,
        (col(total) if isinstance(total, str) else total).try_cast("bigint"),
    )
