"""Order-line revenue measures derived from ``unit_price``, ``quantity`` and ``discount``."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS_PER_UNIT = 10_000


def line_total() -> Column:
    """Return the line revenue after discount as a double, or null if any input is null."""
    return F.expr("double(unit_price) * quantity * (1 - double(discount))")


def discount_basis_points() -> Column:
    """Round the discount to whole basis points, removing its 32-bit float precision error."""
    return F.expr(
        f"bigint(double(discount) * {BASIS_POINTS_PER_UNIT} + signum(discount) / 2)"
    )


def exact_revenue() -> Column:
    """Sum the line totals in decimal arithmetic, for totals that must reconcile to the cent."""
    scaled_total = F.col("unit_price") * (
        F.col("quantity") * (BASIS_POINTS_PER_UNIT - discount_basis_points())
    )
    return F.sum(scaled_total).cast("decimal(33,4)") * F.lit(
        1 / Decimal(BASIS_POINTS_PER_UNIT)
    )
