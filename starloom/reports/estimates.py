"""Sketch-based approximate aggregations and forecasts."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange
from starloom.operators.lookups import lookup
from starloom.operators.series import so_far
from starloom.reports.common import DASHBOARD_PERIOD, order_month
from starloom.storage.checkpoints import freeze
from starloom.warehouse.star import StarSchema

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks m items has an error below (this factor / m) * row count.
_FREQUENT_ITEMS_ERROR = 3.5

MAX_SHIP_DAYS = 120

# Categorical features used to predict shipping time.
_SHIPPING_FEATURES = {
    "shipper": "ship_via",
    "country": "lower(trim(ship_country))",
    "season": "month(order_date)",
}
# Pseudo-count of zero-effect orders, which shrinks the effects of rare values toward zero.
_PRIOR_ORDERS = 3


def distinct_by_month(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Estimate distinct orders, customers and products per month.

    Each task shuffles one small sketch per month. Running customer and product counts are
    computed by merging those sketches.
    """

    def hll_sketch_sql(name: str) -> str:
        hashed_id = f"IF({name}_id IS NULL, NULL, xxhash64({name}_id))"
        return f"hll_sketch_agg({hashed_id}, {_REGISTER_BITS}) AS {name}s"

    monthly_sketches = (
        star.lines(period)
        .groupBy(order_month())
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.expr(hll_sketch_sql(name))
                for name in ("order", "customer", "product")
            ),
        )
    )
    return monthly_sketches.select(
        "month",
        "line_count",
        *(
            F.hll_sketch_estimate(name).alias(name)
            for name in ("orders", "customers", "products")
        ),
        *(
            F.hll_sketch_estimate(so_far(F.hll_union_agg(name), "month")).alias(
                f"running_{name}"
            )
            for name in ("customers", "products")
        ),
    )


def estimate_frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products on at least ``min_share`` of all lines in one pass with a fixed-size sketch.

    The estimation error is at most 10% of ``min_share``, and no product below 80% of that
    threshold is returned.
    """
    tolerance = min_share / 10
    num_candidates = math.ceil(1 / (min_share - 2 * tolerance))
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    return (
        lines.agg(
            F.expr(
                f"approx_top_k(product_id, {num_candidates}, {max_items_tracked}) AS items"
            ),
            F.expr("count(*) AS total_lines"),
        )
        .selectExpr("inline(items) AS (product_id, estimated_lines)", "total_lines")
        .filter(
            F.col("estimated_lines") >= (min_share - tolerance) * F.col("total_lines")
        )
    )


def demand_trend(star: StarSchema, period: DateRange = DASHBOARD_PERIOD) -> DataFrame:
    """Fit a least-squares trend to each product's monthly units and forecast the next month.

    Months without sales count as zero. They add nothing to the sums in the closed-form solution,
    so no product-by-month grid is built, and the arithmetic is exact.
    """
    num_months = period.months
    # Count active months with a bitmap (one bit per month) to avoid a second shuffle.
    active_months_sql = " + ".join(
        f"bit_count(bit_or(IF(month DIV 64 = {word_index}, shiftleft(1L, month % 64), 0)))"
        for word_index in range(num_months // 64 + 1)
    )
    product_stats = (
        star.lines(period)
        .withColumn("month", period.month_number("order_date"))
        .fillna(0, "quantity")
        .groupBy("product_id")
        .agg(
            F.expr("sum(quantity) AS total_units"),
            F.expr(f"{active_months_sql} AS active_months"),
            F.expr(
                f"CAST(sum((2 * month - {num_months + 1}L) * quantity) AS DECIMAL(20, 0)) AS tilt"
            ),
        )
    )
    num_intervals = max(num_months - 1, 1)
    slope_sql = f"6 * tilt / {num_months * num_intervals * (num_months + 1)}"
    forecast_sql = (
        f"(total_units * {num_intervals} + 3 * tilt) / {num_months * num_intervals}"
    )
    return product_stats.selectExpr(
        "product_id",
        "total_units",
        "active_months",
        f"double(round({slope_sql}, 6)) AS slope",
        f"double(round(greatest({forecast_sql}, 0), 6)) AS forecast_units",
    )


def predict_ship_days(orders: DataFrame, cutoff: date = date(1998, 1, 1)) -> DataFrame:
    """Train on orders before ``cutoff`` and predict days to ship for orders on or after it.

    The model is the global mean plus additive shipper, country and season effects, each fitted
    to the residuals of the previous ones. Training scans the orders once and then uses aggregates
    per feature combination. Unseen feature values have zero effect.
    """
    days_to_ship = F.datediff("shipped_date", "order_date")
    order_features = orders.select(
        "order_id",
        "order_date",
        F.when(days_to_ship.between(0, MAX_SHIP_DAYS), days_to_ship).alias(
            "actual_days"
        ),
        *(F.expr(f"{sql} AS {name}") for name, sql in _SHIPPING_FEATURES.items()),
    )
    training = freeze(
        order_features.filter(
            f"order_date < DATE'{cutoff}' AND actual_days IS NOT NULL"
        )
        .groupBy(*_SHIPPING_FEATURES)
        .agg(F.expr("count(*) AS orders"), F.expr("sum(actual_days) AS days")),
        mean=F.expr("1000 * sum(days) DIV sum(orders)"),
    )
    # Predictions are integer thousandths of a day, so they do not depend on summation order.
    mean = F.lit(training.measures["mean"]).cast("bigint")
    training_groups = training.rows.withColumn("predicted", mean)
    predictions = order_features.filter(f"order_date >= DATE'{cutoff}'").withColumn(
        "predicted", mean
    )
    for feature in _SHIPPING_FEATURES:
        effect_sql = (
            f"sum(1000 * days - orders * predicted) DIV (sum(orders) + {_PRIOR_ORDERS})"
        )
        effects = freeze(
            training_groups.groupBy(feature).agg(F.expr(f"{effect_sql} AS effect"))
        )
        training_groups, predictions = (
            lookup(df, effects.join_side(effects.rows), [feature])
            .withColumn("predicted", F.expr("predicted + coalesce(effect, 0)"))
            .drop("effect")
            for df in (training_groups, predictions)
        )
    clamped_sql = f"IF(predicted IS NULL, NULL, least(greatest(predicted / 1000, 0), {MAX_SHIP_DAYS}))"
    return predictions.selectExpr(
        "order_id", "actual_days", f"{clamped_sql} AS predicted_days"
    )
