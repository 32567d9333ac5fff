"""Reports on employees, sales territories and the reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import DateRange
from starloom.functions.text import full_name
from starloom.operators import hierarchy
from starloom.operators.lookups import lookup
from starloom.reports.common import DASHBOARD_PERIOD, running_member_metrics, totals
from starloom.warehouse.model import EMPLOYEE, TERRITORY
from starloom.warehouse.star import StarSchema


def running_employees(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Count employees by month of first sale, with cumulative count and revenue per employee."""
    return running_member_metrics(star, EMPLOYEE, period)


def employee_performance(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Return revenue and order count by employee name."""
    orders = star.orders(period).withColumn("orders", F.lit(1))
    employees = star.named(
        totals(orders, [EMPLOYEE.key], "revenue", "orders"), EMPLOYEE
    )
    return totals(employees, ["employee_name"], "revenue", "orders")


def directory(star: StarSchema) -> DataFrame:
    """List current employees by id with their titles and photo links, excluding inferred members."""
    return (
        star.members(EMPLOYEE)
        .filter("is_current = 1 AND is_inferred = 0")
        .withColumn("employee_name", full_name())
        .select(
            "employee_id", "employee_name", "title", "photo_url", "photo_object_key"
        )
        .orderBy("employee_id")
    )


def territory_revenue(
    star: StarSchema, period: DateRange = DASHBOARD_PERIOD
) -> DataFrame:
    """Attribute revenue to territories using current employee assignments.

    ``full_revenue`` credits an employee's entire revenue to each of their territories.
    ``shared_revenue`` allocates it evenly across them, so it sums without double counting.
    """
    assignments = star.named(star.assignments(), EMPLOYEE)
    territory_counts = assignments.groupBy("employee_id").agg(
        F.count("*").alias("territories")
    )
    territory_totals = (
        lookup(
            assignments, _with_revenue(territory_counts, star, period), ["employee_id"]
        )
        .groupBy(TERRITORY.key)
        .agg(
            F.expr("count(*) AS employees"),
            F.expr("sum(revenue) AS full_revenue"),
            F.expr("sum(revenue / territories) AS shared_revenue"),
        )
    )
    return lookup(territory_totals, star.members(TERRITORY), [TERRITORY.key]).select(
        "territory_id",
        "region_description",
        "employees",
        "full_revenue",
        "shared_revenue",
    )


def organisation(star: StarSchema) -> DataFrame:
    """Resolve each employee's management chain: root, depth and path, or the cycle it reaches."""
    chains = hierarchy.resolve_hierarchy(star.reporting_lines().toDF("id", "parent"))
    return chains.toDF(
        "employee_id",
        "manager_id",
        "status",
        "root_id",
        "depth",
        "path",
        "direct_reports",
    )


def team_revenue(star: StarSchema, period: DateRange = DASHBOARD_PERIOD) -> DataFrame:
    """Return each employee's own revenue, with team size and revenue rolled up the hierarchy."""
    nodes = _with_revenue(star.reporting_lines(), star, period).toDF(
        "id", "parent", "value"
    )
    return hierarchy.roll_up(nodes).toDF(
        "employee_id", "own_revenue", "team_size", "team_revenue"
    )


def _with_revenue(
    employees: DataFrame, star: StarSchema, period: DateRange
) -> DataFrame:
    revenue = totals(star.sales(period), ["employee_id"], "revenue")
    return employees.join(revenue, "employee_id", "left").fillna(0, "revenue")
