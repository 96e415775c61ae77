"""Revenue attributed to support reps and their managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.money import revenue
from starwright.model import CHANNEL, WEB
from starwright.operators.graphs import find_ancestors
from starwright.operators.joins import lookup_join
from starwright.plans.extracts import Extracts, latest, open_extracts
from starwright.plans.sales import get_sales

EMPLOYEE_ID = "nk_employee_id"


def support_rep_revenue(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return customer count, invoice count and revenue per support rep, channel and year.

    Sales are attributed to each customer's current rep.
    """
    tables = open_extracts(spark, extracts)
    totals = (
        get_sales(tables, customer=[EMPLOYEE_ID])
        .groupBy(EMPLOYEE_ID, CHANNEL, F.year("date_").alias("year_"))
        .agg(
            F.count_distinct("nk_customer_id").alias("customers"),
            F.count_distinct("nk_invoice_id").alias("invoices"),
            revenue().alias("revenue"),
        )
    )
    employee_cols = ["employee_last_name", "employee_title"]
    enriched = lookup_join(
        totals, latest(tables, "employee", employee_cols), EMPLOYEE_ID
    )
    return enriched.select(
        EMPLOYEE_ID,
        CHANNEL,
        "year_",
        *employee_cols,
        "customers",
        "invoices",
        "revenue",
    )


def employee_hierarchy_revenue(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Roll up web revenue through the management hierarchy, returning each employee's own and team revenue.

    ``depth`` is the distance to the root (an employee with no known manager), or null if the path has a cycle.
    """
    tables = open_extracts(spark, extracts)
    ancestors = find_ancestors(
        latest(tables, "employee", ["reports_to"]).toDF("node", "parent")
    )
    sales_by_employee = get_sales(tables, [WEB], customer=[EMPLOYEE_ID]).groupBy(
        F.col(EMPLOYEE_ID).alias("node")
    )
    teams = (
        lookup_join(ancestors, sales_by_employee.agg(revenue().alias("amount")), "node")
        .groupBy(F.col("ancestor").alias(EMPLOYEE_ID))
        .agg(
            F.count("*").alias("team_size"),
            revenue(F.when(F.col("steps") == 0, F.col("amount"))).alias("own_revenue"),
            revenue().alias("team_revenue"),
        )
    )
    depths = ancestors.filter("is_root").select(
        F.col("node").alias(EMPLOYEE_ID), F.col("steps").alias("depth")
    )
    return teams.join(depths, EMPLOYEE_ID, "left").select(
        EMPLOYEE_ID, "depth", *teams.columns[1:]
    )
