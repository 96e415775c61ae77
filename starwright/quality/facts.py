"""Line-level reconciliation of stored facts against both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.labels import matching_labels
from starwright.functions.money import REVENUE_TYPE
from starwright.model import CHANNEL, DIM_CUSTOMER, DIM_TRACK, FACT_SALES, WEB
from starwright.operators.joins import lookup_join
from starwright.plans.extracts import Extracts, get_legacy_star, open_extracts
from starwright.plans.sales import LINE_ID, get_sales
from starwright.sources.tables import Tables

_COMPARED_COLUMNS = {"date": "date_", "quantity": "quantity", "amount": "amount"}
_DIMENSIONS = {
    "track": (DIM_TRACK, "nk_track_id"),
    "customer": (DIM_CUSTOMER, "nk_customer_id"),
}


def compare_facts(star: Tables, ods: Tables) -> DataFrame:
    """Return the lines whose facts are ``missing``, ``extra`` or ``duplicated``, or whose only fact ``differs`` from the source.

    ``differences`` lists the mismatched fields. The star schema may be arbitrarily corrupt, so a surrogate key is valid if
    any dimension row maps it to the sale's natural key. Matching lines are omitted, and neither input is modified.
    """
    line_key = [CHANNEL, LINE_ID]
    facts = star[FACT_SALES.name].withColumn(
        CHANNEL, F.coalesce(CHANNEL, F.lit(WEB.name))
    )
    stored_facts = facts.groupBy(*line_key).agg(
        F.count("*").alias("stored_rows"),
        F.sum("amount").cast(REVENUE_TYPE).alias("stored_amount"),
        *[
            F.max(name).alias(name)
            for name in ("tk_track", "tk_customer", *_COMPARED_COLUMNS.values())
        ],
    )
    source_sales = get_sales(ods).select(
        *line_key,
        "nk_track_id",
        "nk_customer_id",
        F.struct(*_COMPARED_COLUMNS.values()).alias("sale"),
    )
    joined = stored_facts.join(source_sales, line_key, "full")
    mismatches = {}
    for label, (dimension, natural_key) in _DIMENSIONS.items():
        join_keys = [*dimension.key, natural_key]
        joined = lookup_join(
            joined,
            star[dimension.name]
            .select(*join_keys, F.lit(True).alias(label))
            .distinct(),
            join_keys,
        )
        mismatches[label] = F.isnull(label)
    mismatches |= {
        label: ~F.col(name).eqNullSafe(F.col("sale")[name])
        for label, name in _COMPARED_COLUMNS.items()
    }
    differences = matching_labels(mismatches)
    problem = (
        F.when(F.isnull("stored_rows"), "missing")
        .when(F.isnull("sale"), "extra")
        .when(F.col("stored_rows") > 1, "duplicated")
        .when(differences != "", "differs")
    )
    return joined.filter(problem.isNotNull()).select(
        *line_key,
        problem.alias("problem"),
        F.when(problem == "differs", differences).alias("differences"),
        F.zeroifnull("stored_rows").alias("stored_rows"),
        "stored_amount",
        F.col("sale.amount").alias("source_amount"),
    )


def reconcile_stored_facts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Reconcile the facts in the ``old_`` tables with the sales from both sources, and return the discrepancies."""
    tables = open_extracts(spark, extracts)
    return compare_facts(get_legacy_star(tables), tables)
