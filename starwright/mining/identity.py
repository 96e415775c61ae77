"""Identity resolution: link customer accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.operators.graphs import connected_components
from starwright.operators.joins import lookup_join
from starwright.plans.extracts import Extracts, latest, open_extracts

CUSTOMER_ID = "nk_customer_id"
MIN_PHONE_DIGITS = 7


def extract_contact_keys(customers: DataFrame) -> DataFrame:
    """Return each customer's valid, normalised ``contact`` values, dropping placeholders such as ``n/a``.

    E-mail keys contain an ``@`` and phone keys contain only digits, so the two never collide.
    """
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contact_keys = F.array(
        F.when(email.contains("@"), email),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    return customers.select(
        CUSTOMER_ID, F.explode(contact_keys).alias("contact")
    ).filter(F.isnotnull("contact"))


def customer_identity_groups(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Group the accounts that share an e-mail address or phone number, directly or transitively.

    ``group_id`` is the group's minimum customer id. Accounts link only to the minimum id with the same
    contact, so the edge count is linear in the number of accounts that share it.
    """
    tables = open_extracts(spark, extracts)
    keys_df = extract_contact_keys(latest(tables, "web_customer", ["phone", "email"]))
    stats_df = keys_df.groupBy("contact").agg(
        F.min(CUSTOMER_ID).alias("lowest"), F.count("*").alias("accounts")
    )
    edges = lookup_join(
        keys_df, stats_df.filter(F.col("accounts") > 1), "contact", "inner"
    ).select(CUSTOMER_ID, "lowest")

    components_df = connected_components(edges).toDF(CUSTOMER_ID, "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    groups_df = latest(tables, "web_customer", []).join(
        components_df, CUSTOMER_ID, "left"
    )
    groups_df = groups_df.withColumn("group_id", F.coalesce("group_id", CUSTOMER_ID))
    return lookup_join(groups_df, group_sizes_df, "group_id").fillna(1, ["group_size"])
