"""Tests for migrating a legacy star schema."""

import uuid

import pytest
from starwright.model import FACT_SALES
from starwright.plans import migration
from starwright.plans.extracts import get_legacy_star, open_extracts
from starwright.plans.migration import migrate_star
from starwright.session import materialize
from tests.support import get_shuffle_partitionings


def test_migration_shuffles_full_fact_rows_at_most_once(
    spark, layer, awkward, monkeypatch
):
    tables = open_extracts(spark, awkward)
    shuffles = []

    def spy_materialize(df):
        shuffles.extend(get_shuffle_partitionings(df, "billing_address"))
        return materialize(df)

    monkeypatch.setattr(migration, "materialize", spy_materialize)
    assert (
        migrate_star(get_legacy_star(tables), tables, layer)[FACT_SALES.name]["dropped"]
        > 0
    )
    assert len(shuffles) <= 1
