"""Load the sales fact table: one row per channel and invoice line, with a shared surrogate key sequence.

A channel is either fully reloaded, which picks up source corrections, or loaded append-only,
which inserts each line once and never updates it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.defaults import RUN_DATE
from starwright.functions.money import line_amount
from starwright.model import (
    CHANNEL,
    DIM_CUSTOMER,
    DIM_TRACK,
    FACT_SALES,
    STORE,
    WEB,
    Channel,
)
from starwright.operators.joins import lookup_join, union_by_name, unseen
from starwright.operators.sequences import assign_surrogate_keys
from starwright.operators.snapshots import get_latest_load_time
from starwright.operators.versions import window_by_load
from starwright.plans.customers import load_customers
from starwright.plans.dates import add_new_dates
from starwright.plans.dimensions import get_active_versions
from starwright.plans.extracts import (
    Extracts,
    latest,
    get_latest_prefiltered,
    open_extracts,
    per_load,
)
from starwright.plans.reporting import Counts, log_counts
from starwright.plans.sales import (
    BILLING_COLUMNS,
    INVOICE_COLUMNS,
    LINE_COLUMNS,
    LINE_ID,
    is_accepted,
    resolve_lines,
    get_lines_without_id,
)
from starwright.plans.star import join_fact_dimensions, in_channel, row_checksum
from starwright.plans.tracks import load_tracks
from starwright.schema import LOAD_TIMESTAMP
from starwright.session import run_concurrently, materialize
from starwright.sources.catalog import Layer, Table
from starwright.sources.tables import Tables

HEADER_COLUMNS = [*INVOICE_COLUMNS, *BILLING_COLUMNS]


def get_or_create_fact_table(warehouse: Layer) -> Table:
    """Return the fact table, creating it if needed and adding the channel and unit price columns to older schemas."""
    facts = warehouse.ensure(FACT_SALES)
    facts.add_columns(FACT_SALES.fields)
    return facts


def get_surrogate_key_maps(warehouse: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the natural-to-surrogate key mappings for active track versions and for customers."""
    tracks = get_active_versions(warehouse[DIM_TRACK.name]).select(
        "nk_track_id", "tk_track"
    )
    return tracks, warehouse[DIM_CUSTOMER.name].select("nk_customer_id", "tk_customer")


def get_latest_lines(
    ods: Tables, channel: Channel = WEB, since: Column | None = None
) -> DataFrame:
    """Return the latest row per invoice line with the columns facts need. For ``since``, see ``drop_superseded``."""
    return get_latest_prefiltered(ods, channel.lines, LINE_COLUMNS, since)


def get_latest_invoices(
    ods: Tables, channel: Channel = WEB, since: Column | None = None
) -> DataFrame:
    """Return the latest row per invoice with the columns facts need. For ``since``, see ``drop_superseded``."""
    return get_latest_prefiltered(ods, channel.invoices, HEADER_COLUMNS, since)


def reload_facts(
    ods: Tables,
    warehouse: Layer,
    channel: Channel = WEB,
    keep_other_channels: bool = True,
    lines: DataFrame | None = None,
    invoices: DataFrame | None = None,
    last_key: int | None = None,
) -> Counts:
    """Reload a channel's facts from the latest source rows and return line counts by outcome.

    Previously loaded lines keep their surrogate keys. Keys of lines that are no longer valid sales
    are never reused. Only months with changes are rewritten.
    ``lines`` and ``invoices`` accept precomputed results of ``get_latest_lines`` and ``get_latest_invoices``.
    ``last_key`` accepts the fact table's ``last_key()``, which must have been read after its most recent load.
    """
    facts = get_or_create_fact_table(warehouse)
    last_key = facts.last_key() if last_key is None else last_key
    existing = facts.read()
    is_first_load = facts.is_empty()
    # Lines and invoices share a load timestamp, so read the latest one from the smaller table.
    since = get_latest_load_time(ods[channel.invoices])
    lines = get_latest_lines(ods, channel, since) if lines is None else lines
    invoices = (
        get_latest_invoices(ods, channel, since) if invoices is None else invoices
    )
    if not is_first_load:
        lines = lines.join(
            existing.filter(in_channel(channel)).select(LINE_ID, "tk_sales"),
            LINE_ID,
            "left",
        )
    lines = resolve_lines(lines, invoices, *get_surrogate_key_maps(warehouse))
    lines = lines.drop("nk_track_id", *INVOICE_COLUMNS)
    lines = assign_surrogate_keys(
        lines, "tk_sales", [LINE_ID], after=last_key, where=is_accepted()
    )
    rows = to_fact_rows(lines.filter(is_accepted()), channel)

    if keep_other_channels and not is_first_load:
        write = partial(_replace_channel, facts, rows, channel)
    else:
        write = partial(facts.overwrite, rows)
    facts.reserve_keys(last_key)
    results = run_concurrently(
        warehouse.spark,
        {"write": write, "tally": partial(tally_lines, lines, ods, channel)},
    )
    return log_counts(f"{facts.name} {channel.name}", results["tally"][None])


def append_facts(
    ods: Tables, warehouse: Layer, channel: Channel = STORE, last_key: int | None = None
) -> Counts:
    """Append a channel's new sales from the latest source rows and return counts of the new lines by outcome.

    The load is idempotent: existing facts are never updated, and rejected lines are retried on the next run.
    For ``last_key``, see ``reload_facts``.
    """
    facts = get_or_create_fact_table(warehouse)
    lines = filter_unloaded_lines(
        latest(ods, channel.lines, LINE_COLUMNS),
        _read_channel_facts(facts, channel),
        channel,
    )
    lines = resolve_lines(
        lines,
        latest(ods, channel.invoices, HEADER_COLUMNS),
        *get_surrogate_key_maps(warehouse),
    )
    return log_counts(
        f"{facts.name} {channel.name}",
        _append_lines(facts, lines, ods, channel, last_key=last_key)[None],
    )


def append_extracts(
    extracts: Tables, warehouse: Layer, channel: Channel = STORE
) -> dict[datetime, Counts]:
    """Backfill multiple extracts in one pass, equivalent to running ``append_facts`` on each in order.

    A line's invoice must be in the same extract. Each line is loaded from the first extract in which
    it is accepted. Returns counts for each extract that had candidate lines.
    """
    facts = get_or_create_fact_table(warehouse)
    lines = filter_unloaded_lines(
        per_load(extracts, channel.lines, LINE_COLUMNS), facts.read(), channel
    )
    invoices = per_load(extracts, channel.invoices, HEADER_COLUMNS)
    lines = drop_resends_after_acceptance(
        resolve_lines(
            lines, invoices, *get_surrogate_key_maps(warehouse), within=[LOAD_TIMESTAMP]
        )
    )
    counts = _append_lines(facts, lines, extracts, channel, by_extract=True)
    return {
        load_time: log_counts(
            f"{facts.name} {channel.name} {load_time}", counts[load_time]
        )
        for load_time in sorted(counts)
    }


def merge_sales(
    sales: DataFrame,
    ods: Tables,
    warehouse: Layer,
    correct: bool,
    channel: Channel = STORE,
) -> Counts:
    """Merge sales validated by another job, given as one row per line with natural keys, price, quantity and date.

    New facts get the stored dimension keys, their invoice's latest billing address and the next ``tk_sales``.
    With ``correct``, this is an upsert: updated facts keep their surrogate key and, if the track is unchanged,
    their track version. Sales with no matching track or customer dimension row are skipped until a later call.
    """
    facts, (tracks, customers) = get_or_create_fact_table(
        warehouse
    ), get_surrogate_key_maps(warehouse)
    if not correct:
        sales = filter_unloaded_lines(sales, facts.read(), channel)
    rows = lookup_join(
        lookup_join(sales, tracks, "nk_track_id", "inner"),
        customers,
        "nk_customer_id",
        "inner",
    )
    rows = lookup_join(
        rows,
        latest(ods, channel.invoices, ["invoice_date", *BILLING_COLUMNS]),
        "nk_invoice_id",
    )
    existing = join_fact_dimensions(warehouse, track=["nk_track_id"]).filter(
        in_channel(channel)
    )
    existing = existing.select(
        LINE_ID, "tk_sales", F.struct("nk_track_id", "tk_track").alias("was")
    )
    track_key = F.expr("if(was.nk_track_id = nk_track_id, was.tk_track, tk_track)")
    rows = rows.join(existing, LINE_ID, "left").withColumns(
        {"tk_track": track_key, "amount": line_amount()}
    )
    rows = assign_surrogate_keys(rows, "tk_sales", [LINE_ID], after=facts.last_key())

    sold_at = F.expr(
        "if(date(invoice_date) = date_, invoice_date, CAST(date_ AS timestamp_ntz))"
    )
    add_new_dates(rows.withColumn("invoice_date", sold_at), warehouse)
    inserted_count, matched_count = rows.agg(
        F.count_if(F.isnull("was")), F.count("was")
    ).first()
    if matched_count:
        unchanged = facts.read().filter(in_channel(channel)).join(rows, LINE_ID, "anti")
        _replace_channel(
            facts,
            materialize(to_fact_rows(rows, channel).unionByName(unchanged)),
            channel,
        )
    elif inserted_count:
        facts.append(to_fact_rows(rows, channel))
    return log_counts(
        f"{facts.name} {channel.name}",
        {"inserted": inserted_count, "already_loaded": matched_count},
    )


def has_fact_dimensions(warehouse: Layer) -> bool:
    """Return whether the track and customer dimensions required to load facts exist."""
    return DIM_TRACK.name in warehouse and DIM_CUSTOMER.name in warehouse


def _read_channel_facts(facts: Table, channel: Channel) -> DataFrame:
    """Read a channel's facts. If there are none, ``limit(0)`` lets the optimizer prune the downstream comparison."""
    existing = facts.read().filter(in_channel(channel))
    return existing.limit(0) if existing.isEmpty() else existing


def _replace_channel(facts: Table, rows: DataFrame, channel: Channel) -> None:
    """Overwrite the channel's months whose checksums changed, or the whole table if not partitioned by channel."""
    existing = facts.read()
    if CHANNEL not in facts.partition_columns:
        facts.overwrite(union_by_name([rows, existing.filter(~in_channel(channel))]))
        return
    checksum = row_checksum(FACT_SALES.columns).cast("decimal(38,0)")
    checksums = rows.select(facts.slice, checksum).union(
        existing.filter(in_channel(channel)).select(facts.slice, -checksum)
    )
    differences = (
        checksums.toDF("month", "checksum").groupBy("month").sum("checksum").collect()
    )
    facts.overwrite_slices(
        rows, [month for month, difference in differences if difference], channel.name
    )


def drop_resends_after_acceptance(lines: DataFrame) -> DataFrame:
    """Drop duplicates of a line that arrive after the first extract in which it is accepted."""
    running_accepted_count = F.count_if(is_accepted()).over(window_by_load(LINE_ID))
    already_accepted = running_accepted_count > is_accepted().cast("int")
    return (
        lines.withColumn("_resend", already_accepted)
        .filter(~F.col("_resend"))
        .drop("_resend")
    )


def to_fact_rows(sales: DataFrame, channel: Channel) -> DataFrame:
    """Project keyed sales to the fact schema, adding the channel and nulling the unit price if it doesn't record one."""
    price = F.when(F.lit(channel.records_unit_price), F.col("unit_price"))
    return sales.withColumns(
        {CHANNEL: F.lit(channel.name), "unit_price": price}
    ).select(*FACT_SALES.columns)


def filter_unloaded_lines(
    lines: DataFrame, facts: DataFrame, channel: Channel
) -> DataFrame:
    """Return the lines with no fact in this channel. Line IDs are only unique within a channel."""
    return unseen(lines, facts.filter(in_channel(channel)), [LINE_ID])


def _append_lines(
    facts: Table,
    lines: DataFrame,
    ods: Tables,
    channel: Channel,
    by_extract: bool = False,
    last_key: int | None = None,
) -> dict[datetime | None, Counts]:
    last_key = facts.last_key() if last_key is None else last_key
    order_by = [LOAD_TIMESTAMP, LINE_ID] if by_extract else [LINE_ID]
    lines = assign_surrogate_keys(
        lines, "tk_sales", order_by, after=last_key, where=is_accepted()
    )
    write = partial(facts.append, to_fact_rows(lines.filter(is_accepted()), channel))
    count_lines = partial(tally_lines, lines, ods, channel, by_extract)
    return run_concurrently(facts.spark, {"write": write, "tally": count_lines})[
        "tally"
    ]


def tally_lines(
    lines: DataFrame, ods: Tables, channel: Channel, by_extract: bool = False
) -> dict[datetime | None, Counts]:
    """Count line outcomes and sale amount overflows, keyed by load time if ``by_extract``, otherwise by ``None``."""
    is_overflow = (
        is_accepted()
        & F.isnull("amount")
        & F.isnotnull("unit_price")
        & F.isnotnull("quantity")
    )
    outcome_counts = (
        union_by_name([lines, get_lines_without_id(ods, channel)])
        .groupBy(F.col(LOAD_TIMESTAMP) if by_extract else F.lit(None), "outcome")
        .agg(F.count("*"), F.count_if(is_overflow))
    )
    counts = defaultdict(Counter)
    for load_time, outcome, line_count, overflow_count in outcome_counts.collect():
        counts[load_time] += Counter(
            {outcome: line_count, "overflowing_amount": overflow_count}
        )
    return counts


def load_fact_dimensions(
    ods: Tables, warehouse: Layer, run_date: date, customers: DataFrame | None = None
) -> None:
    """Load the track and customer dimensions without reading their parent tables, preserving stored names.

    ``customers`` accepts a precomputed result of ``get_customer_details``.
    """
    tasks = {
        DIM_TRACK.name: partial(
            load_tracks, ods, warehouse, run_date, read_parents=False
        ),
        DIM_CUSTOMER.name: partial(
            load_customers, ods, warehouse, read_employees=False, details=customers
        ),
    }
    run_concurrently(warehouse.spark, tasks)


def fact_sales_full(
    spark: SparkSession, extracts: Extracts, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a full load of the web facts and return them, with the track, customer and amount of each invoice line."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_fact_dimensions(tables, warehouse, run_date)
    reload_facts(tables, warehouse)
    return warehouse[FACT_SALES.name].select(*FACT_SALES.columns)


def fact_sales_incremental(
    spark: SparkSession, extracts: Extracts, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the web facts, append the overlapping store extracts without duplicates, and return the store facts."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_fact_dimensions(tables, warehouse, run_date)
    reload_facts(tables, warehouse)
    append_extracts(tables, warehouse)
    return (
        warehouse[FACT_SALES.name].filter(in_channel(STORE)).select(*FACT_SALES.columns)
    )
