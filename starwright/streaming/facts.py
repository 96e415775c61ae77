"""Stream store invoice lines into the star schema's fact table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starwright.defaults import RUN_DATE
from starwright.model import CHANNEL, STORE, ids
from starwright.operators.joins import unseen
from starwright.operators.sequences import assign_surrogate_keys
from starwright.plans.dates import add_new_dates
from starwright.plans.extracts import Extracts, latest, open_extracts, per_load
from starwright.plans.facts import (
    HEADER_COLUMNS,
    to_fact_rows,
    get_surrogate_key_maps,
    load_fact_dimensions,
    filter_unloaded_lines,
    get_or_create_fact_table,
    tally_lines,
    drop_resends_after_acceptance,
)
from starwright.plans.reporting import Counts, log_counts
from starwright.plans.sales import (
    ACCEPTED,
    LINE_COLUMNS,
    LINE_ID,
    is_accepted,
    resolve_lines,
)
from starwright.plans.star import join_fact_dimensions, in_channel
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec
from starwright.session import run_concurrently, written
from starwright.sources.catalog import Layer, Table
from starwright.sources.tables import Tables
from starwright.streaming.arrivals import create_stream_writer
from starwright.streaming.playback import replay_in_load_order

STREAMED_LINES = TableSpec(
    "store_lines_streamed",
    [*ids(LINE_ID), Field("loaded_at", "timestamp_ntz")],
    key=[LINE_ID],
)


@dataclass(frozen=True)
class LineLoader:
    """Micro-batch loader for invoice lines. Invoices, dimension keys and the last fact key are read at startup."""

    warehouse: Layer
    facts: Table
    invoices: DataFrame
    keys: tuple[DataFrame, DataFrame]

    @classmethod
    def start(cls, ods: Tables, warehouse: Layer) -> LineLoader:
        """Create a loader. Invoices are written sorted by ID so each batch can skip files outside its ID range."""
        fact_table = get_or_create_fact_table(warehouse)
        fact_table.reserve_keys(fact_table.last_key())
        warehouse.ensure(STREAMED_LINES)
        invoices = written(
            latest(ods, STORE.invoices, HEADER_COLUMNS).orderBy("nk_invoice_id")
        )
        return cls(warehouse, fact_table, invoices, get_surrogate_key_maps(warehouse))

    def load(self, batch: DataFrame) -> Counts:
        """Add missing dates, insert accepted lines not yet loaded, and return processed line counts by outcome."""
        batch_tables = {STORE.lines: batch}
        log_table = self.warehouse.ensure(STREAMED_LINES)
        min_invoice_id, max_invoice_id = batch.agg(
            F.min("invoice_id"), F.max("invoice_id")
        ).first()
        invoices = self.invoices.filter(
            F.col("nk_invoice_id").between(min_invoice_id, max_invoice_id)
        )
        lines = filter_unloaded_lines(
            per_load(batch_tables, STORE.lines, LINE_COLUMNS), self.facts.read(), STORE
        )
        lines = drop_resends_after_acceptance(
            resolve_lines(lines, invoices, *self.keys)
        )
        last_key = self.facts.reserved_key()
        lines = assign_surrogate_keys(
            lines,
            "tk_sales",
            [LOAD_TIMESTAMP, LINE_ID],
            after=last_key,
            where=is_accepted(),
        )
        accepted_df = lines.filter(is_accepted())
        tasks = {
            "days": partial(add_new_dates, accepted_df, self.warehouse),
            "log": partial(
                log_table.append,
                unseen(
                    accepted_df.withColumnRenamed(LOAD_TIMESTAMP, "loaded_at"),
                    log_table.read(),
                    [LINE_ID],
                ),
            ),
            "tally": partial(tally_lines, lines, batch_tables, STORE),
        }
        counts = run_concurrently(self.warehouse.spark, tasks)["tally"][None]
        if counts[ACCEPTED]:
            self.facts.reserve_keys(last_key + counts[ACCEPTED])
            self.facts.append(to_fact_rows(accepted_df, STORE))
        return log_counts(f"{self.facts.name} {STORE.name}", counts)


def store_fact_writer(
    lines: DataFrame,
    ods: Tables,
    warehouse: Layer,
    on_batch: Callable[[int, Counts], None] | None = None,
) -> DataStreamWriter:
    """Create a writer that loads store invoice lines into the fact table.

    Dimensions must already be loaded, and extracts must arrive complete and in order. Lines are deduplicated
    against the fact table, because a watermark would drop sales entered months late.
    ``on_batch`` receives each batch's counts. No other load may write to the fact table while the stream runs.
    """
    loader = LineLoader.start(ods, warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts = loader.load(batch)
        if on_batch:
            on_batch(batch_id, counts)

    return create_stream_writer(lines, warehouse, STREAMED_LINES).foreachBatch(
        process_batch
    )


def get_streamed_facts(warehouse: Tables) -> DataFrame:
    """Return the facts loaded by the stream, with their natural keys and their source extract's load timestamp."""
    facts = join_fact_dimensions(
        warehouse, track=["nk_track_id"], customer=["nk_customer_id"]
    ).filter(in_channel(STORE))
    keys = [
        LINE_ID,
        "tk_sales",
        CHANNEL,
        "nk_invoice_id",
        "nk_track_id",
        "nk_customer_id",
    ]
    return facts.join(warehouse[STREAMED_LINES.name], LINE_ID).select(
        *keys, "quantity", "amount", "date_", "loaded_at"
    )


def stream_store_facts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Stream store invoice lines into a new star schema, restarting between batches, and return the loaded facts."""
    tables = open_extracts(spark, extracts)
    warehouse = Layer.scratch(spark)
    load_fact_dimensions(tables, warehouse, RUN_DATE)
    replay_in_load_order(
        tables,
        [STORE.lines],
        warehouse,
        partial(store_fact_writer, ods=tables, warehouse=warehouse),
    )
    return get_streamed_facts(warehouse)
