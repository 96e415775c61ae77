"""Main text extraction from web pages using per-host wrapper induction.

A first pass infers each host's template by counting the values at each DOM path across its distinct articles. This
shuffles only hashes. Pages are then shuffled once, by host, and sorted by URL so that pages with the same layout are
adjacent. Each group of adjacent pages is aligned to locate the remaining article text, so a task holds no more than
one group and its host's template. Large hosts are salted across several shards (the ``lane`` column).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import Columns, map_partitions, slice_batches, text_or_empty
from starwright.llm.html_tree import parse_html
from starwright.llm.wrappers import (
    ANY_VALUE,
    CONSTANT_SHARE,
    MIN_PAGES_FOR_OPTIONAL_TEMPLATE,
    ROOT_PATH,
    Page,
    Wrapper,
)
from starwright.session import written

PAGES_PER_GROUP = 24
CHARACTERS_PER_GROUP = 4 << 20
PAGES_PER_SHARD = 256
MAX_SPLIT_HOSTS = 100_000

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages_df: DataFrame,
    lane_pages: int = PAGES_PER_SHARD,
    cohort_pages: int = PAGES_PER_GROUP,
) -> DataFrame:
    """Extract the article from each row's full ``html`` and return its ``page_id``, ``url`` and ``text``.

    Blocks are joined with newlines, and whitespace within a block is collapsed to a single space. Null HTML or a page
    without an article produces an empty string. A page whose URL is null or has no host is processed on its own. Ids
    may be null or duplicated, other columns are ignored, and the result does not depend on the input partitioning.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit("")).alias(
        "host"
    )
    host_pages_df = pages_df.select(
        "page_id", "url", text_or_empty("html"), host
    ).withColumn("site", F.xxhash64("host"))
    shard_counts_df = (
        host_pages_df.groupBy("site")
        .agg(F.ceil(F.count("*") / lane_pages).alias("lanes"))
        .filter("lanes > 1")
    )
    largest_hosts_df = F.broadcast(
        shard_counts_df.orderBy(F.desc("lanes"), "site").limit(MAX_SPLIT_HOSTS)
    )
    num_shards = F.coalesce("lanes", F.lit(1))
    shard_id = F.pmod(F.xxhash64("url", "page_id", "html"), num_shards).alias("lane")
    sharded_df = host_pages_df.join(largest_hosts_df, "site", "left").select(
        "host", shard_id, "url", "page_id", "html"
    )
    templates_df = (
        _find_template_constants(host_pages_df)
        .withColumn("site", F.xxhash64("host"))
        .join(largest_hosts_df, "site", "left")
    )
    all_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("lane")
    combined_df = sharded_df.unionByName(
        templates_df.select("host", all_shard_ids, "constants"),
        allowMissingColumns=True,
    )
    template_first_order = [
        "host",
        "lane",
        F.isnull("constants"),
        "url",
        "page_id",
        "html",
    ]
    sorted_df = combined_df.repartition("host", "lane").sortWithinPartitions(
        *template_first_order
    )
    return map_partitions(
        sorted_df,
        partial(_extract, cohort_pages),
        "page_id long, url string, text string",
    )


def _find_template_constants(pages_df: DataFrame) -> DataFrame:
    """Return each ``host`` that has a template, with the ``constants`` ``find_constant_marks`` finds in all its pages."""
    schema = "host string, story long, marks array<struct<path: long, value: long, is_beside: boolean>>"
    features_df = map_partitions(
        pages_df.filter("host != ''").select("host", "html"),
        _extract_template_features,
        schema,
    )
    articles_df = features_df.groupBy("host", "story").agg(
        F.min("marks").alias("marks")
    )
    grouped_features = articles_df.select("host", F.inline("marks")).groupBy(
        "host", "path", "value"
    )
    counts_df = written(
        grouped_features.agg(
            F.count("*").alias("seen"), F.max("is_beside").alias("is_beside")
        ).filter("seen > 1")
    )
    path_counts_df = counts_df.filter(F.col("value") == ANY_VALUE).select(
        "host", "path", F.col("seen").alias("peers")
    )
    min_pages = F.least("peers", F.lit(MIN_PAGES_FOR_OPTIONAL_TEMPLATE)).alias("least")
    host_thresholds_df = path_counts_df.filter(F.col("path") == ROOT_PATH).select(
        "host", min_pages
    )
    candidates_df = counts_df.filter("is_beside").join(path_counts_df, ["host", "path"])
    constants_df = candidates_df.filter(
        F.col("seen") >= CONSTANT_SHARE * F.col("peers")
    ).join(host_thresholds_df, "host")
    constants_agg = F.collect_list(F.array("path", "value")).alias("constants")
    return constants_df.filter("peers >= least").groupBy("host").agg(constants_agg)


def _extract_template_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, column="html"):
        article_hashes, features = [], []
        for html in batch["html"].to_pylist():
            page = Page(parse_html(html))
            article_hashes.append(page.story())
            features.append(
                sorted(
                    (*feature, is_beside)
                    for feature, is_beside in page.evidence().items()
                )
            )
        yield [batch["host"], article_hashes, features]


def _extract(cohort_pages: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        row
        for batch in slice_batches(batches, column="html")
        for row in batch.to_pylist()
    )
    for (host, _), shard_rows in groupby(rows, itemgetter("host", "lane")):
        first_row = next(shard_rows)
        constants = set(map(tuple, first_row["constants"] or []))
        pages = shard_rows if constants else chain([first_row], shard_rows)
        for group in (
            _group_pages(pages, cohort_pages) if host else ([page] for page in pages)
        ):
            wrapper = Wrapper([parse_html(page["html"]) for page in group], constants)
            yield [
                [page["page_id"] for page in group],
                [page["url"] for page in group],
                wrapper.texts,
            ]


def _group_pages(pages: Iterable[dict], group_size: int) -> Iterator[list[dict]]:
    """Yield consecutive pages in size-bounded groups.

    Any remainder is merged into the previous group so that it has enough pages to compare against.
    """
    previous_group = []
    current_group = []
    num_chars = 0
    for page in pages:
        current_group.append(page)
        num_chars += len(page["html"])
        if len(current_group) == group_size or num_chars > CHARACTERS_PER_GROUP:
            if previous_group:
                yield previous_group
            previous_group = current_group
            current_group = []
            num_chars = 0
    yield previous_group + current_group
