"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import llm
from tests.support import assert_same_table, data_folder

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_NAMES = """a b anchor block copy count digest group host ids key label lane length node offset piece place
    position row score sequence_id shard site size spans start text_key token _bytes _piece_number""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mo",
        "ne",
        "lu",
        "sé",
        "ka",
        "po",
        "vi",
        "den",
        "ström",
        "ba",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    sentence_starts = [True, *["." in sep for sep in separators]]
    return "".join(
        (word.title() if is_start else word) + sep
        for word, is_start, sep in zip(words, sentence_starts, separators)
    ).strip()


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and very long text, non-Latin scripts, duplicate rows and duplicate IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "x"),
        (905, prose(905, 30_000)),
        (906, "z" * 20_000),
        (907, "汉字没有空格，所以很长。" * 200),
        (908, "Cafe\u0301 İSTANBUL ΣΑΣ ǅ ﬁn 👩\u200d👩\u200d👧 a\u00a0b\u2003 c\u3000"),
        (913, "\n\n\nd \x00 e\x85 it's WE'LL 12345 <|endoftext|> !"),
        (909, prose(909, 60)),
        (909, prose(909, 60)),
        (910, prose(1, 40)),
        (910, prose(2, 40)),
        (None, prose(911, 50)),
        (None, None),
        (-(2**62), prose(912, 20)),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in column_types
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def sample(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{name}.parquet").to_pylist()


def assert_matches_reference_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    reference_sql = (
        Path(llm.__file__).parent / "sql" / f"{query.__name__}.sql"
    ).read_text(encoding="utf-8")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_table(
            query(spark, data_dir).toArrow(),
            connection.sql(reference_sql).to_arrow_table(),
        )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def get_min_id(ids: Iterable[int | None]) -> int | None:
    return min((id_ for id_ in ids if id_ is not None), default=None)
