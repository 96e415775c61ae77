import csv
import uuid
from datetime import date, datetime
from unittest.mock import Mock

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starwright.plans.reporting import to_dataframe
from starwright.schema import LOAD_TIMESTAMP, Field, TableSpec
from starwright.session import run_concurrently, get_shared_folder
from starwright.sources.catalog import Layer, UnregisteredDataError, overwrite_together
from starwright.sources.delimited import DelimitedFiles
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import list_data_files, sort_rows, collect_sorted_rows

ITEMS_SPEC = TableSpec("items", [Field("id", "bigint"), Field("kind")], key=["id"])
PARTITIONED_SPEC = TableSpec(
    "items", ITEMS_SPEC.fields, key=["id"], partition_by="kind"
)
SLICED_SPEC = TableSpec(
    "items", ITEMS_SPEC.fields, key=["id"], partition_by="kind", slice_by="id % 10"
)
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


def items(spark, *records):
    return to_dataframe(spark, records, ITEMS_SPEC.ddl)


def inject_failure(df):
    return df.repartition(2).withColumn(
        "id", F.when(F.col("id") > 1, F.raise_error("made-up failure")).otherwise(0)
    )


@pytest.mark.parametrize(
    "spec", [ITEMS_SPEC, PARTITIONED_SPEC], ids=["plain", "partitioned"]
)
def test_self_overwrite_succeeds_and_failed_overwrite_preserves_data(
    spark, layer, spec
):
    table = layer.replace(spec, items(spark, (1, "a"), (2, "b/c: 'd'"), (3, "gone")))
    table.overwrite(table.read().filter("id < 3").withColumn("id", F.col("id") * 10))
    with pytest.raises(SPARK_JOB_ERRORS, match="made-up failure"):
        table.overwrite(inject_failure(table.read()))
    assert collect_sorted_rows(table.read()) == [(10, "a"), (20, "b/c: 'd'")]


def test_no_table_is_published_until_all_are_written(spark, layer):
    first_table = layer.replace(ITEMS_SPEC, items(spark, (1, "old")))
    second_table = layer.ensure(TableSpec("others", ITEMS_SPEC.fields))
    with pytest.raises(SPARK_JOB_ERRORS, match="made-up failure"):
        overwrite_together(
            spark,
            {
                first_table: items(spark, (1, "new")),
                second_table: inject_failure(items(spark, (2, "new"))),
            },
        )
    assert collect_sorted_rows(first_table.read()) == [(1, "old")]


def test_overwrite_preserves_schema_and_replace_changes_it(spark, layer):
    new_schema_df = to_dataframe(spark, [("x", 7)], "extra string, ID int")
    assert collect_sorted_rows(layer.ensure(ITEMS_SPEC).overwrite(new_schema_df)) == [
        (7, None)
    ]
    assert layer["items"].dtypes == [("id", "bigint"), ("kind", "string")]
    assert (
        layer.replace(TableSpec.of("items", new_schema_df), new_schema_df).read().dtypes
        == new_schema_df.dtypes
    )


def test_partition_can_be_truncated_and_appended_to(spark, layer):
    table = layer.ensure(PARTITIONED_SPEC)
    table.append(items(spark, (1, "a"), (2, "b")))
    assert table.overwrite_partition(items(spark), "a").count() == 0
    table.append(items(spark, (3, "a"), (4, "b")))
    assert collect_sorted_rows(table.read()) == [(2, "b"), (3, "a"), (4, "b")]


def test_add_columns_is_idempotent_and_case_insensitive_without_rewriting_files(
    spark, layer
):
    table = layer.replace(ITEMS_SPEC, items(spark, (1, "a")))
    files = set(table.read().inputFiles())
    assert table.add_columns([Field("KIND"), Field("price", "int")]) == ["price"]
    assert table.add_columns([Field("PRICE", "int")]) == []
    assert set(table.read().inputFiles()) == files
    table.append(to_dataframe(spark, [(5, 2)], "price int, id bigint"))
    assert collect_sorted_rows(layer.ensure(ITEMS_SPEC).read()) == [
        (1, "a", None),
        (2, None, 5),
    ]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, layer):
    table = layer.ensure(
        TableSpec(
            "flags", [Field("id", "int"), Field("is_active", "int", default="1")]
        ).stamped()
    )
    run_time = datetime(2024, 3, 10, 2, 30)
    table.append(to_dataframe(spark, [(1,)], "id int"), run_time)
    table.append(
        to_dataframe(
            spark,
            [(None, None, 2)],
            f"{LOAD_TIMESTAMP} timestamp_ntz, is_active int, id int",
        ),
        run_time,
    )
    spark.sql(f"INSERT INTO {table.name} (id) VALUES (3)")
    assert collect_sorted_rows(table.read()) == [
        (1, 1, run_time),
        (2, None, None),
        (3, 1, None),
    ]


@pytest.mark.parametrize(
    "spec", [ITEMS_SPEC, PARTITIONED_SPEC], ids=["plain", "partitioned"]
)
def test_superseded_folders_lists_only_folders_without_active_files(
    spark, tmp_path, spec
):
    layer = Layer(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "with space"))
    table = layer.replace(spec, items(spark, (1, "a")))
    table.overwrite(items(spark, (2, "a"), (3, "b")))
    if spec.partition_by:
        table.overwrite_partition(items(spark, (4, "a")), "a")
    (superseded_folder,) = table.superseded_folders()
    assert collect_sorted_rows(spark.read.parquet(superseded_folder), "id") == [(1,)]


def test_scratch_layers_are_stored_in_shared_folder(spark, layer):
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in layer.ensure(ITEMS_SPEC).location
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "counts": lambda: results.append(spark.range(5).count()),
            },
        )
    assert results == [5]


def test_delimited_files_round_trip_edge_case_strings_in_spark_and_duckdb(
    spark, tmp_path
):
    # Synthetic strings that exercise CSV quoting, escaping and parsing edge cases.
    csv_tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
        "\N{BYTE ORDER MARK}x",
    ]
    texts = [*EDGE_CASE_STRINGS, *csv_tokens, None, "y" * 50_000]
    records = [(text, number, date(1, 1, 1), text) for number, text in enumerate(texts)]
    spec = TableSpec(
        "export",
        [Field("first"), Field("number", "int"), Field("day", "date"), Field("last")],
    )
    table = DelimitedFiles(spark, str(tmp_path / "export"), spec)
    table.overwrite(to_dataframe(spark, [("stale", 0, None, None)], spec.ddl))
    assert collect_sorted_rows(
        table.overwrite(to_dataframe(spark, records, spec.ddl))
    ) == sort_rows(records)

    csv_glob = tmp_path / "export" / "*.csv"
    columns = (
        "{'first': 'VARCHAR', 'number': 'INTEGER', 'day': 'DATE', 'last': 'VARCHAR'}"
    )
    options = f"columns = {columns}, header = true, auto_detect = false, allow_quoted_nulls = false, escape = '\"'"
    assert sort_rows(
        duckdb.sql(f"FROM read_csv('{csv_glob}', {options})").fetchall()
    ) == sort_rows(records)


def test_smaller_and_failed_exports_leave_no_extra_rows_and_preserve_unrelated_files(
    spark, tmp_path
):
    table = DelimitedFiles(spark, str(tmp_path / "export"), ITEMS_SPEC)
    table.overwrite(items(spark, *[(id_, "old") for id_ in range(9)]).repartition(4))
    (tmp_path / "export" / "notes.txt").write_text("not ours")
    assert collect_sorted_rows(
        table.overwrite(items(spark, (1, "new"), (2, "new")).coalesce(1))
    ) == [(1, "new"), (2, "new")]
    with pytest.raises(SPARK_JOB_ERRORS, match="made-up failure"):
        table.overwrite(inject_failure(table.read()))
    actual = [
        row
        for file in tmp_path.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert actual == [{"id": "1", "kind": "new"}, {"id": "2", "kind": "new"}]
    assert (tmp_path / "export" / "notes.txt").read_text() == "not ours"


@pytest.mark.parametrize("spec", [ITEMS_SPEC, SLICED_SPEC], ids=["plain", "sliced"])
def test_new_catalog_rejects_existing_data_until_registered(spark, layer, spec):
    table = layer.replace(spec, items(spark, (1, "a"), (2, "b")))
    table.reserve_keys(70)
    table.append(items(spark, (3, "c")))
    table.add_columns([Field("price", "int")])
    layer.ensure(TableSpec("given_up", ITEMS_SPEC.fields))
    layer.drop("given_up")

    new_layer = Layer(spark, f"test_{uuid.uuid4().hex}", layer.folder)
    with pytest.raises(UnregisteredDataError):
        new_layer.ensure(spec)
    assert new_layer.adopt() == ["items"]
    registered_table = new_layer.ensure(spec)
    assert collect_sorted_rows(registered_table.read(), "id", "kind", "price") == [
        (1, "a", None),
        (2, "b", None),
        (3, "c", None),
    ]
    assert registered_table.last_key() == 70
    registered_table.overwrite(items(spark, (4, "d")))
    assert (
        table.superseded_folders() == []
        and len(registered_table.superseded_folders()) == 1
    )


def test_replace_is_atomic_or_recoverable(spark, layer, stop_at):
    layer.replace(ITEMS_SPEC, items(spark, (1, "old")))
    with stop_at("CREATE TABLE"):
        assert collect_sorted_rows(
            layer.replace(ITEMS_SPEC, items(spark, (2, "new"))).read()
        ) == [(2, "new")]
        layer.replace(
            TableSpec("items", ITEMS_SPEC.fields[:1]), items(spark, (3, "narrower"))
        )
    with pytest.raises(UnregisteredDataError):
        layer.ensure(ITEMS_SPEC)
    assert layer.adopt() == ["items"] and collect_sorted_rows(layer["items"]) == [(3,)]


def test_overwrite_together_rolls_back_on_publish_failure(spark, layer, stop_at):
    first_table = layer.replace(ITEMS_SPEC, items(spark, (1, "old")))
    second_table = layer.ensure(TableSpec("others", ITEMS_SPEC.fields))
    with stop_at("`others` SET LOCATION"):
        overwrite_together(
            spark,
            {
                first_table: items(spark, (1, "new")),
                second_table: items(spark, (2, "new")),
            },
        )
    assert collect_sorted_rows(first_table.read()) == [(1, "old")]


def test_overwrite_slices_preserves_other_slices_and_recovers_from_partial_failure(
    spark, layer, stop_at
):
    table = layer.replace(
        SLICED_SPEC, items(spark, (1, "a"), (2, "a"), (3, "a"), (1, "b"))
    )
    untouched_files = list_data_files(table.read(["3"]))
    with stop_at("ADD PARTITION"):
        table.overwrite_slices(items(spark, (14, "a")), ["1", "2", "4"], "a")
    assert collect_sorted_rows(layer.ensure(SLICED_SPEC).read()) == [
        (1, "b"),
        (3, "a"),
        (14, "a"),
    ]
    assert list_data_files(table.read(["3"])) == untouched_files
    table.append(items(spark, (12, "a")))
    assert collect_sorted_rows(table.read(["2"])) == [(12, "a")]
