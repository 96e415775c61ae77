import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starwright.llm.queries import PACKING_TOKENIZER
from starwright.llm.tokenizer import tokenizer_path
from starwright.session import written
from tests.llm.corpus import make_edge_case_documents, prose, table
from tests.support import collect_sorted_rows


def write_corpus(spark, output_dir, docs, labels):
    doc_rows = [(doc_id, text, text and len(text) or 0) for doc_id, text in docs]
    tables = {
        "documents": table(
            spark, doc_rows, doc_id=pa.int64(), text=pa.string(), n_chars=pa.int64()
        ),
        "labels": table(
            spark, labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_pipeline_filters_deduplicates_and_redacts_documents(spark, tmp_path):
    # The low-quality text, toxic text and password are synthetic test data.
    templates = ["{}", "{}", "{}", "{} grak zorp", "!! {} !!"]
    docs = {
        n: templates[n % 5].format(
            prose(n, 60).replace(" ", "!! " if n % 5 == 4 else " ")
        )
        for n in range(600)
    }
    labels = [(n, int(n % 5 != 4), int(n % 5 == 3)) for n in range(500)]
    docs |= {
        700: docs[0],
        701: f"{docs[1]} mota",
        702: f"{prose(702, 3000)} password=hunter2hunter2",
    }
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs.items(), labels)
    )

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    token_ids_by_doc = {}
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    expected = {n: docs[n] for n in range(600) if n % 5 < 3} | {
        702: docs[702].replace("hunter2hunter2", "[SECRET]")
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(make_edge_case_documents(), len(make_edge_case_documents()) - 1), ([], 0)],
    ids=["odd", "empty"],
)
def test_stages_preserve_schema_and_distinct_rows_without_labels(
    spark, tmp_path, rows, kept
):
    data_dir = write_corpus(spark, tmp_path, rows, [(None, 0, 1), (901, None, None)])
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = written(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == source_df.dtypes
    assert (
        docs_df.count()
        == packing_stage(spark, docs_df, data_dir).filter("piece = 0").count()
        == kept
    )
