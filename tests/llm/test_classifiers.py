import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starwright.llm.quality import (
    DualDescentConfig,
    fit_quality,
    fit_svm_weights,
    log_count_ratios,
    ngram_features,
)
from starwright.llm.queries import quality_scores, toxicity_scores
from starwright.llm.toxicity import fit_toxicity
from starwright.llm.training import Examples
from tests.llm.corpus import documents, make_edge_case_documents, prose, sample, table
from tests.support import data_folder, collect_sorted_rows


def sample_examples(spark, labelled_texts, **limits):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(labelled_texts)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(labelled_texts)]
    return Examples.sample(
        docs_df,
        table(spark, label_rows, doc_id=pa.int64(), mark=pa.int32()),
        "mark",
        **limits,
    )


def make_toxicity_examples(seeds):
    """Generate synthetic toxic and non-toxic examples that contain the same two marker words in a different order."""
    templates = ["{0} grak {1} {2} zorp", "{0} zorp w{3} grak {1} {2}"]
    return [
        (templates[n % 2].format(prose(n, 20), prose(-n, 9), prose(7 * n, 9), n), n % 2)
        for n in seeds
    ]


def make_quality_examples(seeds):
    """Generate clean text (label 1) and deliberately corrupted text (label 0)."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: " ".join([word] * 8),
    ]
    texts = [prose(n, 10 + n % 90) for n in seeds]
    return [
        (" ".join(map(corruptions[n % 9], text.split())), 0) if n % 9 < 3 else (text, 1)
        for n, text in zip(seeds, texts)
    ]


def accuracy(model, labelled_texts, threshold):
    texts, labels = zip(*labelled_texts)
    return np.mean((model.scores(pa.array(texts)) >= threshold) == labels)


def test_toxicity_model_learns_sparse_skip_gram_weights_across_shards(spark):
    examples = sample_examples(
        spark, make_toxicity_examples(range(900)), shard_bytes=100_000
    )
    model = fit_toxicity(examples)
    assert examples.shards == 3 and len(model.indices) < 100
    assert accuracy(model, make_toxicity_examples(range(1000, 1400)), 0.3) > 0.99


def test_quality_model_trains_across_shards_and_generalizes_to_long_texts(spark):
    examples = sample_examples(
        spark, make_quality_examples(range(600)), shard_bytes=150_000
    )
    model = fit_quality(examples)
    assert examples.shards > 1
    assert accuracy(model, make_quality_examples(range(1000, 1400)), 0.7) > 0.99
    assert accuracy(model, [(prose(1, 20_000), 1), ("unseen " * 5000, 0)], 0.7) == 1


def test_sharded_descent_approximates_unsharded_hinge_loss(spark):
    labelled_texts = make_quality_examples(range(60))
    unsharded = sample_examples(spark, labelled_texts)
    sharded = sample_examples(spark, labelled_texts, shard_bytes=15_000)
    ratios = log_count_ratios(unsharded, 1.0)
    assert sharded.shards == 3 and np.array_equal(
        ratios, log_count_ratios(sharded, 1.0)
    )
    indices, values, offsets = ngram_features(
        pa.array([text for text, _ in labelled_texts])
    )
    signs = np.array([2 * label - 1 for _, label in labelled_texts])

    def objective(weights):
        margins = np.add.reduceat((weights * ratios)[indices] * values, offsets[:-1])
        return weights @ weights / 2 + 0.05 * np.maximum(0, 1 - signs * margins).sum()

    optimal_weights = fit_svm_weights(
        unsharded,
        ratios,
        DualDescentConfig(cost=0.05, mixings=1, epochs=500, tolerance=1e-6),
    )
    assert objective(optimal_weights) < min(
        objective(0.9 * optimal_weights), objective(1.1 * optimal_weights)
    )
    assert objective(
        fit_svm_weights(sharded, ratios, DualDescentConfig(cost=0.05, mixings=6))
    ) < 1.05 * objective(optimal_weights)


def test_map_shards_processes_one_complete_shard_per_task(spark):
    def get_shard_assignment(shard):
        return [[shard.number], [TaskContext.get().partitionId()], [len(shard.labels)]]

    examples = sample_examples(
        spark, make_quality_examples(range(120)), shard_bytes=12_000
    )
    assignments = collect_sorted_rows(
        examples.map_shards(
            ngram_features, get_shard_assignment, "shard int, task int, size int"
        )
    )
    assert len(assignments) == examples.shards > 4
    assert assignments == [
        (shard, shard, size)
        for shard, size in collect_sorted_rows(examples.rows.groupBy("shard").count())
    ]


def test_sampling_deduplicates_and_respects_max_examples(spark):
    labelled_texts = [
        ("a", 0),
        ("a", 0),
        ("a", 1),
        ("b", 0),
        ("b", 1),
        (None, 1),
        ("c", None),
        ("d", 7),
    ]
    assert collect_sorted_rows(
        sample_examples(spark, labelled_texts).rows, "text", "label"
    ) == [("", 1), ("a", 0), ("b", 1)]
    assert sample_examples(spark, labelled_texts, max_examples=2).rows.count() == 2


@pytest.mark.parametrize(("fit", "untaught"), [(fit_toxicity, 0), (fit_quality, 1)])
def test_edge_case_rows_and_missing_labels_produce_valid_scores(spark, fit, untaught):
    docs_df = documents(spark, make_edge_case_documents())
    model = fit(
        sample_examples(
            spark,
            [(text, i % 2) for i, (_, text) in enumerate(make_edge_case_documents())],
        )
    )
    scores = collect_sorted_rows(docs_df.select("doc_id", model.score(docs_df)))
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[901] == dict(scores)[902]
    assert collect_sorted_rows(docs_df.limit(0).select(model.score(docs_df))) == []
    assert collect_sorted_rows(
        docs_df.select(
            F.round(fit(sample_examples(spark, [])).score(docs_df))
        ).distinct()
    ) == [(untaught,)]


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(toxicity_scores, "toxic", 0.98), (quality_scores, "quality", 0.99)],
)
def test_held_out_accuracy_meets_threshold(spark, query, label, least):
    labels_df = spark.read.parquet(f"{data_folder('sf0.1')}/labels.parquet")
    held_out_df = (
        query(spark, data_folder("sf0.1")).filter("held_out").join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        >= least
    )


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path, query):
    baseline_scores = collect_sorted_rows(query(spark, data_folder("sf0.001")))
    held_out_ids = {
        doc_id for doc_id, is_held_out, _, _ in baseline_scores if is_held_out
    }
    labels = [
        row | {"toxic": 1, "quality": 0} if row["doc_id"] in held_out_ids else row
        for row in sample("labels")
    ]
    docs = [
        row | {"lang": "xx", "source": "other"} for row in reversed(sample("documents"))
    ]
    for name, rows in {"labels": labels, "documents": docs}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == baseline_scores
