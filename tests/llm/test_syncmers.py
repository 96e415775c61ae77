from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starwright.llm.syncmers import (
    Syncmers,
    align_pairs,
    find_anchors,
    fingerprint_documents,
    parse_fingerprint,
    jaccard_similarity,
)
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "syncmers", [Syncmers(), Syncmers(k=7, s=2), Syncmers(k=3, s=2)], ids=str
)
def test_anchors_are_closed_syncmers(spark, syncmers):
    k, s = syncmers.k, syncmers.s
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_documents()
    ]
    smers = {
        (data[start : start + s],) for _, data in texts for start in range(len(data))
    }
    hash_rows = (
        spark.createDataFrame(list(smers), "part binary")
        .select("part", F.hash("part"))
        .collect()
    )
    hash_by_smer = {bytes(smer): value for smer, value in hash_rows}
    expected = Counter()
    for doc_id, data in texts:
        hashes = [hash_by_smer[data[start : start + s]] for start in range(len(data))]
        previous_total = expected.total()
        for start in range(len(data) - k + 1):
            window = hashes[start : start + k - s + 1]
            expected[doc_id, start] += min(window) in (window[0], window[-1])
        expected[doc_id, 0] += len(data) > 0 and expected.total() == previous_total
    anchors_df = find_anchors(documents(spark, make_edge_case_documents()), syncmers)
    assert Counter(collect_sorted_rows(anchors_df, "doc_id", "position")) == +expected


def test_fingerprints_cover_full_text_without_python_udfs(spark):
    long_text = prose(1, 5000)
    rows = [
        *make_edge_case_documents(),
        (1, long_text),
        (2, long_text),
        (3, f"{long_text} {prose(2, 20)}"),
        (4, prose(3, 5000)),
    ]
    result_df = fingerprint_documents(documents(spark, rows))
    actual = collect_sorted_rows(result_df)
    fingerprints = dict(actual)
    assert (
        len(actual) == len(rows)
        and fingerprints[901] == fingerprints[902] == ""
        and fingerprints[1] == fingerprints[2] != fingerprints[3]
    )
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    anchors = {
        doc_id: parse_fingerprint(F.lit(fingerprints[doc_id]))
        for doc_id in (1, 2, 3, 4, 901)
    }
    pairs = [(1, 2), (1, 3), (1, 4), (1, 901), (901, 901)]
    similarity_df = spark.range(1).select(
        *[jaccard_similarity(anchors[left], anchors[right]) for left, right in pairs]
    )
    identical, similar, unrelated, one_empty, both_empty = similarity_df.first()
    assert (
        identical == both_empty == 1
        and 0.98 < similar < 1
        and unrelated < 0.01
        and one_empty == 0
    )


def test_text_without_syncmers_falls_back_to_full_text_anchor(spark):
    texts = [
        sha256(bytes([size, n])).hexdigest()[:size]
        for size in range(19, 37)
        for n in range(20)
    ]
    docs_df = documents(spark, enumerate(texts))
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(fingerprint_documents(docs_df))
    ]
    assert all(fingerprints) and len(set(fingerprints)) == len(texts)
    anchors_df = find_anchors(docs_df).join(docs_df.select("doc_id", "text"), "doc_id")
    fallback_rows = collect_sorted_rows(
        anchors_df.where("anchor = hash(text) AND length(text) > 20"), "doc_id", "text"
    )
    assert fallback_rows and all(
        len(fingerprints[doc_id]) == 8 for doc_id, _ in fallback_rows
    )
    pairs_df = spark.createDataFrame(
        [(n, text, text) for n, text in fallback_rows],
        "pair_id long, text string, other string",
    )
    assert collect_sorted_rows(align_pairs(pairs_df)) == [
        (n, 0, 1, 0, len(text)) for n, text in fallback_rows
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert collect_sorted_rows(fingerprint_documents(documents(spark, []))) == []


def test_alignment_locates_shifted_passage_in_both_texts(spark):
    passage, prefix, other_prefix = (
        prose(1, 300),
        f"{prose(2, 50)} ",
        f"{prose(3, 170)}#",
    )
    pair = (7, f"{prefix}{passage}#{prose(4, 80)}", other_prefix + passage)
    pairs_df = spark.createDataFrame(
        [pair, (8, None, "text")], "pair_id long, text string, other string"
    )
    ((pair_id, shift, anchor_count, start, end),) = collect_sorted_rows(
        align_pairs(pairs_df)
    )
    offset = len(prefix.encode())
    size = len(passage.encode())
    assert (pair_id, shift) == (
        7,
        len(other_prefix.encode()) - offset,
    ) and anchor_count > size / 20
    assert offset <= start <= offset + 16 and offset + size - 16 <= end <= offset + size
