import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starwright.llm.backoff import count_ngrams, score_leave_one_out, score_documents
from starwright.llm.count_rows import unpack_counts, unpack_keys, pack_rows
from starwright.llm.queries import backoff_scores
from tests.llm.corpus import (
    assert_matches_reference_sql,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    get_executed_plan,
    collect_sorted_rows,
)

WORD_PATTERN = re.compile(
    f"[^{re.escape(string.whitespace + string.punctuation)}\x80-\xbf\u2000-\u2fff]+"
)
ROWS = [
    *make_edge_case_documents(),
    *[(n, f"{prose(n, n)} {prose(n % 4, 30)}") for n in range(60)],
]


def ngrams_of(text, order):
    words = pc.utf8_lower(
        pa.array(WORD_PATTERN.findall(text or ""), pa.string())
    ).to_pylist()
    ngrams = [
        tuple(words[max(0, end - order) : end]) for end in range(1, len(words) + 1)
    ]
    return ngrams, Counter(
        ngram[start:] for ngram in ngrams for start in range(len(ngram) + 1)
    )


def reference_scores(rows, corpus, order, without_own):
    corpus_counts = Counter()
    for _, text in corpus:
        corpus_counts.update(ngrams_of(text, order)[1])
    for doc_id, text in rows:
        ngrams, doc_counts = ngrams_of(text, order)

        def score(ngram):
            count, context_count = [
                corpus_counts[key] - doc_counts[key] * without_own
                for key in (ngram, ngram[:-1])
            ]
            if len(ngram) == 1:
                return max(count, 0.4) / max(context_count, 1)
            return count / context_count if count else 0.4 * score(ngram[1:])

        log_score = math.fsum(math.log10(score(ngram)) for ngram in ngrams)
        yield doc_id, len(ngrams), log_score, (
            10 ** (-log_score / len(ngrams)) if ngrams else None
        )


@pytest.mark.parametrize(
    ("order", "block_bytes", "shard_bytes"),
    [(3, 10**6, 10**7), (1, 1, 10**5), (5, 2000, 5000)],
)
def test_leave_one_out_scores_match_reference(spark, order, block_bytes, shard_bytes):
    scores_df = score_leave_one_out(
        documents(spark, ROWS), order, block_bytes=block_bytes, shard_bytes=shard_bytes
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        list(reference_scores(ROWS, ROWS, order, without_own=True)),
    )
    assert "Broadcast" not in get_executed_plan(scores_df)


@pytest.mark.parametrize("corpus", [ROWS[20:], []], ids=["another corpus", "no corpus"])
def test_scores_documents_with_external_ngram_counts(spark, corpus):
    scores_df = score_documents(
        documents(spark, ROWS[:30]),
        count_ngrams(documents(spark, corpus), shard_bytes=3000),
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        list(reference_scores(ROWS[:30], corpus, 3, without_own=False)),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "word")], [(1, "a b a b a")]], ids=str
)
def test_scores_empty_and_single_document_corpora(spark, rows):
    assert_same_rows(
        collect_sorted_rows(score_leave_one_out(documents(spark, rows))),
        list(reference_scores(rows, rows, 3, True)),
    )


@given(st.dictionaries(st.integers(0, 2**64 - 1), st.integers(0, 2**62)))
def test_pack_rows_round_trips_keys_and_counts(counts_by_key):
    keys = sorted(counts_by_key)
    packed = pack_rows(
        np.array(keys, np.uint64),
        np.array([counts_by_key[key] for key in keys], np.int64),
    )
    rows = pa.table(packed, names=["shard", "high", "low", "counts"])
    assert (
        dict(zip(unpack_keys(rows).tolist(), unpack_counts(rows).tolist()))
        == counts_by_key
    )


def test_backoff_scores_match_reference_sql(spark):
    assert_matches_reference_sql(spark, backoff_scores, data_folder("sf0.001"))
