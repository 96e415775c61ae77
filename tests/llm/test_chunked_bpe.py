from collections import Counter
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from starwright.llm.batches import build_list_array
from starwright.llm.chunked_bpe import (
    Chunks,
    decode_documents,
    encode_documents,
    repair_chunk_boundaries,
)
from starwright.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, token_digests
from starwright.llm.tokenizer import Codec, SharedCodec, tokenizer_path
from tests.llm.corpus import documents, make_edge_case_documents, prose, sample
from tests.support import data_folder, collect_sorted_rows

FRAGMENTS = [*"aeTtsÉßñÿ 019.,'!#\n\t\r\u00a0\u0301\u2028\u3000\x1c\x85İΣ中😀"]
FRAGMENTS += ["  ", "'re", " the", "ing", "<|endoftext|>", "<|"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=90).map("".join)
    | st.text(max_size=60),
    min_size=1,
)


@cache
def codec(name: str) -> Codec:
    return Codec(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return codec(name).library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS, chunk_bytes=st.sampled_from([2, 5, 16]))
def test_chunked_and_memoized_encoding_match_reference_tokenizer(
    name, texts, chunk_bytes
):
    expected = [reference_token_ids(name, text) for text in texts]
    encode = codec(name).encode
    chunks = Chunks.of(pa.array(texts), chunk_bytes)
    assert build_list_array(*encode(pa.array(texts))).to_pylist() == expected
    assert (
        repair_chunk_boundaries(encode, chunks, *encode(chunks.strings)).to_pylist()
        == expected
    )


def test_chunks_are_context_independent_and_need_boundary_repair():
    passage = prose(1, 2000)
    texts = [f"{prose(2, 33)} {passage}", f"{passage} {prose(3, 71)}"]
    first_chunks, second_chunks = [
        Chunks.of(pa.array([text]), 256).strings for text in texts
    ]
    assert sum(
        map(len, set(first_chunks.to_pylist()) & set(second_chunks.to_pylist()))
    ) > 0.85 * len(passage)
    assert codec(WORD_TOKENIZER).encode(first_chunks)[
        0
    ].tolist() != reference_token_ids(WORD_TOKENIZER, texts[0])


@pytest.mark.parametrize("name", [WORD_TOKENIZER, PACKING_TOKENIZER])
def test_encode_and_decode_match_reference_on_edge_case_and_overlapping_documents(
    spark, name
):
    rows = make_edge_case_documents() + [
        (n, f"{prose(n, n)} {prose(n % 3, 300)}{prose(-n, 9)}") for n in range(30)
    ]
    encoded_df = encode_documents(
        documents(spark, rows), tokenizer_path(name), decode=True, chunk_bytes=64
    ).cache()
    expected_ids = [
        (doc_id, tuple(reference_token_ids(name, text))) for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids))
        for doc_id, ids in collect_sorted_rows(encoded_df, "doc_id", "ids")
    ) == Counter(expected_ids)
    expected_texts = Counter(
        (doc_id, codec(name).library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    )
    assert (
        Counter(collect_sorted_rows(encoded_df, "doc_id", "decoded")) == expected_texts
    )
    assert (
        Counter(collect_sorted_rows(decode_documents(encoded_df, tokenizer_path(name))))
        == expected_texts
    )
    if name == PACKING_TOKENIZER:
        assert expected_texts == Counter((doc_id, text or "") for doc_id, text in rows)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [320, None, 10**6, -1, 320])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(
        decode_documents(ids_df, tokenizer_path(WORD_TOKENIZER))
    ) == [(1, ""), (2, "a</w> a</w>")]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(documents(spark, []), tokenizer_path(WORD_TOKENIZER)).count()
        == 0
    )


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        SharedCodec(spark, str(tmp_path / "prefixed.json"))


def test_token_digests_match_reference_tokenizer(spark):
    expected = []
    for row in sample("documents"):
        ids = reference_token_ids(WORD_TOKENIZER, row["text"])
        hash_inputs = [
            " ".join(map(str, ids)),
            codec(WORD_TOKENIZER).library.decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert collect_sorted_rows(token_digests(spark, data_folder("sf0.001"))) == sorted(
        expected
    )
