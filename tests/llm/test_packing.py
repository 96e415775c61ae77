import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starwright.llm.genetic import Island
from starwright.llm.packing import (
    SearchConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
    run_epoch,
)
from starwright.llm.queries import PACKING_TOKENIZER, packed_pieces
from starwright.llm.tokenizer import tokenizer_path
from tests.llm.corpus import documents, make_edge_case_documents, sample, table
from tests.support import data_folder, collect_sorted_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def count_valid_sequences(packed_df, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_pieces_match_tokenizer_and_pack_to_lower_bound(spark):
    packed_df = packed_pieces(spark, data_folder("sf0.01")).cache()
    pieces = list(
        expected_pieces(
            [(row["doc_id"], row["text"]) for row in sample("documents", "sf0.01")],
            2048,
        )
    )
    actual = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert count_valid_sequences(packed_df, 2048) == math.ceil(
        sum(piece[3] for piece in pieces) / 2048
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_documents(),
        (1, " a" * 127),
        (2, " a" * 128),
        (3, " a" * 255),
    ]
    packed_df = pack(
        split_into_pieces(
            documents(spark, rows), tokenizer_path(PACKING_TOKENIZER), 128
        ),
        128,
    ).cache()
    assert Counter(
        collect_sorted_rows(packed_df, "doc_id", "piece", "start", "length", "ids")
    ) == Counter(expected_pieces(rows, 128))
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_valid_sequences(packed_df, 128)
    for sequence_id, offset, token_bytes in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(token_bytes)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack(
            split_into_pieces(documents(spark, []), tokenizer_path(PACKING_TOKENIZER))
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="lengths must be 1 to 10"):
        pack(table(spark, [(3,), (length,)], length=pa.int64()), 10)


def test_partitioned_genetic_search_beats_best_fit_decreasing_and_improves_with_generations(
    spark,
):
    lengths = np.random.default_rng(0).integers(250, 500, 600)
    (greedy,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    pieces_df = table(spark, [(int(length),) for length in lengths], length=pa.int64())
    packed_df = pack(pieces_df, 1000, SearchConfig(district_size=300)).cache()
    assert collect_sorted_rows(packed_df, "length", "key") == [
        (length, "extra") for length in sorted(lengths)
    ]
    long_search_count = count_valid_sequences(
        pack(pieces_df, 1000, SearchConfig(district_size=300, generations=200)), 1000
    )
    assert long_search_count < count_valid_sequences(packed_df, 1000) < greedy.max() + 1
    assert long_search_count < 0.96 * (greedy.max() + 1)


def test_crossover_inherits_full_bin_and_reinserts_displaced_items():
    island = Island(np.array([6, 5, 4, 3, 9]), 10, np.random.default_rng(0))
    child = island.crossover(
        host=np.array([0, 1, 1, 0, 2]), donor=np.array([0, 1, 0, 2, 3])
    )
    assert child[0] == child[2] and child[1] == child[3]
    assert sorted(island.loads(child)) == [8, 9, 10]


def test_migration_copies_elite_to_next_island():
    lengths = sorted(
        np.random.default_rng(1).integers(250, 500, 90).tolist(), reverse=True
    )
    null_genome = pa.array([None], pa.list_(pa.int32()))
    population = pa.table(
        {"district": [0], "island": [3], "lengths": [lengths], "genome": null_genome}
    )
    _, islands, _, _, costs = run_epoch(1000, SearchConfig(islands=4), 0, population)
    assert islands == [3, 3, 3, 3, 0] and costs[-1] == min(costs)
