from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.words import hash_words


def word_hashes(words: list[str]) -> list[int]:
    return hash_words(pa.array(words, pa.string())).tolist()


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=30), max_size=8))
def test_hash_is_independent_of_adjacent_words(words):
    assert word_hashes(words) == [word_hashes([word])[0] for word in words]
    assert hash_words(
        pa.array(["before", *words], pa.large_string())[1:]
    ).tolist() == word_hashes(words)


def test_hash_depends_on_every_byte_and_word_length():
    variants = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
        for char in "abé\0"
    }
    words = [*variants, *["\0" * length for length in (0, *range(2, 40))]]
    assert len(set(word_hashes(words))) == len(words)


@pytest.mark.parametrize("stem", ["", "sixletters", "twenty-letters-first"])
def test_hash_bytes_are_uniformly_distributed_for_similar_words(stem):
    hashes = hash_words(
        pa.array(
            [stem + "".join(letters) for letters in product(ascii_lowercase, repeat=4)]
        )
    )
    assert len(np.unique(hashes)) == len(hashes)
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        assert np.bincount(byte_values, minlength=256) == pytest.approx(
            len(hashes) / 256, rel=0.12
        )
