"""Words of any length."""

import numpy as np
import pyarrow as pa
import pytest

from linkrank.llm import words as module
from linkrank.llm.words import hashed_words


@pytest.mark.parametrize("length", [63, 64, 65, 128, 129, 300])
def test_long_words_are_single_words(monkeypatch, length):
    texts = pa.array([f"a {'xY' * length} b", "z" * length, f"{'q' * length} {'q' * length}c d "])
    whole = [(counts.tolist(), hashes) for _, _, hashes, counts in hashed_words(texts)]
    monkeypatch.setattr(module, "PIECE_BYTES", 64)
    cut = [(counts.tolist(), hashes) for _, _, hashes, counts in hashed_words(texts)]
    assert sum((c for c, _ in cut), []) == sum((c for c, _ in whole), []) == [3, 1, 3]
    assert np.array_equal(np.concatenate([h for _, h in cut]), np.concatenate([h for _, h in whole]))
