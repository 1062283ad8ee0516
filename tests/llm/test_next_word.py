"""The chances of all words after another."""

import numpy as np
import pytest

from lapse.llm.ngrams import following


@pytest.mark.parametrize("counts", [[1] * 1023, [1023], [3, 7, 500], [1, 1, 2], []])
def test_chances_never_add_up_to_more_than_one(counts):
    level = lambda n: np.floor(np.log2(np.maximum(n, 1))) + (np.array(n) > 0)
    pairs = np.array(counts + [0] * 50, float)  # fifty words never follow
    single = np.full(len(pairs), 1 / len(pairs))
    total = following(level(pairs), np.full(len(pairs), level(pairs.sum())), single).sum()
    assert 0.5 < total <= 1 + 1e-9
