"""The hash table that every worker process holds for language-model scores."""

import numpy as np

from adfunnel.llm.scoring import Lookup


def test_lookup_finds_all_keys_in_little_room():
    draw = np.random.default_rng(1)
    keys = np.unique(draw.integers(0, 1 << 48, 200_000))
    values = np.arange(len(keys), dtype=np.float32)
    table = Lookup(keys[::2], values[::2])
    found = table.find(keys)
    assert (found[::2] == values[::2]).all() and np.isnan(found[1::2]).all()
    assert len(table.keys) <= 1.5 * len(keys[::2])
    assert np.isnan(Lookup(keys[:0], values[:0]).find(keys[:9])).all()
