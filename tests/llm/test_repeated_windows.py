"""Suffix sorting of aligned rows against a plain set of windows seen before."""

import numpy as np

from tidepool.llm import suffix_dedup


def test_repeated_windows_are_those_seen_in_an_earlier_row():
    rng = np.random.default_rng(1)
    for letters in (1, 2, 3) * 5:
        m = int(rng.integers(1, 40))
        rows = rng.integers(97, 97 + letters, (4, 168)).astype(np.uint8)[rng.integers(0, 4, m)]
        rows[rng.integers(0, m, m // 2), rng.integers(0, 168, m // 2)] = 100
        first = rng.integers(0, 69, m)
        last = np.minimum(68, first + rng.integers(0, 40, m))
        found, seen = suffix_dedup.repeated_windows(rows, first, last, 100), set()
        for i in range(m):
            windows = {k: (k, rows[i, k:k + 100].tobytes()) for k in range(first[i], last[i] + 1)}
            assert np.flatnonzero(found[i]).tolist() == [k for k, w in windows.items() if w in seen]
            seen.update(windows.values())


def test_every_window_has_its_leftmost_least_hash_as_anchor():
    rng = np.random.default_rng(2)
    for n in (69, 70, 500):
        hashes = rng.integers(0, 50, n).astype(np.uint64)
        places, first, last = suffix_dedup.anchor_windows(hashes, 69)
        owner = [int(p) for p, a, b in zip(places, first, last) for _ in range(a, b + 1)]
        assert owner == [w + int(np.argmin(hashes[w:w + 69])) for w in range(n - 68)]
