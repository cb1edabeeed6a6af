"""Suffixes of phrases as they travel between tasks, on made-up words."""

import numpy as np
import pyarrow as pa

from poststream.llm.phrases import _leaves, _sent


def test_suffixes_travel_in_few_bytes_and_come_back_whole():
    rng = np.random.default_rng(6)
    words = pa.array([f"word{i}" for i in range(500)])
    common = words.slice(20, 400)
    suffixes = np.sort(rng.integers(0, 500, (20_000, 6)).astype(np.int32), axis=0)
    suffixes[:, 0] = np.arange(20_000) // 5_000
    suffixes[::3, 4:] = -1
    n = rng.integers(1, 3, 20_000)
    sent = pa.Table.from_batches([_sent("en", words, common, suffixes[part], n[part]) for part in (slice(0, 12_000), slice(12_000, None))])
    assert sent.num_rows == 5 and sent.nbytes < 10 * len(suffixes)
    leaves, found, langs, known = _leaves(sent.combine_chunks(), common, 5)
    assert langs.to_pylist() == ["en"] and found.tolist() == n.tolist() and leaves[:, 0].tolist() == (suffixes[:, 0] % 2).tolist()
    names = np.array([*known.to_pylist(), ""])
    assert (names[leaves[:, 2:]] == np.array([*words.to_pylist(), ""])[suffixes[:, 1:]]).all()
