"""Texts are cut into pieces of whole lines without losing count of the lines."""

import numpy as np

from adlens.llm.line_dedup import COUNTERS, PIECE, line_pieces, line_sets


def test_lines_keep_their_numbers_across_pieces():
    texts = ["a b\n\nc", None, "\n \n", "\n".join(f"w{i} x" for i in range(PIECE // 4)), "y " * PIECE + "\nlast", ""]
    found = []
    for keys, numbers, data in line_pieces(range(len(texts)), texts):
        lines, starts, words = line_sets(data, np.zeros(COUNTERS, dtype="uint64"))
        found += zip(keys[lines].tolist(), numbers[lines].tolist(), np.diff(np.append(starts, len(words))).tolist())
    expected = [(i, n, len(set(line.split()))) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if line.split()]
    assert found == expected
