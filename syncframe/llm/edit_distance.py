"""Banded bit-parallel edit distance, for many pairs of strings at once."""

from __future__ import annotations

import numpy as np

#: Characters held in one matrix of padded strings.
MATRIX_CELLS = 4_000_000


def within_edits(left: list[np.ndarray], right: list[np.ndarray], limit: int) -> np.ndarray:
    """Whether each pair of code-point arrays is at most ``limit`` single-character edits apart."""
    left, right = zip(*map(_differing, left, right)) if len(left) else ((), ())
    rows = np.array([len(x) for x in left], np.int64)
    columns = np.array([len(x) for x in right], np.int64)
    result = np.zeros(len(left), bool)
    order = np.flatnonzero(np.abs(rows - columns) <= limit)
    order = order[np.argsort(-columns[order], kind="stable")]
    start = 0
    while start < len(order):
        stop = start + max(1, MATRIX_CELLS // (int(columns[order[start]]) + 2 * limit + 1))
        part = order[start:stop]
        near = _distances([left[i] for i in part], [right[i] for i in part], rows[part], columns[part], limit) <= limit
        result[part] = near
        start = stop
    return result


def _differing(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take off what two strings share at the beginning and at the end."""
    for step in (1, -1):
        n = min(len(a), len(b))
        apart = np.flatnonzero(a[::step][:n] != b[::step][:n])
        same = int(apart[0]) if len(apart) else n
        a, b = a[::step][same:][::step], b[::step][same:][::step]
    return a, b


def _distances(left: list, right: list, rows: np.ndarray, columns: np.ndarray, limit: int) -> np.ndarray:
    """Distances up to ``limit``, and something larger beyond; longest ``right`` first.

    Only the cells within ``limit`` of the diagonal are followed. One integer
    per pair holds which of them are one above, and which one below, the cell
    before them in the column; the band moves down by a row with each column.
    """
    width = 2 * limit + 1
    pattern = np.full((len(left), int(columns[0]) + width + limit), 0xFFFFFFFF, np.uint32)
    text = np.zeros((len(left), int(columns[0])), np.uint32)
    for i, (a, b) in enumerate(zip(left, right)):
        pattern[i, limit : limit + len(a)] = a
        text[i, : len(b)] = b
    every = (1 << width) - 1
    bits = 1 << np.arange(width)
    above = np.full(len(left), every & ~((1 << limit) - 1), np.int64)
    below, corner = np.zeros(len(left), np.int64), np.full(len(left), limit, np.int64)
    active = len(left)
    for j in range(int(columns[0])):
        while columns[active - 1] <= j:
            active -= 1
        up, down = above[:active], below[:active]
        equal = (pattern[:active, j : j + width] == text[:active, j, None]) @ bits
        flat = ((((equal & up) + up) ^ up) | equal | down) & every
        right_up, right_down = (down | ~(flat | up)) & every, flat & up
        corner[:active] += 1 - (flat >> (width - 1))
        above[:active] = (right_down | ~((flat >> 1) | right_up)) & every
        below[:active] = (flat >> 1) & right_up
        if corner[:active].min() > 3 * limit:
            break  # no cell of the band is within the limit any more
    # From the band's lowest cell in the last column, go up to the cell of the full strings.
    steps = bits[None, :-1] * (np.arange(width - 1) >= (rows - columns + limit)[:, None])
    return corner - ((above[:, None] & steps) > 0).sum(axis=1) + ((below[:, None] & steps) > 0).sum(axis=1)
