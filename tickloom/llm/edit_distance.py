"""Approximate substring matching using the bit-parallel algorithm of Myers (1999)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def _find_best_match_end(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best-matching substring of ``text``.

    Each column of the edit distance matrix is encoded as two bit vectors, marking the rows with
    positive (``vp``) and negative (``vn``) vertical deltas. ``hp`` and ``hn`` hold the horizontal
    deltas.
    """
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1

    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & full_mask
        vn = hp << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def find_closest_substring(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_distance: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the closest substring, or None if over ``max_distance``.

    Ties are broken by earliest end offset, then by shortest length.
    """
    distance, end = _find_best_match_end(pattern, text)
    if distance > max_distance:
        return None
    window = text[max(end - len(pattern) - distance, 0) : end]
    _, length = _find_best_match_end(pattern[::-1], window[::-1])
    return distance, end - length, end
