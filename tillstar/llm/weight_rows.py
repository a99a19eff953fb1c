"""Vectorised NumPy operations on short rows of float32 weights."""

from __future__ import annotations

import math
from functools import cache

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.polynomial import Chebyshev, Polynomial

# Number of softmax rows that fit in the CPU cache together with their input rows.
ROWS_IN_CACHE = 256
LOG2_E = np.array(np.log2(np.e), np.float32)

_CACHE_LINE_BYTES = 64

_EXP2_QUARTER_APPROX = Chebyshev.interpolate(lambda x: 2 ** (x / 4), 3, (-0.5, 0.5))
_CUBIC_COEFFS = _EXP2_QUARTER_APPROX.convert(kind=Polynomial).coef
# Dividing out the leading coefficient scales the cubic's fourth power up by about 2**41.
# Constants are arrays because NumPy would otherwise convert each scalar on every call.
_CONSTANT, _LINEAR, _SQUARE = (
    np.array(coeff / _CUBIC_COEFFS[3], np.float32) for coeff in _CUBIC_COEFFS[:3]
)
# Adding this to x rounds it and leaves round(x) - 41 in the low bits of the sum.
_ROUNDING_BIAS = np.array((3 << 22) - 41, np.float32)
_MIN_LOGIT = -80
_MANTISSA_BITS = np.array(23, np.uint32)


def aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate a cache-line-aligned zero array so rows span as few cache lines as possible."""
    buffer = np.zeros(math.prod(shape) + _CACHE_LINE_BYTES, np.float32)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize
    return buffer[offset : offset + math.prod(shape)].reshape(shape)


def cached_parts(cells: np.ndarray) -> list[np.ndarray]:
    """Split ``cells`` into views of ``ROWS_IN_CACHE`` rows each, plus any remainder."""
    tail_start = len(cells) - len(cells) % ROWS_IN_CACHE
    blocks = list(cells[:tail_start].reshape(-1, ROWS_IN_CACHE, *cells.shape[1:]))
    return blocks if tail_start == len(cells) else [*blocks, cells[tail_start:]]


def cached_columns(matrix: np.ndarray) -> list[np.ndarray]:
    """Split ``matrix`` into flat copies of ``ROWS_IN_CACHE`` columns each, plus any remainder."""
    height, width = matrix.shape
    tail_start = width - width % ROWS_IN_CACHE
    tiles = matrix[:, :tail_start].reshape(height, -1, ROWS_IN_CACHE).swapaxes(0, 1)
    blocks = list(tiles.reshape(-1, height * ROWS_IN_CACHE))
    return blocks if tail_start == width else [*blocks, matrix[:, tail_start:].ravel()]


def relative_odds(logits: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``exp(logits)`` up to a constant factor, within a few ppm. Overwrites ``logits``."""
    np.maximum(logits, _MIN_LOGIT, out=logits)
    logits *= LOG2_E
    return relative_odds_base2(logits, out, np.empty_like(out))


def relative_odds_base2(
    logits: np.ndarray, out: np.ndarray, scratch: np.ndarray
) -> np.ndarray:
    """Compute :func:`relative_odds` for base-2 logits. ``scratch`` is a buffer of the same shape.

    Results that underflow float32 may wrap around to NaN or a large negative value.
    """
    if _has_vector_exp2():
        return np.exp2(logits, out)
    rounded = np.add(logits, _ROUNDING_BIAS, out=scratch)
    logits -= np.subtract(rounded, _ROUNDING_BIAS, out=out)
    np.add(logits, _SQUARE, out=out)
    for coefficient in (_LINEAR, _CONSTANT):
        out *= logits
        out += coefficient
    np.square(np.square(out, out=out), out=out)
    exponents = rounded.view(np.uint32)
    bits = out.view(np.uint32)
    exponents <<= _MANTISSA_BITS
    bits += exponents
    return out


def as_row_view(table: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so each row is copied in a single operation."""
    return table.view(_void_dtype(table.strides[0]))


def put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Set ``table[rows] = values`` on :func:`as_row_view` views. The last write to a row wins."""
    table.put(rows, values, "clip")


class RowScatterAdd:
    """Scatter-add ``factors[i]`` times row ``sources[i]`` into row ``targets[i]`` of a table.

    Equal targets must be contiguous. Each target's segment is padded to a power-of-two length, so a
    few batched matrix multiplications sum them all. ``np.add.reduceat`` would run a separate loop
    for every output element.
    """

    def __init__(
        self, targets: np.ndarray, sources: np.ndarray, factors: np.ndarray
    ) -> None:
        is_boundary = np.ones(len(targets) + 1, bool)
        np.not_equal(targets[1:], targets[:-1], is_boundary[1:-1])
        (boundaries,) = is_boundary.nonzero()
        starts = boundaries[:-1]
        lengths = boundaries[1:] - boundaries[:-1]
        powers = np.frexp(lengths - 1)[1]
        order = powers.astype(np.uint8).argsort(kind="stable")
        padded_lengths = 1 << powers.take(order)
        padded_starts = np.empty_like(starts)
        padded_starts[order] = padded_lengths.cumsum() - padded_lengths
        padded_idx = np.arange(len(targets)) + (padded_starts - starts).repeat(lengths)
        self.sources = np.zeros(padded_lengths.sum(), sources.dtype)
        self.factors = np.zeros(len(self.sources), factors.dtype)
        self.sources[padded_idx], self.factors[padded_idx] = sources, factors
        self._targets = targets.take(starts.take(order))
        self._counts = np.bincount(powers).tolist()

    def add_to(self, table: np.ndarray, rows: np.ndarray, scratch: np.ndarray) -> None:
        """Add the scaled source ``rows`` to ``table``. ``scratch`` needs three rows per term."""
        sums = scratch[: len(self._targets)]
        scratch = scratch[len(self._targets) :]
        term_slice = sum_slice = slice(0)
        for power, count in enumerate(self._counts):
            if count:
                term_slice = slice(term_slice.stop, term_slice.stop + (count << power))
                sum_slice = slice(sum_slice.stop, sum_slice.stop + count)
                gathered = rows.take(
                    self.sources[term_slice], 0, scratch[: count << power], "clip"
                )
                factors = self.factors[term_slice].reshape(count, 1, -1)
                gathered = gathered.reshape(count, 1 << power, -1)
                multiply = np.matmul if power else np.multiply
                multiply(factors, gathered, sums[sum_slice, None])
        if len(sums):
            sums += table.take(self._targets, 0, scratch[: len(sums)], "clip")
            put_rows(as_row_view(table), self._targets, as_row_view(sums))


@cache
def _has_vector_exp2() -> bool:
    """Check whether NumPy has a SIMD float32 ``exp2``; on many CPUs it uses a scalar loop."""
    loops = opt_func_info("^exp2$", "float32").get("exp2", {})
    return any(not loop["current"].startswith("baseline") for loop in loops.values())


@cache
def _void_dtype(size: int) -> np.dtype:
    return np.dtype((np.void, size))
