"""Vectorized CRC-32: byte strings of equal length are stacked into matrices and processed column by column."""

from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cotrend.llm.batches import lengths_to_offsets, expand_run_lengths

# The reflected CRC-32 generator polynomial used by gzip and PNG.
POLYNOMIAL = np.uint32(0xEDB88320)
ALL_ONES = np.uint32(0xFFFFFFFF)
MAX_MATRIX_WIDTH = 32
BYTE_SHIFTS = (0, 8, 16, 24)


def _build_byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * POLYNOMIAL
    return table


BYTE_TABLE = _build_byte_table()


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each CRC register with the corresponding row of a byte matrix."""
    for column in np.ascontiguousarray(matrix.T):
        registers = (
            BYTE_TABLE.take(registers.astype(np.uint8) ^ column) ^ registers >> 8
        )
    return registers


def _apply_linear_map(registers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Apply a linear map defined by four lookup ``tables``, one per register byte."""
    return reduce(
        np.bitwise_xor,
        (table[registers >> shift & 0xFF] for table, shift in zip(tables, BYTE_SHIFTS)),
    )


def _advance_over_zero_rows(registers: np.ndarray, row_counts: np.ndarray) -> None:
    """Advance each register in place over its count of full-width zero rows, using repeated squaring."""
    single_bytes = np.concatenate(
        [np.arange(256, dtype=np.uint32) << shift for shift in BYTE_SHIFTS]
    )
    step_tables = _update_registers(
        single_bytes, np.zeros((1, MAX_MATRIX_WIDTH), np.uint8)
    ).reshape(4, 256)
    for bit in range(int(row_counts.max()).bit_length()):
        indices = np.flatnonzero(row_counts >> bit & 1)
        registers[indices] = _apply_linear_map(registers[indices], step_tables)
        step_tables = _apply_linear_map(step_tables, step_tables)


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the unsigned CRC-32 of each span of ``data``. Spans may overlap but must not be empty.

    CRCs are linear, so a span longer than ``MAX_MATRIX_WIDTH`` is split into several rows whose
    registers are combined with XOR. This bounds the number of columns regardless of span length.
    """
    if not len(starts):
        return np.empty(0, np.uint32)
    row_counts = -(-lengths // MAX_MATRIX_WIDTH)
    span_indices, rows_after = expand_run_lengths(row_counts)
    remaining = lengths[span_indices] - rows_after * MAX_MATRIX_WIDTH
    widths = np.minimum(remaining, MAX_MATRIX_WIDTH)
    row_starts = starts[span_indices] + remaining - widths
    registers = (remaining == widths) * ALL_ONES

    rows_by_width = np.argsort(widths.astype(np.uint8), kind="stable")
    for width, rows in enumerate(
        np.split(rows_by_width, np.cumsum(np.bincount(widths)))
    ):
        if len(rows):
            registers[rows] = _update_registers(
                registers[rows], sliding_window_view(data, width)[row_starts[rows]]
            )
    _advance_over_zero_rows(registers, rows_after)
    return ~np.bitwise_xor.reduceat(registers, lengths_to_offsets(row_counts)[:-1])
