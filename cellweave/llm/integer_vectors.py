"""Quantize embeddings to integers and compute exact inner products at floating-point BLAS speed.

A double represents every integer up to 2^53 exactly, so large integers are split into limbs narrow enough that no
sum of limb products exceeds that limit. The matrix product of two limbs is then exact in any summation order and on
any machine, and the limb products are shifted and accumulated as 64-bit integers.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

EXACT_BITS = 53
# Leaves headroom to sum 2^15 components in 64 bits.
MAX_COMPONENT = 2**47


def is_finite_vector(embedding: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    return coalesce(
        forall(embedding, lambda value: F.abs(value) < math.inf), lit(False)
    )


def quantize_vectors(embeddings: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """Quantize finite, equal-sized vectors to rows of floor(scale * x). Raise if a scaled magnitude exceeds 2^47."""
    scaled = np.floor(embeddings.flatten().to_numpy().astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) > MAX_COMPONENT:
        raise OverflowError(
            f"A component times {scale} exceeds 2^47; choose a smaller scale."
        )
    return scaled.astype(np.int64).reshape(len(embeddings), dimensions)


def _bit_length(matrix: np.ndarray) -> int:
    """Return the bit length of the largest absolute value in a matrix, at least 1."""
    return max(int(matrix.max(initial=1)), -int(matrix.min(initial=0))).bit_length()


def limb_widths(left_bits: int, right_bits: int, n_terms: int) -> tuple[int, int]:
    """Choose the operands' limb widths to minimize matrix products while keeping every sum below 2^53."""
    bit_budget = EXACT_BITS - (max(n_terms, 1) - 1).bit_length()
    left_width = min(
        range(1, bit_budget),
        key=lambda width: math.ceil(left_bits / width)
        * math.ceil(right_bits / (bit_budget - width)),
    )
    return left_width, bit_budget - left_width


def _split_into_limbs(
    matrix: np.ndarray, bits: int, width: int
) -> dict[int, np.ndarray]:
    """Split ``matrix`` into float64 limbs below 2^width, keyed by bit shift. Shifting and summing them restores it."""
    if bits <= width:
        return {0: matrix.astype(np.float64)}
    signs = np.sign(matrix).astype(np.float64)
    magnitudes = np.abs(matrix).view(np.uint64)
    mask = np.uint64((1 << width) - 1)
    return {
        shift: signs * (magnitudes >> np.uint64(shift) & mask)
        for shift in range(0, bits, width)
    }


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly for 64-bit integers, wrapping modulo 2^64 on overflow."""
    left_bits = _bit_length(left)
    right_bits = _bit_length(right)
    left_width, right_width = limb_widths(left_bits, right_bits, left.shape[1])
    right_limbs = _split_into_limbs(right, right_bits, right_width)

    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for left_shift, left_limb in _split_into_limbs(left, left_bits, left_width).items():
        for right_shift, right_limb in right_limbs.items():
            if left_shift + right_shift < 64:
                total += (left_limb @ right_limb.T).astype(
                    np.int64
                ) << left_shift + right_shift
    return total
