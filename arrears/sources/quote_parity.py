"""Find record boundaries in a CSV block for both initial states: inside and outside quotes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from arrears.operators.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Cumulative counts within a block, including the current line. A line flips the quote state if it
# has an odd number of quotes. Non-blank lines end after an even or odd number of flips: even ends
# are record boundaries if the block starts outside quotes, and odd ends if it starts inside.
RUNNING_COUNT_FIELDS = ("lines", "flips", "even_ends", "odd_ends")
RUNNING_COUNT_TYPE = (
    f"struct<{', '.join(f'{name}: long' for name in RUNNING_COUNT_FIELDS)}>"
)


def running_counts(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute ``RUNNING_COUNT_FIELDS`` for each line.

    Expects batches of (block ID, flips quote state, is blank) arrays, in file order.
    """
    current_block = None
    offsets = np.zeros(len(RUNNING_COUNT_FIELDS), np.int64)
    for batch in batches:
        block_ids, flips, is_blank = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        counts = np.zeros((len(RUNNING_COUNT_FIELDS), len(block_ids)), np.int64)
        block_starts = np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1
        for start, end in pairwise([0, *block_starts, len(block_ids)]):
            if block_ids[start] != current_block:
                current_block = block_ids[start]
                offsets = np.zeros_like(offsets)
            block_flips = flips[start:end]
            nonblank = ~is_blank[start:end]
            odd = (offsets[1] + block_flips.cumsum()) % 2 == 1
            deltas = np.array(
                [
                    np.ones_like(block_flips),
                    block_flips,
                    nonblank & ~odd,
                    nonblank & odd,
                ]
            )
            counts[:, start:end] = offsets[:, None] + deltas.cumsum(axis=1)
            offsets = counts[:, end - 1]
        yield pa.StructArray.from_arrays(list(counts), RUNNING_COUNT_FIELDS)
