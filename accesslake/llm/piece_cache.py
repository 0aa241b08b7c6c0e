"""Encode short, frequently repeated text pieces as ids, caching the result per distinct piece."""

from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa

from accesslake.llm.arrays import flat_bytes

# Together these limit a worker's cache to about 70 MB for typical words.
_MAX_PIECES = 400_000
_MAX_PIECE_BYTES = 32


class PieceCache:
    """Cache the result of `encode` per piece. The cache lives as long as its Python worker."""

    def __init__(
        self, encode: Callable[[list[bytes]], Iterable[Iterable[int]]]
    ) -> None:
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all pieces and each piece's offset into them."""
        if len(self._known) > _MAX_PIECES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), _MAX_PIECES // 2))
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, distinct_pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode([distinct_pieces[i] for i in cache_misses])
        ):
            packed_ids[i] = array("i", ids).tobytes()
            if len(distinct_pieces[i]) <= _MAX_PIECE_BYTES:
                self._known[distinct_pieces[i]] = packed_ids[i]
        data, offsets = flat_bytes(
            pa.array(packed_ids, pa.large_binary()).take(encoded.indices)
        )
        return data.view(np.int32), offsets // 4
