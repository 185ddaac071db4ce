"""An exact-match string index backed by flat arrays, which can be memory-mapped or broadcast without conversion."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm.vectors import digests


class DigestArray:
    """A lookup table sorted by the 64-bit ``digest`` of each row's unique ``key``."""

    def __init__(self, source: pa.NativeFile | bytes) -> None:
        """Open the output of ``build`` without copying it."""
        self.rows: pa.RecordBatch = pa.ipc.open_file(source).get_batch(0)
        self._digests = self.rows["digest"].to_numpy()

    @staticmethod
    def build(rows: pa.Table) -> bytes:
        """Serialise ``rows``, which must have a string or binary ``key`` column, in the Arrow IPC file format."""
        keys = rows["key"].cast(pa.large_binary()).combine_chunks()
        columns = {
            name: rows[name].combine_chunks()
            for name in rows.column_names
            if name != "key"
        }
        batch = pa.record_batch(
            columns | {"key": keys, "digest": digests(keys)}
        ).sort_by("digest")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def find(self, keys: pa.Array, key_digests: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing. ``key_digests`` holds the digests of ``keys``.

        A binary search finds the first row with the digest, and the stored key is compared to confirm the match.
        On a hash collision, the search continues with the next row that has the same digest.
        """
        keys = keys.cast(pa.large_binary())
        row_indexes = np.full(len(keys), -1)
        pending = np.argsort(key_digests)
        candidates = np.searchsorted(self._digests, key_digests[pending])
        while len(pending):
            digest_matches = candidates < len(self._digests)
            digest_matches[digest_matches] = (
                self._digests[candidates[digest_matches]]
                == key_digests[pending[digest_matches]]
            )
            pending = pending[digest_matches]
            candidates = candidates[digest_matches]
            key_matches = pc.equal(
                self.rows["key"].take(candidates), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            row_indexes[pending[key_matches]] = candidates[key_matches]
            pending = pending[~key_matches]
            candidates = candidates[~key_matches] + 1
        return row_indexes
