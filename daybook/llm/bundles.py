"""Pack large numbers of narrow records into bundles of thousands of records per Spark row.

For a record of two or three numbers, per-row overhead far exceeds the data size. A bundle is a row with a
``shard`` and one packed NumPy array per field, using the smallest dtype that fits, as recorded in ``layout``.
Spark shuffles and stores bundles by shard like ordinary rows, and tasks unpack them into flat arrays.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybook.llm.vectors import from_bytes, find_run_starts, to_bytes
from daybook.operators.frames import summarize

RECORDS_PER_BUNDLE = 2_048


def bundle_schema(fields: str) -> str:
    """Return the DDL schema for bundles with the given space-separated field names."""
    return ", ".join(
        [
            "shard bigint",
            "layout string",
            *(f"{name} binary" for name in fields.split()),
        ]
    )


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to shard ids."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def pack_bundles(shard_ids: np.ndarray | int, **fields: np.ndarray) -> pa.Table:
    """Pack records into bundles by shard, preserving order within each shard. Multi-valued fields are 2-D arrays."""
    num_records = len(next(iter(fields.values())))
    fields = {name: _downcast_counts(values) for name, values in fields.items()}
    if np.ndim(shard_ids):
        order = np.argsort(shard_ids := _downcast_counts(shard_ids), kind="stable")
        shard_ids, fields = shard_ids.take(order), {
            name: values.take(order, axis=0) for name, values in fields.items()
        }
    shard_ids = np.broadcast_to(shard_ids, num_records)
    starts = np.union1d(
        find_run_starts(shard_ids), np.arange(0, num_records, RECORDS_PER_BUNDLE)
    )
    layout = json.dumps({name: values.dtype.str for name, values in fields.items()})
    packed = {
        name: from_bytes(
            values.ravel(), np.append(starts, num_records) * values[:1].nbytes
        ).cast(pa.binary())
        for name, values in fields.items()
    }
    return pa.table(
        {
            "shard": shard_ids[starts].astype(np.int64),
            "layout": pa.repeat(layout, len(starts)),
        }
        | packed
    )


def unpack_bundles(bundles: pa.Table) -> SimpleNamespace:
    """Unpack bundles into one flat 64-bit array per field. Bundles that lack a field contribute no values to it."""
    arrays_by_field = {
        name: [np.empty(0, np.int64)]
        for name in bundles.column_names
        if name not in ("shard", "layout")
    }
    for layout in bundles["layout"].unique():
        layout_bundles = bundles.filter(pc.equal(bundles["layout"], layout))
        for name, dtype in json.loads(layout.as_py()).items():
            if name in arrays_by_field:
                arrays_by_field[name] += [
                    to_bytes(chunk)[0].view(dtype)
                    for chunk in layout_bundles[name].chunks
                ]
    return SimpleNamespace(
        **{name: np.concatenate(arrays) for name, arrays in arrays_by_field.items()}
    )


def iter_bundle_slices(
    batches: Iterable[pa.RecordBatch], max_bundles: int = 400
) -> Iterator[SimpleNamespace]:
    """Yield unpacked records from at most ``max_bundles`` bundles at a time."""
    for batch in batches:
        for start in range(0, len(batch), max_bundles):
            yield unpack_bundles(
                pa.Table.from_batches([batch.slice(start, max_bundles)])
            )


def sum_over_bundles(
    bundles: DataFrame,
    num_counts: int,
    count_fn: Callable[[SimpleNamespace], Iterable[int]],
) -> np.ndarray:
    """Apply ``count_fn`` to each slice of records and return the element-wise sum of its ``num_counts`` results."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in iter_bundle_slices(batches):
            yield pa.record_batch(
                {"counts": [np.fromiter(count_fn(records), np.int64)]}
            )

    sum_exprs = {
        f"total_{index}": f"coalesce(sum(counts[{index}]), 0)"
        for index in range(num_counts)
    }
    return np.array(
        summarize(
            bundles.mapInArrow(compute_partial_counts, "counts array<bigint>"),
            [],
            **sum_exprs,
        ).first()
    )


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Dictionary-encode the arrays together. Return the distinct values, then one index array per input."""
    encoded = pa.array(np.concatenate(keys)).dictionary_encode()
    end_offsets = np.cumsum([len(key_array) for key_array in keys])
    return encoded.dictionary.to_numpy(), *np.split(
        encoded.indices.to_numpy().astype(np.intp), end_offsets[:-1]
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum ``values`` for each of ``num_groups`` groups, column by column if ``values`` is 2-D."""
    if values.ndim > 1:
        return np.column_stack(
            [sum_by_group(group_ids, column, num_groups) for column in values.T]
        )
    return np.bincount(group_ids, values, num_groups).astype(
        np.result_type(values, np.int64)
    )


def find_key_indexes(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in the unique ``keys``, or ``len(keys)`` if it is not found."""
    return (
        pc.index_in(lookup_keys, pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
        .astype(np.intp)
    )


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that fits. Hashes and floats are returned unchanged."""
    if (
        values.dtype == np.int64
        and (max_value := values.view(np.uint64).max(initial=0)) < 1 << 32
    ):
        return values.astype(np.min_scalar_type(max_value))
    return values
