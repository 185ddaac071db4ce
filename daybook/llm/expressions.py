"""Spark SQL expression builders for operating on arrays within a row."""

from __future__ import annotations

_SCAN_BLOCK_SIZE = 128


def let(body: str, **bindings: str) -> str:
    """Return SQL that evaluates ``body`` with named bindings, each computed once and in order.

    Catalyst would inline an aliased column into any lambda that references it, recomputing it for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def index_range(count: str) -> str:
    """Return SQL for the array 0, 1, ..., ``count`` - 1, which is empty unless ``count`` is positive."""
    return f"IF({count} > 0, sequence(0, {count} - 1), CAST(array() AS ARRAY<INT>))"


def prefix_scan(values: str, combine: str = "{} + {}") -> str:
    """Return SQL for the prefix scan of an array of non-negative ints: 0, followed by each running total.

    ``combine`` must be associative. Appending to an array in ``aggregate`` copies it, so totals are computed
    within blocks first and then across blocks.
    """

    def sequential_scan(array: str) -> str:
        next_total = combine.format("element_at(so_far, -1)", "item")
        return f"aggregate({array}, array(0), (so_far, item) -> concat(so_far, array({next_total})))"

    block_sql = f"transform({index_range(f'least({_SCAN_BLOCK_SIZE}, size(items) - b * {_SCAN_BLOCK_SIZE})')}, j -> items[b * {_SCAN_BLOCK_SIZE} + j])"
    total_sql = combine.format(
        f"across[int(j DIV {_SCAN_BLOCK_SIZE})]",
        f"inside[int(j DIV {_SCAN_BLOCK_SIZE})][j % {_SCAN_BLOCK_SIZE}]",
    )
    return let(
        f"transform(sequence(0, size(items)), j -> {total_sql})",
        items=values,
        inside=f"transform(sequence(0, int(size(items) DIV {_SCAN_BLOCK_SIZE})), b -> {sequential_scan(block_sql)})",
        across=sequential_scan("transform(inside, totals -> element_at(totals, -1))"),
    )
