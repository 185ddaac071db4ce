"""Allow or block URLs using host and path rules stored as memory-mapped sorted digest arrays.

Each executor fetches the index files once and its tasks share them through the OS page cache, so a large
rule list uses no heap and the input rows are never shuffled.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from daybook.functions.sql import literal
from daybook.llm.corpus import drop_stored_tables, store, unique_column_name
from daybook.llm.digest_array import DigestArray
from daybook.llm.vectors import digests
from daybook.operators.frames import project, summarize
from daybook.storage.files import FileSystem
from daybook.storage.scratch import get_scratch_root

SEGMENT_BYTES = 32 << 20

# Maximum disk space a rule list may use on each executor.
LIST_BYTES = 16 << 30

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")
_URLS_PER_PROBE = 2_000


def _lower_ascii(value: str) -> str:
    return f"translate({value}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


@dataclass(frozen=True)
class RuleIndex:
    """The segment files of an indexed rule list, and the distinct (host label count, path length) pairs of its rules."""

    segments: Sequence[str]
    shapes: Sequence[tuple[int, int]]

    def match(self, hosts: Sequence[str], paths: Sequence[str]) -> list[dict | None]:
        """Return the highest-priority matching ``rule`` and its ``verdict`` for each URL, or None if no rule matches."""
        candidates = [self._candidates(host, path) for host, path in zip(hosts, paths)]
        url_indices = np.repeat(
            np.arange(len(candidates)), [len(url_keys) for url_keys in candidates]
        )
        keys = pa.array(
            [key for url_keys in candidates for key in url_keys], pa.large_string()
        )
        key_hashes = digests(keys)
        hits = {}
        for name in self.segments:
            segment = DigestArray(pa.memory_map(SparkFiles.get(name)))
            row_indices = segment.find(keys, key_hashes)
            matched_rules = segment.rows.select(["rule", "verdict"]).take(
                row_indices[row_indices >= 0]
            )
            hits.update(
                zip(
                    np.flatnonzero(row_indices >= 0).tolist(), matched_rules.to_pylist()
                )
            )
        decisions: list[dict | None] = [None] * len(candidates)
        for key_index in sorted(hits, reverse=True):
            decisions[url_indices[key_index]] = hits[key_index]
        return decisions

    def _candidates(self, host: str, path: str) -> list[str]:
        """Return the lookup keys of all rules that could match, highest priority first."""
        labels = host.split(".")
        candidates = [
            (".".join(labels[-depth:]), path[:length])
            for depth, length in self.shapes
            if depth <= len(labels) and length <= len(path)
        ]
        candidates.sort(
            key=lambda rule: (len(rule[0]) + len(rule[1]), len(rule[0])), reverse=True
        )
        return [f"{rule_host}?{rule_path}" for rule_host, rule_path in candidates]


def index_rules(
    rules: DataFrame, segment_bytes: int = SEGMENT_BYTES, list_bytes: int = LIST_BYTES
) -> RuleIndex:
    """Index rules with ``host``, ``path`` and ``verdict`` (allow or block), and distribute them to the executors.

    A null path is treated as empty and matches every path. Rules without a host are ignored. Conflicting
    rules for the same host and path, and any verdict other than allow, resolve to block. The index is built
    one segment of about ``segment_bytes`` at a time; a list larger than ``list_bytes`` raises ``ValueError``.
    Segment files stay in the shared scratch directory because executors added later also fetch them.
    """
    spark = rules.sparkSession
    normalised = project(
        rules.filter("host <> ''"),
        "verdict",
        host=_lower_ascii("host"),
        path="coalesce(path, '')",
    )
    deduplicated = store(
        summarize(
            normalised,
            ["host", "path"],
            verdict="IF(every(verdict <=> 'allow'), 'allow', 'block')",
        )
    )
    with_shapes = project(
        deduplicated, "*", depth="size(split(host, '[.]'))", length="length(path)"
    )
    shapes = summarize(
        with_shapes,
        ["depth", "length"],
        size="sum(2 * octet_length(host || path) + 32)",
    ).collect()
    if (size := sum(shape.size for shape in shapes)) > list_bytes:
        raise ValueError(
            f"the rules take {size} bytes of each executor's disk; list_bytes allows {list_bytes}"
        )

    fs = FileSystem(spark, get_scratch_root(spark))
    segments = []
    for segment_id in range(num_segments := math.ceil(size / segment_bytes)):
        segment_rules = deduplicated.filter(
            f"pmod(xxhash64(host, path), {num_segments}) = {segment_id}"
        )
        table = project(
            segment_rules, "verdict", rule="host || path", key="host || '?' || path"
        ).toArrow()
        segments.append(f"daybook-url-rules-{uuid.uuid4().hex}.arrow")
        fs.publish(segments[-1], DigestArray.build(table))
        spark.sparkContext.addFile(f"{fs.root}/{segments[-1]}")
    drop_stored_tables(deduplicated)
    return RuleIndex(segments, [(shape.depth, shape.length) for shape in shapes])


def classify_urls(
    pages: DataFrame, rules: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url`` in ``pages``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased. The path
    continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins, with ties
    going to the longer host. If no rule matches, the verdict is ``default``. Existing columns with these four
    names are replaced. URLs may be any length, duplicate rows are preserved, and empty input gives empty output.
    """
    decision_type = pa.struct([("rule", pa.string()), ("verdict", pa.string())])

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        hosts = hosts.to_pylist()
        paths = paths.to_pylist()
        decisions = []
        for start in range(0, len(hosts), _URLS_PER_PROBE):
            decisions += rules.match(
                hosts[start : start + _URLS_PER_PROBE],
                paths[start : start + _URLS_PER_PROBE],
            )
        return pa.array(decisions, decision_type)

    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, {group}), '')"
        for group in (1, 2)
    )
    decision_column = unique_column_name(pages, "decision")
    return (
        pages.withColumns({"host": expr(_lower_ascii(host)), "path": expr(path)})
        .withColumn(decision_column, match_rules("host", "path"))
        .withColumns(
            {
                "rule": col(f"{decision_column}.rule"),
                "verdict": coalesce(f"{decision_column}.verdict", lit(default)),
            }
        )
        .drop(decision_column)
    )
