"""Reshard stored documents while moving as few bytes as possible.

A layout lists Parquet files by shard. Spark computes the file sizes, a minimum-cost flow over the shard sizes
plans the transfers, and each transfer is mapped to blocks of consecutive rows. Only files with an outgoing
block are rewritten, each by the tasks that read it, so no text is shuffled. The new layout references all
other files in place, and the old layout remains readable.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from daybook.llm.flow import Transfer, plan_min_cost_transfers
from daybook.operators.frames import create_local_dataframe, project, summarize
from daybook.operators.joins import broadcast_if_small
from daybook.operators.ordered import add_running_aggregates
from daybook.storage.files import escape_glob

# A document's size is the UTF-8 byte length of its text plus one byte for a separator.
ROW_SIZE_SQL = "bigint(coalesce(octet_length(row.text), 0)) + 1"

_SLICE_ROWS = 4_096
_BLOCKS_SCHEMA = "path string, blocks array<struct<first: bigint, shard: int>>"


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardLayout:
    """The files of each shard, in read order. Empty files are omitted."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def one_shard_per_file(cls, spark: SparkSession, path: str) -> ShardLayout:
        """Create a layout with one shard per Parquet file under ``path``, numbered from 0 in path order."""
        df = spark.read.option("recursiveFileLookup", "true").parquet(path)
        return cls(
            spark,
            df.schema,
            [ShardFile(shard, *stats) for shard, stats in enumerate(_measure(df))],
        )

    @property
    def sizes(self) -> Counter[int]:
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def even_capacities(self, num_shards: int) -> list[int]:
        """Return capacities that divide the layout's total bytes evenly across ``num_shards``."""
        base_capacity, remainder = divmod(self.sizes.total(), num_shards)
        return [base_capacity + (shard < remainder) for shard in range(num_shards)]

    def read(self) -> DataFrame:
        """Read each document as a ``row`` struct, with its ``shard`` and zero-based index in that shard (``slot``)."""
        file_offsets, shard_row_counts = [], Counter()
        for file in self.files:
            file_offsets.append((file.path, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.rows
        joined_df = _join_file_listing(
            self, file_offsets, "path string, shard int, first_slot bigint"
        )
        return project(joined_df, "row", "shard", slot="first_slot + position")


def reshard(
    layout: ShardLayout,
    capacities: Sequence[int],
    output_dir: str,
    zones: Mapping[int, str] | None = None,
) -> tuple[ShardLayout, list[Transfer]]:
    """Redistribute documents into shards with the given byte ``capacities``, writing new files to ``output_dir``.

    ``output_dir`` must not already exist. Returns the new layout and the planned transfers between shards.
    Transfers within the same zone (see ``zones``) are preferred. Documents are never split, so a shard may
    deviate from its target size by half a document at either end of a transfer, and a very long document may
    leave a shard empty. All rows and columns are preserved, including duplicates, null ids and null texts
    (which have size 1). Duplicate texts may be assigned to different shards, so a large group of them does
    not cause skew. An empty layout stays empty.
    """
    transfers = plan_min_cost_transfers(layout.sizes, capacities, zones)
    blocks = _blocks(layout.files, transfers)
    unchanged_files = [
        file
        for file in layout.files
        if [shard for _, shard in blocks[file.path]] == [file.shard]
    ]
    for file in unchanged_files:
        del blocks[file.path]
    rewritten_files = (
        _rewrite_shards(layout, _to_row_blocks(layout, blocks), output_dir)
        if blocks
        else []
    )
    cross_shard_transfers = [
        transfer for transfer in transfers if transfer.old_shard != transfer.new_shard
    ]
    return (
        ShardLayout(
            layout.spark,
            layout.schema,
            sorted(unchanged_files + rewritten_files, key=lambda file: file.shard),
        ),
        cross_shard_transfers,
    )


def _blocks(
    files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> dict[str, list[tuple[int, int]]]:
    """Split each file into (first byte, new shard) blocks. Outgoing blocks are taken from the end of a shard."""
    pending_transfers: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    for old_shard, new_shard, size in sorted(
        transfers, key=lambda transfer: transfer.old_shard != transfer.new_shard
    ):
        pending_transfers[old_shard].append((new_shard, size))
    blocks = defaultdict(list)
    for file in files:
        offset = 0
        while offset < file.size:
            shard, size = pending_transfers[file.shard].popleft()
            blocks[file.path].append((offset, shard))
            offset += size
        if offset > file.size:
            pending_transfers[file.shard].appendleft((shard, offset - file.size))
    return blocks


def _to_row_blocks(
    layout: ShardLayout, blocks: Mapping[str, list[tuple[int, int]]]
) -> dict[str, list[tuple[int, int]]]:
    """Convert byte blocks to (first row, new shard) blocks, assigning each row to the block containing its middle byte."""
    split_files = {
        path: file_blocks
        for path, file_blocks in blocks.items()
        if len(file_blocks) > 1
    }
    row_sizes_df = project(
        _with_file_position(_read_files(layout, split_files)),
        "path",
        "position",
        size=ROW_SIZE_SQL,
        slice=f"position DIV {_SLICE_ROWS}",
    )
    offsets_df = add_running_aggregates(
        row_sizes_df, ["path"], ["position"], "slice", sums={"offset": "size"}
    )
    listing_df = broadcast_if_small(
        create_local_dataframe(layout.spark, split_files.items(), _BLOCKS_SCHEMA),
        sum(map(len, split_files.values())),
    )
    assigned_df = project(
        offsets_df.join(listing_df, "path"),
        "path",
        "position",
        shard=_target_shard_at("offset + size DIV 2"),
    )
    row_blocks = defaultdict(list)
    for path, shard, first_row in summarize(
        assigned_df, ["path", "shard"], first="min(position)"
    ).collect():
        row_blocks[path].append((first_row, shard))
    return {
        **blocks,
        **{path: sorted(file_blocks) for path, file_blocks in row_blocks.items()},
    }


def _rewrite_shards(
    layout: ShardLayout, blocks: Mapping[str, list[tuple[int, int]]], output_dir: str
) -> list[ShardFile]:
    partition_column = "shard"
    while partition_column in map(str.lower, layout.schema.names):
        partition_column += "_"
    joined_df = _join_file_listing(layout, list(blocks.items()), _BLOCKS_SCHEMA)
    project(
        joined_df, "row.*", **{partition_column: _target_shard_at("position")}
    ).write.partitionBy(partition_column).parquet(output_dir)
    reader = layout.spark.read.schema(layout.schema).option(
        "recursiveFileLookup", "true"
    )
    file_stats = _measure(reader.parquet(escape_glob(output_dir)))
    return [
        ShardFile(
            int(stats[0].split("/")[-2].removeprefix(f"{partition_column}=")), *stats
        )
        for stats in file_stats
    ]


def _target_shard_at(offset_sql: str) -> str:
    return f"element_at(filter(blocks, block -> block.first <= {offset_sql}), -1).shard"


def _read_files(layout: ShardLayout, paths: Sequence[str]) -> DataFrame:
    return layout.spark.read.schema(layout.schema).parquet(
        *(escape_glob(unquote(path)) for path in paths)
    )


def _with_file_position(df: DataFrame) -> DataFrame:
    """Return each ``row`` of a file scan with its source file ``path`` and its row index in that file (``position``)."""
    metadata = df.metadataColumn("_metadata")
    with_metadata_df = df.select(
        metadata["file_path"], metadata["row_index"], struct("*")
    )
    return with_metadata_df.toDF("path", "position", "row")


def _measure(df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect (path, row count, size) tuples sorted by path. Like Spark's own file listing, this has one entry per file."""
    return sorted(
        map(
            tuple,
            summarize(
                _with_file_position(df),
                ["path"],
                rows="count(*)",
                size=f"sum({ROW_SIZE_SQL})",
            ).collect(),
        )
    )


def _join_file_listing(
    layout: ShardLayout, listing: Sequence[tuple], schema: str
) -> DataFrame:
    """Read the listed files with row positions, and join each row to its file's listing entry on ``path``."""
    listing_df = broadcast_if_small(
        create_local_dataframe(layout.spark, listing, schema), len(listing)
    )
    return _with_file_position(
        _read_files(layout, [entry[0] for entry in listing])
    ).join(listing_df, "path")
