import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from daybook.llm.flow import plan_min_cost_transfers
from daybook.llm.jobs import rebalance_shards
from daybook.llm.resharding import ShardLayout, reshard
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, load_sample_texts
from tests.support import rows


def make_layout(spark, directory, *rows_per_file, clashing=False):
    directory.mkdir()
    for index, records in enumerate(rows_per_file):
        pq.write_table(
            make_documents_df(spark, records, clashing).toArrow(),
            directory / f"part {index} 100%.parquet",
        )
    return ShardLayout.one_shard_per_file(spark, str(directory))


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_transfer_plan_minimises_total_and_cross_zone_movement():
    rng = random.Random(8)
    for _ in range(300):
        sizes = {shard: rng.randrange(50) for shard in range(rng.randint(0, 8))}
        capacities = [rng.randrange(50) for _ in range(rng.randint(1, 8))]
        capacities[0] += max(0, sum(sizes.values()) - sum(capacities))
        zones = {shard: rng.choice("xyz") for shard in range(8)}
        sent = Counter()
        received = Counter()
        moved_size = 0
        cross_zone_size = 0
        for old_shard, new_shard, size in plan_min_cost_transfers(
            sizes, capacities, zones
        ):
            sent[old_shard] += size
            received[new_shard] += size
            moved_size += size * (old_shard != new_shard)
            cross_zone_size += size * (zones[old_shard] != zones[new_shard])
        excess = {
            shard: sizes.get(shard, 0) - dict(enumerate(capacities)).get(shard, 0)
            for shard in zones
        }
        assert sent == Counter(sizes) and received <= Counter(
            dict(enumerate(capacities))
        )
        assert moved_size == sum(max(0, extra) for extra in excess.values())
        assert cross_zone_size == sum(
            max(0, sum(excess[s] for s in zones if zones[s] == zone)) for zone in "xyz"
        )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_min_cost_transfers({0: 10}, [4, 5])


def test_rewrites_only_files_that_lose_rows(spark, tmp_path):
    row_counts = {0: 9_000, 10_000: 1_000, 20_000: 2_000}
    rows_per_file = (
        [(first_id + n, "same text") for n in range(count)]
        for first_id, count in row_counts.items()
    )
    old_layout = make_layout(spark, tmp_path / "old", *rows_per_file)
    new_layout, moves = reshard(
        old_layout, old_layout.even_capacities(4), str(tmp_path / "new")
    )
    assert moves == [(0, 1, 20_000), (0, 2, 10_000), (0, 3, 30_000)]
    assert new_layout.sizes == dict.fromkeys(range(4), 30_000)
    assert set(new_layout.files) & set(old_layout.files) == set(old_layout.files[1:])
    assert rows(new_layout.read(), "row.doc_id") == rows(
        old_layout.read(), "row.doc_id"
    )
    assert_contiguous_slots(new_layout.read())

    assert reshard(
        new_layout, new_layout.even_capacities(4), str(tmp_path / "unused")
    ) == (new_layout, [])
    smaller_layout, moves = reshard(
        new_layout, new_layout.even_capacities(3), str(tmp_path / "fewer")
    )
    assert (smaller_layout.sizes, {move.old_shard for move in moves}) == (
        dict.fromkeys(range(3), 40_000),
        {3},
    )


def test_preserves_edge_case_rows_long_text_and_colliding_columns(spark, tmp_path):
    records = [*EDGE_CASE_ROWS, (6, "x" * 3_000_000), *EDGE_CASE_ROWS]
    old_layout = make_layout(spark, tmp_path / "old", records, [], clashing=True)
    new_layout, _ = reshard(
        old_layout, old_layout.even_capacities(3), str(tmp_path / "new")
    )
    assert rows(new_layout.read().select("row.*")) == rows(
        make_documents_df(spark, records, clashing=True)
    )
    assert [file.rows for file in new_layout.files] == [9, 1, 9]


def test_handles_empty_input(spark, tmp_path):
    old_layout = make_layout(spark, tmp_path / "old", [])
    assert (
        reshard(old_layout, old_layout.even_capacities(16), str(tmp_path / "new"))[0]
        .read()
        .isEmpty()
    )


def test_job_balances_data_across_sixteen_shards(spark, sample):
    encoded_texts = {
        doc_id: (text or "").encode()
        for doc_id, text in load_sample_texts(sample("odd")).items()
    }
    sharded_df = rebalance_shards(spark, sample("odd"))
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    )
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max(map(len, encoded_texts.values()))
        for size in sizes.values()
    )
    assert_contiguous_slots(sharded_df)
