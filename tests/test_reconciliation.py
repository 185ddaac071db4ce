import hashlib
import random
from collections import defaultdict

import pytest
from daybook.plans.reconciliation import matching
from daybook.plans.snapshots.models import TRANSACTIONS
from tests.support import bronze, entry, reversal, rows, build_snapshot


def test_entry_and_its_reversal_share_a_match_key(spark):
    later_reversal = reversal(
        2, cusip=None, process_date="03/05/26", trade_date="03/05/26"
    )
    enriched_df = matching.enrich(
        build_snapshot(spark, TRANSACTIONS, entry(1, cusip=None), later_reversal)
    )
    expected_key = hashlib.md5(
        b"0120001A|<null>|2026-03-03|CAD|5.000|50.000|50.000|BUY"
    ).hexdigest()
    assert rows(enriched_df, "cancel_match_key") == [expected_key, expected_key]


def test_hot_key_pairing_matches_sequential_reference(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(11)
    entries = [
        rng.choice([entry, entry, reversal])(
            rng.randrange(40),
            sequencer=str(i),
            cusip=rng.choice(["HOT", "HOT", f"C{i % 30}"]),
            description=rng.choice([None, "", "a", "B", "é"]),
            time_sequencer=rng.choice([None, "1", "2"]),
            transaction_cancelled=rng.choice(["YES", "NO", "NO", None]),
        )
        for i in range(600)
    ]
    scope_df = matching.build_cancellation_scope(
        matching.enrich(build_snapshot(spark, TRANSACTIONS, *entries))
    )
    queues = defaultdict(lambda: {1: [], -1: []})
    for row in scope_df.collect():
        sort_key = (
            not row.is_cancelled,
            row.description or "",
            row.time_sequencer or 9,
            row.row_id,
        )
        queues[row.cancel_match_key][1 if row.quantity > 0 else -1].append(sort_key)
    expected = [
        (match_key, side, rank, sort_key[-1])
        for match_key, sides in queues.items()
        for rank, pair in enumerate(zip(sorted(sides[1]), sorted(sides[-1])), start=1)
        for side, sort_key in zip((1, -1), pair)
    ]
    assert rows(
        matching.pair_entries(scope_df, task_rows=20).drop("pair_id")
    ) == sorted(expected)
