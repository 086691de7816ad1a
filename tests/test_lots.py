"""Tests for FIFO matching of payments to lots, against a reference with one queue per address."""

from collections import defaultdict, deque
from datetime import timedelta
from decimal import Decimal
from operator import itemgetter

import pytest

from ledgermill.plans.addresses.lots import match_payment_lots
from tests.support import assert_rows, read_records


def reference_fifo_matches(transactions):
    sort_key = itemgetter(
        "block_timestamp", "block_number", "transaction_index", "hash"
    )
    queues = defaultdict(deque)
    for payment in sorted(
        {row["hash"]: row for row in transactions}.values(), key=sort_key
    ):
        sender = payment["from_address"]
        paid_at = payment["block_timestamp"]
        unmatched = int(payment["value"] or 0)
        if unmatched <= 0 or payment["to_address"] in (None, sender):
            continue
        queues[payment["to_address"]].append((unmatched, payment))
        matches = []
        while unmatched and queues[sender]:
            lot_balance, lot = queues[sender].popleft()
            if lot_balance > unmatched:
                queues[sender].appendleft((lot_balance - unmatched, lot))
            holding_seconds = (paid_at - lot["block_timestamp"]) // timedelta(seconds=1)
            matches.append(
                (
                    lot["hash"],
                    lot["from_address"],
                    Decimal(min(lot_balance, unmatched)),
                    holding_seconds,
                )
            )
            unmatched -= min(lot_balance, unmatched)
        matches += [(None, None, Decimal(unmatched), None)] * bool(unmatched)
        for match_number, lot_match in enumerate(matches, start=1):
            yield payment["hash"], match_number, sender, paid_at, *lot_match


@pytest.mark.parametrize("data_dir", ["sf0.01", "awkward", "empty"], indirect=True)
def test_match_payment_lots(spark, data_dir, tiny_tasks):
    expected = reference_fifo_matches(read_records(data_dir, "chain_transactions"))
    assert_rows(match_payment_lots(spark, data_dir), expected)
