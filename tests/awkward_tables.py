"""Small source tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupt amounts, records and settings. Values are
sampled from small pools so that ties, duplicates and boundary values often occur together. The
first value of each pool is sampled for at least a third of the rows.
"""

from __future__ import annotations

import pickle
from collections import OrderedDict
from collections.abc import Sequence
from datetime import timedelta
from random import Random

from ledgermill.functions.addresses import ZERO_ADDRESS
from tests.support import at

WALLETS = [f"0x{n * 0x1F3D5B79 % 16**8:08x}{n:032x}" for n in range(1, 25)]
TOKENS = [f"0x{0xC0:038x}{n:02x}" for n in range(12)]
ADDRESSES = [
    *WALLETS,
    *TOKENS[:3],
    ZERO_ADDRESS,
    WALLETS[0].upper(),
    WALLETS[1] + "\n",
    "",
    "é",
]
TEXTS = ["ABC", None, "", " pad ", "a,b", 'q"uote', "two\nlines", "cr\r\nlf", "\r"]
TEXTS += ["\\N", "雾🜁", "x\\"]
AMOUNTS = [
    *(
        "1000000",
        "0",
        "7",
        "007",
        "42",
        "9" * 18,
        "1" + "0" * 18,
        "5" + "0" * 38,
        "6" + "0" * 38,
    ),
    *(
        "9" * 78,
        "9" * 79,
        None,
        "",
        "  ",
        " 12 ",
        "12\n",
        "-5",
        "+5",
        "1.5",
        ".5",
        "5.",
        "2e6",
    ),
    *("1e999", "NaN", "Infinity", "0x1f", "1d", "1,000", "١٢"),
]
VALUES = [10**18, 0, 1, 3, 50, 10**19 + 1, 10**35 + 7, -4, None]
PATHS = [None, "0", "1", "10", "1,0", "1,0,2", "1,0,2,5", "3,1", "", ",1", "1,"]

MICROSECOND = timedelta(microseconds=1)
_DAYS = ["2023-12-17", "2017-12-31", "2018-01-01", "2023-12-11", "2100-01-02"]
_DAYS += [f"2023-12-{day}" for day in range(18, 24)]
_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 30, 60, 91, 24 * 60 - 10)]
_OFFSETS += [MICROSECOND, timedelta(days=1) - MICROSECOND]
TIMES = [at(day) + offset for day in _DAYS for offset in _OFFSETS]

SETTINGS = [
    None,
    b"",
    b"not a pickle",
    pickle.dumps({"banner": "teal"})[:-3],
    *map(
        pickle.dumps,
        [
            {},
            ["a", "list"],
            OrderedDict(root_dag_id="job"),
            {"root_dag_id": "job", "country_region": "Île", "banner": None},
            {
                "root_dag_id": "gone",
                "banner": [1, {"z": True, "a": None}],
                "big": 10**40,
            },
            {"root_dag_id": 7, "text": 'q"\\\n\x1f\x7f🜁', "\uffff": 1.0, "🜁": 1e-7},
            {"root_dag_id": "", "pair": (1, 2)},
        ],
    ),
]

_RECORD_TEMPLATE = "0xa,0xb,2,1,100,0xc,,0xd,{quantity},{time},{symbol},0xb,11"
_RECORD_DEFAULTS = {"quantity": "5", "time": "2023-12-04 11:01:23 UTC", "symbol": "ABC"}
GOOD_RECORDS = [
    "," * 12,
    *[
        _RECORD_TEMPLATE.format(**_RECORD_DEFAULTS | {"quantity": text})
        for text in ("9" * 38, "-5", '"5"', "")
    ],
    *[
        _RECORD_TEMPLATE.format(**_RECORD_DEFAULTS | {"symbol": text})
        for text in (
            "",
            '""',
            '"a,b"',
            '"q""uote"',
            '"two\n\nlines"',
            '"cr\r\nlf"',
            "\\N",
            " 雾 ",
        )
    ],
]
BAD_RECORDS = [
    "," * 11,
    "," * 13,
    "," * 14,
    "," * 30_000,
    "",
    '0xa,"too\nshort"',
    "txn_hash,block_hash,transfer_type,ref_index,n,f,t,c,quantity,txn_ts,s,o,update_time",
    *[
        _RECORD_TEMPLATE.format(**_RECORD_DEFAULTS | {"symbol": text})
        for text in ('a"b', '"a"b', ' "a"', '"open')
    ],
    *[
        _RECORD_TEMPLATE.format(**_RECORD_DEFAULTS | {"quantity": text})
        for text in ("n/a", "1.5", "1e3", " 5", '""', "1" + "0" * 38)
    ],
    *[
        _RECORD_TEMPLATE.format(**_RECORD_DEFAULTS | {"time": text})
        for text in (
            "2023-02-30 00:00:00 UTC",
            "2023-12-04 24:00:00 UTC",
            "2023-12-04 11:01:23",
        )
    ],
    _RECORD_TEMPLATE.format(**_RECORD_DEFAULTS).replace(",100,", f",{2**63},"),
]
# Two-column (name, number) shards whose records a naive CSV reader would miscount.
MALFORMED_SHARDS = {
    "blank.csv": "a,1\n\na,1\n",
    "only blank.csv": "\n",
    "open.csv": 'b,1\n"b,2\nb,3\nb,4\nb,5\n',
    "wide.csv": f"c,1\n{',' * 30_000}\nc,1\n",
    "quoted.csv": '"two\n\nlines",1\n',
}


class _RandomData(Random):
    def pick(self, pool: Sequence):
        return pool[0] if self.random() < 1 / 3 else self.choice(pool)

    def maybe(self, pool: Sequence):
        return None if self.random() < 0.1 else self.pick(pool)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        self.shuffle(rows)
        return rows


def build_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomData(seed)
    return (
        _build_chain_tables(rng)
        | _build_scheduler_tables(rng)
        | {"staged_lines": _build_staged_lines(rng)}
    )


def _build_chain_tables(rng: _RandomData) -> dict[str, list[dict]]:
    block_numbers = [*range(100, 140), *range(5 * 10**9, 5 * 10**9 + 37)]
    rng.shuffle(block_numbers)
    blocks = [
        {"block_hash": f"0xb{number}", "block_number": number, "block_timestamp": time}
        for number, time in zip(block_numbers, TIMES, strict=True)
    ]

    def make_withdrawal() -> dict | None:
        amount = rng.maybe(["5", "0", "9" * 19, "9" * 20, " 7 ", "1.5", "-2"])
        fields = {
            "index": rng.maybe(range(9)),
            "address": rng.maybe(ADDRESSES),
            "amount": amount,
        }
        return rng.maybe([fields])

    transactions = [
        rng.pick(blocks)
        | {
            "hash": f"0x{rng.getrandbits(64):x}",
            "transaction_index": rng.randrange(3),
            "transaction_type": rng.maybe([2, 1, 0]),
            "from_address": rng.pick(ADDRESSES),
            "to_address": rng.maybe(ADDRESSES[1:] + ADDRESSES[:1] * 8),
            "value": rng.pick(VALUES),
        }
        for _ in range(400)
    ]

    def make_child_row(transaction: dict) -> dict:
        """Build a child row that usually shares the transaction's block and often its addresses."""
        block = transaction if rng.random() < 0.9 else rng.choice(blocks)
        return {name: block[name] for name in blocks[0]} | {
            "transaction_hash": transaction["hash"],
            "from_address": rng.maybe([transaction["from_address"], *ADDRESSES]),
            "to_address": rng.maybe(
                [
                    transaction["to_address"],
                    *[transaction["from_address"]] * 9,
                    *ADDRESSES,
                ]
            ),
        }

    transfers = [
        make_child_row(rng.pick(transactions[:150]))
        | {
            "log_index": n,
            "token_address": rng.pick(TOKENS),
            "value": rng.pick(AMOUNTS),
        }
        for n in range(500)
    ]
    for transfer in transfers[::9]:
        transfer[rng.choice(["from_address", "to_address"])] = ZERO_ADDRESS
    traces = [
        make_child_row(parent)
        | {
            "transaction_hash": rng.maybe([parent["hash"]]),
            "call_type": rng.maybe(
                ["call", "delegatecall", "staticcall", "DELEGATECALL"]
            ),
            "value": rng.pick([parent["value"], *VALUES]),
            "trace_type": rng.pick(["call", "call", "call", "create", "reward"]),
            "trace_address": rng.pick(PATHS),
            "status": rng.maybe([1, 0]),
        }
        for parent in (rng.pick(transactions[:60]) for _ in range(400))
    ]
    contracts = [
        {
            "address": rng.pick(TOKENS[2:9] + WALLETS[1:3]),
            "block_number": rng.choice(block_numbers),
            "is_erc721": rng.pick([False, False, None, None, True]),
        }
        for _ in range(40)
    ]
    contracts.append(
        {"address": TOKENS[1], "block_number": block_numbers[0], "is_erc721": True}
    )
    tokens = [
        {
            "address": rng.pick(TOKENS + WALLETS[1:2]),
            "symbol": rng.choice(TEXTS),
            "name": rng.choice(TEXTS),
            "decimals": rng.maybe(["18", "0", "06", "99", "100", "", "six", "6\n"]),
            "block_number": contract["block_number"],
        }
        for contract in contracts[15:] + contracts[30:]
    ]
    served_transfers = [
        {
            "txn_hash": rng.maybe([source["hash"], source["hash"], "0xgone"]),
            "block_number": source["block_number"],
            "quantity": rng.pick([source["value"], source["value"], 1, None]),
            "txn_ts": rng.maybe(TIMES),
            "token_id": rng.pick(TEXTS),
            "update_time": rng.maybe(range(24)),
        }
        for source in rng.choices(transactions[:120], k=200)
    ]
    stored_blocks = [
        dict(zip(("hash", "number", "timestamp"), block.values()))
        | {
            "withdrawals": rng.maybe(
                [[make_withdrawal() for _ in range(rng.randrange(5))]]
            )
        }
        for block in blocks
        if rng.random() < 0.8
    ]
    return {
        "chain_blocks": rng.with_repeats(stored_blocks),
        "chain_transactions": rng.with_repeats(transactions[:20] + transactions[25:]),
        "chain_token_transfers": rng.with_repeats(transfers),
        "chain_traces": rng.with_repeats(traces),
        "chain_contracts": rng.with_repeats(contracts),
        "chain_tokens": rng.with_repeats(tokens),
        "served_transfers": rng.with_repeats(served_transfers),
        "chain_balances": [
            {"address": address, "eth_balance": rng.pick(VALUES)}
            for address in [*ADDRESSES[3:], "0x2", "0xidle", "0xidle "]
        ],
    }


def _build_scheduler_tables(rng: _RandomData) -> dict[str, list[dict]]:
    dag_ids = ["job", "Job", "job ", "other", "{dag_id}", "雾", "untagged"]
    days = [
        "2023-12-09",
        "2023-10-31",
        "2023-11-01",
        "2023-11-30",
        "2023-12-01",
        "2023-12-10",
    ]
    times = [at(day) + offset for day in days for offset in _OFFSETS]
    default_delays = [
        timedelta(seconds=seconds) for seconds in (60, 0, 1.5, 1800, 3600, 90_000, -30)
    ]

    def add_delay(time, delays=default_delays):
        return rng.maybe([(time or rng.choice(times)) + rng.pick(delays)])

    runs = []
    for row_id in rng.sample(range(1000), 300):
        queued_at = rng.maybe(times)
        start = add_delay(queued_at)
        end = rng.choice([add_delay(start), add_delay(start), rng.choice(times)])
        interval_start = rng.maybe([times[0] + timedelta(hours=rng.randrange(90))])
        runs.append(
            {
                "id": row_id,
                "dag_id": rng.pick(dag_ids),
                "queued_at": queued_at,
                "execution_date": rng.choice(times),
                "start_date": start,
                "end_date": end,
                "state": rng.maybe(
                    ["success", "failed", "failed", "running", "Failed"]
                ),
                "run_id": rng.choice(
                    ["manual__1", "manual_x", "Manual__", "a b+c~*%7E/é", ""]
                ),
                "external_trigger": rng.maybe([False, True]),
                "run_type": rng.pick(["scheduled", "backfill", "manual"]),
                "data_interval_start": interval_start,
                "data_interval_end": add_delay(
                    interval_start, [timedelta(hours=n) for n in (1, 0, 5, -1)]
                ),
                "updated_at": add_delay(end),
                "conf": rng.pick(SETTINGS),
            }
        )
    tag_names = ["daily", "Daily", "a,b", " pad", "", "\uffff", "🜁"]
    tags = [
        {"dag_id": dag_id, "name": name}
        for dag_id in [*dag_ids[:-1], "never ran"]
        for name in rng.sample(tag_names, rng.randint(1, 5))
    ]
    return {"dag_run": runs, "dag_tag": tags}


def _build_staged_lines(rng: _RandomData) -> list[dict]:
    folder = "transfers_from_2023-12-01"
    edge_case_names = [
        "transfers_a b+%20.csv",
        "transfers_[*]:é.gz",
        "Transfers_1.csv",
        "_hidden",
        "..",
    ]
    files = {
        f"{folder}/transfers_empty.csv": [None],
        f"{folder}/transfers_gaps.csv": [None, GOOD_RECORDS[1], None, GOOD_RECORDS[1]],
        f"{folder}/transfers_nested/transfers_0.csv": GOOD_RECORDS,
        f"{folder}_to_2023-12-07/ds=1/transfers_0.csv": GOOD_RECORDS[:2],
        **{f"{folder}/{name}": rng.sample(GOOD_RECORDS, 2) for name in edge_case_names},
        **{
            f"{folder}/transfers_{n}.csv": [
                rng.choice(GOOD_RECORDS),
                bad_record,
                GOOD_RECORDS[1],
            ]
            for n, bad_record in enumerate(BAD_RECORDS)
        },
    }
    rows = [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows
