"""Small test tables covering edge cases that are missing from the captured data.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from candleflow.sources.tables import TABLES
from tests.building import (
    make_arrow_table,
    timestamp_at,
    make_candle,
    make_document,
    make_api_trade,
    make_message,
    make_page,
    trade,
    omit_fields,
)

DAY = 86_400

MARKETS = {
    "AZUVK": ("A", "ZUVK", 0.01),
    "BZUVK": ("B", "ZUVK", 1e-7),
    "BA": ("B", "A", None),
    "CB": ("C", "B", math.nan),
    "CA": ("C", "A", 1e-16),
    "CD": ("C", "D", 0.5),
    "ËD": ("Ë", "D", 0.0),
    "XY": ("X", "Y", -1.0),
    "IDLE": ("I", "ZUVK", 1.0),
}
EDGE_CASE_SYMBOLS = [*list(MARKETS)[:-1], "007", ' a,"b"\\ ', "x/y=%41", "FLAT"]
CURSORS = {"AZUVK": 4090, "BA": -5, "007": 2**62, "ËD": 0, "IDLE": 1}


def write_tables(output_dir: Path, empty: bool = False) -> None:
    """Write all input tables to ``output_dir`` as Parquet, with no rows if ``empty`` is set."""
    rng = random.Random(7)
    history = _generate_candle_history(rng)
    tables = {
        "trades": _generate_trades(rng),
        "candle_history": history,
        "candle_batches": _generate_batches(rng, history),
        "candle_docs": _generate_documents(history),
        "trade_messages": _messages(rng),
        "trade_pages": _generate_pages(rng),
        "markets": [
            dict(zip(TABLES["markets"].names, (symbol, *attributes)))
            for symbol, attributes in MARKETS.items()
        ],
        "watchlists": [
            {
                "list_name": "main",
                "symbol_list": "azuvk,\tBA , ,007,ëd,AZUVK,nowhere,cb",
            },
            {"list_name": "majors", "symbol_list": "007, ëd,idle"},
            {"list_name": "unset", "symbol_list": None},
        ],
        "ingest_cursors": [
            {"symbol": symbol, "last_trade_id": cursor}
            for symbol, cursor in CURSORS.items()
        ],
        "saved_offsets": [
            {"log_partition": partition, "next_offset": offset}
            for partition, offset in {0: 10, 1: 10**9, 5: 3}.items()
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(TABLES[name], [] if empty else rows),
            output_dir / f"{name}.parquet",
        )


def _generate_symbol_trades(
    rng: random.Random, symbol: str, num_trades: int
) -> list[dict]:
    """Generate trades around midnight with block-sized ID gaps and tied or out-of-order times."""
    trade_id = rng.choice([-40, 4000, 2**40 - 30])
    seconds = DAY - 50.0
    price, is_buyer_maker, trades = 100.0, False, []
    for _ in range(num_trades):
        trade_id += rng.choices([1, 2, 4096, 10**6], [94, 2, 3, 1])[0]
        time_step = rng.choices(
            [0, 0.001, 0.5, 2, 2.001, 5, -6, 60], [50, 8, 20, 8, 3, 7, 2, 2]
        )[0]
        seconds += time_step
        is_buyer_maker = (
            rng.choice([True, False, None]) if time_step else is_buyer_maker
        )
        if symbol != "FLAT":
            price = round(price * (1 + rng.gauss(0, 0.0006)), 2)
        trade_price = price * (1.05 if symbol != "FLAT" and rng.random() < 0.02 else 1)
        qty = rng.choice([1.0, 0.1, 3e-9, round(rng.uniform(0, 9), 3) + 0.001])
        row = trade(
            symbol, trade_id, seconds, trade_price, qty, is_buyer_maker=is_buyer_maker
        )
        row["ingest_time"] += rng.choice([-2000, 0, 0, 350, 9000, 9001, 70_000])
        trades.append(row)
    return trades


def _generate_trades(rng: random.Random) -> list[dict]:
    rows = [
        row
        for s in EDGE_CASE_SYMBOLS
        for row in _generate_symbol_trades(rng, s, 900 if s == "AZUVK" else 120)
    ]
    rows += [
        trade("SWEEP", trade_id, DAY)
        for trade_id in (*range(-3, 4100), 8191, 8192, 12288)
    ]
    rows += [trade("DUST", trade_id, DAY, 1.0, 1e-9) for trade_id in range(3)]
    corruptions = [
        {"price": None},
        {"price": math.nan},
        {"price": 99.0},
        {"qty": 0.0},
        {"qty": -1.0},
        {"quote_qty": math.inf},
        {"trade_time": None},
        {"trade_time": 2**63 - 1},
        {"trade_time": 1_704_067_200},
        {"trade_time": 1_704_500_000_000},
        {"is_buyer_maker": None},
    ]
    for index, row in enumerate(rng.sample(rows[:2000], 220)):
        time_override = {"ingest_time": row["ingest_time"] + rng.choice([-7, 7])}
        rows += [row, {**row, **corruptions[index % len(corruptions)], **time_override}]
    return rows + [
        {**rows[0], "ingest_time": rows[0]["ingest_time"] + 10 + n} for n in range(500)
    ]


def _generate_candle_history(rng: random.Random) -> list[dict]:
    window_starts = [
        *range(DAY - 3000, DAY + 600, 5),
        *range(2 * DAY - 200, 2 * DAY + 200, 5),
        9 * DAY,
    ]
    market_returns = {seconds: rng.gauss(0, 0.002) for seconds in window_starts}
    corruptions = [
        {"volume": math.nan},
        {"volume": 0.0},
        {"first_price": 0.0},
        {"last_price": math.nan},
        {"high": 1.0},
        {"trade_count": -3},
        {"vwap": math.inf},
    ]
    rows = []
    for index, symbol in enumerate(EDGE_CASE_SYMBOLS):
        close = 50.0 + index
        sample_rate = [1.0, 0.5, 0.2, 0.02][index % 4] + 0.5 * (symbol == "FLAT")
        for seconds in window_starts:
            open_price = close
            if symbol != "FLAT":
                factor = 1 + market_returns[seconds] * (index < 7) + rng.gauss(0, 0.001)
                close = round(close * factor, 4)
            if rng.random() >= sample_rate:
                continue
            high_low = {"high": max(open_price, close), "low": min(open_price, close)}
            row = make_candle(
                symbol, seconds, close, first_price=open_price, **high_low
            )
            row.update(trade_count=rng.randrange(1, 9), volume=rng.uniform(0.1, 5))
            if rng.random() < 0.02:
                row.update(
                    rng.choice(
                        [*corruptions, {"window_end": timestamp_at(seconds + 5.9)}]
                    )
                )
            rows.append(row)
    return rows + [
        make_candle("AZUVK", DAY - 2.5, 50.0),
        make_candle("CB", DAY + 1.25),
        make_candle("LONE", DAY),
    ]


def _generate_batches(rng: random.Random, history: list[dict]) -> list[dict]:
    rows = []
    for batch_id in (3, 4, 900, 5000):
        updates = [
            {**row, "trade_count": batch_id} for row in rng.sample(history[:60], 20)
        ]
        inserts = [
            make_candle(None, 5, batch_id),
            make_candle("NEW", 5 * batch_id, vwap=None, high=None),
        ]
        inserts.append(make_candle("NEW", 0, low=None, first_price=200.0))
        rows += [{"batch_id": batch_id, **row} for row in updates + inserts]
    return rows + rows[:30]


def _generate_documents(history: list[dict]) -> list[dict]:
    valid_candle = make_candle("007", 0)
    edge_cases = [
        "",
        "null",
        "[]",
        "{}",
        '{"symbol": "AZUVK"',
        make_document("", valid_candle)["doc_json"] + " tail",
        {**valid_candle, "symbol": ""},
        {**valid_candle, "symbol": 7},
        {**valid_candle, "volume": "NaN"},
        {**valid_candle, "volume": 12, "vwap": math.nan},
        {
            **valid_candle,
            "trade_count": 2.0,
            "high": [1],
            "low": {"amount": 1},
            "first_price": True,
        },
        {
            **valid_candle,
            "window_start": 1_704_067_200,
            "window_end": "2024-02-30T00:00:00Z",
        },
        {**valid_candle, "window_start": "2024-01-01 00:00:00", "window_end": None},
        {
            **omit_fields(valid_candle, "vwap"),
            "VWAP": 1.0,
            "note": {"vwap": math.nan},
            "é": None,
        },
    ]
    history_docs = [
        make_document(f"{r['symbol']}|{r['window_start'].isoformat()}", r)
        for r in history[::9]
    ]
    return history_docs + [
        make_document(f"{index:x}", fields) for index, fields in enumerate(edge_cases)
    ]


def _messages(rng: random.Random) -> list[dict]:
    trades = [
        row
        for symbol in EDGE_CASE_SYMBOLS
        for row in _generate_symbol_trades(rng, symbol, 90)
    ]
    valid_trade = trades[0]
    payloads = sorted(trades, key=lambda row: row["ingest_time"])
    conflicting_duplicates = [
        {**row, "price": row["price"] * 1.02} for row in rng.sample(trades, 80)
    ]
    malformed_payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"{}",
        json.dumps([valid_trade]),
        json.dumps(valid_trade)[:-1],
        json.dumps(valid_trade) + "}",
        json.dumps(valid_trade) * 2,
        json.dumps(valid_trade).replace('"', "'"),
        json.dumps(valid_trade).encode().replace(b"AZUVK", b"AZ\xffVK"),
        {**valid_trade, "trade_id": "7"},
        {**valid_trade, "trade_id": 7.0},
        {**valid_trade, "trade_id": 2**63},
        {**valid_trade, "symbol": 417},
        {**valid_trade, "symbol": {"name": "AZUVK"}},
        {**valid_trade, "price": "NaN", "qty": "Infinity"},
        {**valid_trade, "price": math.nan, "qty": 0},
        {**valid_trade, "quote_qty": math.inf},
        {**valid_trade, "trade_time": 2**63 - 1},
        {**valid_trade, "trade_time": -1},
        {**valid_trade, "trade_time": valid_trade["trade_time"] + 3_600_000},
        {**valid_trade, "extra": {"trade_id": 1, "price": 0}, "is_buyer_maker": "yes"},
    ]
    for payload in conflicting_duplicates + malformed_payloads:
        payloads.insert(rng.randrange(len(payloads) // 2, len(payloads)), payload)
    rows, offset = [], 4000
    for index, payload in enumerate(payloads):
        offset += rng.choice([1, 1, 1, 50])
        row = make_message(
            offset,
            payload,
            rng.choice([0, 0, 0, 1, 2]),
            log_time=timestamp_at(index * 200),
        )
        rows.append(
            {**row, "msg_key": rng.choice([row["msg_key"]] * 20 + [None, b"\xff"])}
        )
    return rows


def _generate_pages(rng: random.Random) -> list[dict]:
    backlog = [
        (
            "AZUVK",
            [make_api_trade(n, n / 100) for n in range(first_id, first_id + 1000)],
            200,
        )
        for first_id in range(3500, 10_500, 950)
    ]
    polls = [
        (symbol, [make_api_trade(n, n, p=f"{rng.uniform(1, 9):.3f}") for n in ids], 200)
        for symbol in ("BA", "CB", "ËD", "007")
        for ids in ([1, 2], [5, 3, 5], [], [4, 6], [2], [30, 9])
    ]
    malformed_trades = [
        make_api_trade(40, p=1.5),
        make_api_trade(41, p="1e3"),
        make_api_trade(42, q="-1"),
        make_api_trade(43, q="0.0"),
        make_api_trade(44, q="1."),
        make_api_trade(45, m="true"),
        make_api_trade(46, T=1.0),
        make_api_trade(47, T=10**15),
        make_api_trade("48"),
        {**omit_fields(make_api_trade(49), "m"), "M": True, "t": 1},
        make_api_trade(40),
    ]
    failures = [
        ("BA", malformed_trades, 200),
        (
            "BA",
            [
                make_api_trade(50),
                7,
                None,
                [make_api_trade(51)],
                json.dumps(make_api_trade(52)),
                make_api_trade(53),
            ],
            200,
        ),
        ("BA", [make_api_trade(54), None], 200),
        ("BA", [make_api_trade(60)], 503),
        ("BA", json.dumps([make_api_trade(61)])[:-1], 200),
        ("BA", json.dumps([make_api_trade(62)]) + "]", 200),
        ("BA", json.dumps(make_api_trade(63)), 200),
        ("XY", "", 200),
        ("XY", None, 200),
        ("XY", None, None),
        ("XY", "{}", 429),
        ("XY", "{}", 418),
    ]
    return [
        make_page(4000 + 300 * n, *response)
        for n, response in enumerate(backlog + polls + failures)
    ]
