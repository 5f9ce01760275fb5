"""Edge-case rows appended to the small sample dataset. All messages are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SMALL, to_arrow_table, make_payment

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "  padded  ",
    'say "no", twice',
    "line one\r\nline two\nline three\r",
    "tab\tand\xa0no-break\u2003spaces",
    "trailing backslash \\",
    "\\x6c\\157ser \\ud83d\\ude00 \\q",
    "lone \\ud83d surrogate, you idiot",
    "lo5ser ID１OT",
    "youareaworthlessidiot,YouAreScum",
    "\u212aind İdiot café ÉCOLE",
    "not very GOOD but so, so terrible!!!!!",
    "--- ... but",
    "#1/7",
    "rent " * 700 + "you stupid idiot",
]

PAYMENTS = [
    *(
        make_payment(100 + n, text, 1, 2, f"2024-02-{n + 1:02} 12:00")
        for n, text in enumerate(TEXTS)
    ),
    # Valid and invalid amount formats, all with the same timestamp.
    *(
        make_payment(200 + n, "rent", 3, 4, "2024-02-01 00:00", amount)
        for n, amount in enumerate(
            [
                "1,234.50",
                "-5.",
                ".5",
                "1e3",
                " 7 ",
                "$5",
                "5d",
                "NaN",
                "1e999",
                "",
                None,
            ]
        )
    ),
    # Null sender, receiver and date, and a self-payment with duplicate deliveries.
    make_payment(300, "you idiot", None, 2, "2024-02-03 10:00"),
    make_payment(301, "you idiot", 1, None, "2024-02-03 10:00"),
    make_payment(302, "you idiot", 1, 2, None),
    *[make_payment(303, "note to self, you idiot", 5, 5, "2024-02-03 10:00")] * 3,
    # A year boundary, a month with no activity, and a late-arriving payment posted two months later.
    make_payment(400, "you liar", 6, 7, "2023-11-30 23:59:59.999999"),
    make_payment(401, "you liar", 6, 7, "2024-01-01 00:00"),
    make_payment(
        402, "you coward", 6, 7, "2024-01-08 00:00", posted="2024-03-02 00:00"
    ),
    make_payment(403, "you creep", 6, 7, "2024-01-08 00:00"),
    # Replies with the same timestamp, exactly on the 30-minute and 24-hour boundaries, and just past them.
    make_payment(404, "stop", 7, 6, "2024-01-08 00:00"),
    make_payment(405, "i am afraid", 7, 6, "2024-01-08 00:30"),
    make_payment(406, "please stop", 7, 6, "2024-01-08 01:00:00.000001"),
    make_payment(407, "you fool", 7, 6, "2024-01-09 00:00"),
    make_payment(408, "too late", 7, 6, "2024-01-09 00:00:00.000001"),
    # An intermediary account, paid exactly seven days before one payment and at the same timestamp as another.
    make_payment(500, "for you", 6, 8, "2024-02-01 09:00"),
    make_payment(501, "same instant", 8, 7, "2024-02-01 09:00"),
    make_payment(502, "you worthless leech", 8, 7, "2024-02-08 09:00"),
    make_payment(503, "a moment too late", 8, 7, "2024-02-08 09:00:00.000001"),
    # Timestamps spanning the daylight saving gap in the test time zone.
    make_payment(600, "before", 9, 10, "2023-10-01 01:50"),
    make_payment(601, "inside", 10, 9, "2023-10-01 02:15"),
    make_payment(602, "after", 9, 10, "2023-10-01 03:05"),
]

HEADER = "tx_description,sender_id,receiver_id,tx_date,amount"
UPLOADS = [
    *(
        ("odd.csv", record_no, record)
        for record_no, record in enumerate(
            [
                f"\ufeff{HEADER}",
                '"a ""quoted"", text\nover two lines",1,-2,2024-02-29T23:59:59.123456,"1,000"',
                ",007,2,2024-02-01,",
                "back\\slash,9223372036854775807,2,2024-02-01 00:00:00,5d",
                "too large,9223372036854775808,2,2024-02-01,1",
                "padded id, 1,2,2024-02-01,1",
                "no such day,1,2,2023-02-29,1",
                "no such hour,1,2,2024-02-01 24:00:00,1",
                'stray " quote,1,2,2024-02-01,1',
                '"closed"early,1,2,2024-02-01,1',
                "",
                HEADER,
            ]
        )
    ),
    ("headless.csv", 1, "rent,1,2,2024-02-01,1"),
    ("only_header.csv", 0, HEADER),
    ("doubled.csv", 0, "sender_id,receiver_id,tx_date,amount,amount"),
    ("doubled.csv", 1, "1,2,2024-02-01,1,1"),
    ("broken.csv", 0, f'"{HEADER}'),
    ("broken.csv", 1, "rent,1,2,2024-02-01,1"),
]

REVIEWS = [
    (1, 6, 7, 202311, 0, datetime(2024, 1, 1)),
    (2, 6, 7, 202311, 1, datetime(2024, 1, 1)),
    (3, 6, 7, 202311, None, datetime(2024, 1, 5)),
    (4, 5, 5, 202401, 1, datetime(2024, 2, 1)),
    (5, 1, 2, 202402, 1, datetime(2024, 3, 1)),
    (6, 98, 99, 202312, 1, datetime(2024, 1, 9)),
]


def load_sample_with_edge_cases() -> dict[str, pa.Table]:
    edge_cases = {
        "payments": PAYMENTS,
        "upload_records": UPLOADS,
        "case_reviews": REVIEWS,
    }
    return {
        name: pa.concat_tables(
            [pq.read_table(Path(SMALL) / f"{name}.parquet"), to_arrow_table(name, rows)]
        )
        for name, rows in edge_cases.items()
    }


def add_hot_keys(payments: pa.Table) -> pa.Table:
    """Skew a third of the payments onto two accounts, many with one timestamp, and add 300 duplicates of one row."""
    rows = payments.to_pylist()
    for row in rows:
        if row["txn_id"] > 1000 and row["txn_id"] % 3 == 0:
            row["sender_id"], row["receiver_id"] = (
                (7, 6) if row["txn_id"] % 7 == 0 else (6, 7)
            )
            if row["txn_id"] % 5 == 0:
                row["tx_date"] = datetime(2024, 2, 10)
    return pa.Table.from_pylist(rows + [rows[-1]] * 300, payments.schema)
