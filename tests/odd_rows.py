"""Synthetic tables with low-cardinality values, to force key collisions and exercise edge cases.

Every nullable field is sometimes null, IDs repeat, and the JSON and CSV are deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, timedelta

from hearthbook.sources.review_grid import REVIEW_HEADINGS
from hearthbook.tables import ACCOUNT_INFO

PARENTS = ["Big Bank"] * 4 + ["Crédit 2", "big bank", "Bank 3", "Bank 4", "Bank 5", ""]
ACCOUNTS = ["a0"] * 4 + [
    "a1",
    "a2",
    "A1",
    "a3",
    "a4",
    "a5",
    "a6",
    "xMANUAL_1",
    "unknown",
    "",
]
NAMES = [
    "CAFE",
    "CAFE 1",
    "cafe 12",
    "CAFÉ",
    "café",
    "FUEL #01",
    "FUEL #02",
    "GYM",
    "🍜",
    "￥",
    "",
]
LABELS = ["Dining", "Dining", "Gas", "Income", "Transfer", "dining", "Été", "", ""]
AMOUNTS = ["5.00", "5.00", "-5.00", "5.25", "6.00", "7.50", "-7.50", "0.00", "900.00"]
USER_ENTERED_AMOUNTS = [
    *AMOUNTS * 2,
    "5",
    "-0.004",
    "2.675",
    "-2.675",
    "$14.20",
    " 5",
    "5.",
    "1e2",
    "",
]
USER_ENTERED_DATES = ["2023-02-30", "6/1/2024", "2024-06-01 ", "02/29/2024", "soon", ""]

STATEMENT_HEADERS = {
    "debit_credit": ["Status", "Date", "Description", "Debit", "Credit"],
    "bank": [
        "Date",
        "Description",
        "Original Description",
        "Category",
        "Amount",
        "Status",
    ],
    "card_detailed": ["Date", "Description", "Amount", "Extended Details", "Category"],
    "card_plain": ["Date", "Description", "Extended Details", "Amount", "Post Date"],
    "card_posted": [
        "Transaction Date",
        "Post Date",
        "Description",
        "Category",
        "Amount",
        "Memo",
    ],
    "other_layout": ["Date", "Description", "Amount"],
}

FAILED_BODIES = [
    None,
    "",
    "[]",
    "<html>gateway</html>",
    '{"transactions":[{"transaction_id":"t1"',
    '{"transactions":[],"accounts":[]} and more',
    "{'transactions':[],'accounts':[]}",
    '{"transactions":{},"accounts":"[]","total_transactions":9}',
    '{"error_code":"ITEM_LOGIN_REQUIRED"}',
    '{"error_code":"ITEM_LOGIN_REQUIRED"}',
    '{"error_code":"NO_ACCOUNTS"}',
    '{"error_code":"no_accounts","transactions":null}',
]


class EdgeCaseRowGenerator(random.Random):
    """Generate random rows with one method per table; :meth:`tables` builds every table."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "feed_sources": self.feed_sources(),
            "account_ref": self.numbered(self.listing, 24),
            "blocklist": self.blocklist(),
            "feed_responses": self.with_copies(self.feed_responses()),
            "drop_files": self.drop_files(),
            "review_rows": self.with_copies(self.review_rows()),
            "raw_txns": self.numbered(self.raw_txn, 700),
            "account_info": self.account_info(),
            "raw_balances": self.raw_balances(),
            "ledger_txns": self.numbered(self.ledger_txn, 600) + self.subscription(),
            "sheet_edits": self.numbered(self.edit, 200),
            "training_labels": self.numbered(self.example, 120),
        }

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def numbered(self, row_factory, count: int) -> list[dict]:
        return [
            {**row_factory(), "seq": seq}
            for seq in self.sample(range(-50, 5 * count), count)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 8)

    def txn_id(self) -> str:
        return self.choice(
            ["hot", "T1", "t1 ", "🍜", "￥", *[f"t{self.randrange(900)}"] * 40]
        )

    def day(self) -> date:
        boundary_dates = [
            date(2022, 12, 19),
            date(2022, 12, 20),
            date(2023, 1, 1),
            date(2024, 6, 30),
        ]
        base_date = self.choice(
            [*boundary_dates, *[date(2024, 5, 28), date(2024, 6, 3)] * 6]
        )
        return base_date + timedelta(self.choice([0, self.randint(-4, 4)]))

    def instant(self) -> str:
        return (
            f"2024-06-{self.randint(5, 14):02}T{self.choice(['00:00:00', '23:59:59'])}"
        )

    def name(self) -> str:
        return self.choice(
            [*NAMES, f"SHOP {self.randrange(4000)}", "MONTHLY SERVICE CHARGE"]
        )

    def feed_sources(self) -> list[dict]:
        states = [(True, None), (True, False), (True, True), (False, None)]
        names = [
            "Big Bank",
            "Crédit 2",
            "big bank",
            "Bank 3",
            "Bank 4",
            "never fetched",
        ]
        return [
            {"source_name": name, "is_linked": linked, "is_disabled": disabled}
            for name, (linked, disabled) in zip(names, states * 2)
        ]

    def listing(self) -> dict:
        return {
            "account_name_parent": self.pick([*PARENTS[3:-2], "", "only listed"]),
            "account_sheet": self.pick(["50/50 'été'", "home", "Home", "", "茶" * 90]),
            "account_txns_include": self.pick([True, True, False]),
            "balance_type": self.pick(
                ["CC", "Checking", "Savings", "HSA", "Retirement", "cc"]
            ),
            "owner_name": self.pick(["home", "home", "office"]),
        }

    def blocklist(self) -> list[dict]:
        entries = [("txn_id", self.txn_id()) for _ in range(40)] + [("txn_id", None)]
        entries += [("txn_name", name) for name in ("GYM", "GYM", "cafe", None)] + [
            ("x", "CAFE")
        ]
        return [{"entry_kind": kind, "entry_value": value} for kind, value in entries]

    def sparse(self, fields: dict) -> dict:
        return {
            key: self.maybe(value)
            for key, value in fields.items()
            if self.random() > 0.04
        }

    def item(self) -> dict:
        times = [
            "T23:59:59.999Z",
            "T00:30:00+05:30",
            "T22:00:00-05:00",
            "T10:00:00",
            "T25:00:00Z",
        ]
        return self.sparse(
            {
                "transaction_id": self.choice(
                    [self.txn_id(), f"f{self.randrange(40)}"]
                ),
                "account_id": self.choice([*ACCOUNTS, "new0", "new1"]),
                "date": str(self.day()),
                "name": self.choice([self.name(), 'say "hi"\n']),
                "merchant_name": "Cafe",
                "amount": self.choice([5, 5.0, -7.5, 0.1]),
                "pending": self.random() < 0.3,
                "pending_transaction_id": f"f{self.randrange(120)}",
                "category": self.choice([[], ["Food", "Cafe"], [None]]),
                "personal_finance_category": self.sparse(
                    {"primary": "A", "detailed": "A_B"}
                ),
                "location": self.sparse({"city": "Zürich", "store_number": "007"}),
                "check_number": self.choice([12, 12.5, 10**12]),
                "authorized_datetime": f"{self.day()}{self.choice(times)}",
            }
        )

    def feed_account(self) -> dict:
        balances = {
            "current": 1.5,
            "available": -2,
            "limit": 0,
            "iso_currency_code": "USD",
        }
        return self.sparse(
            {
                "account_id": self.choice([*ACCOUNTS, f"new{self.randrange(6)}"]),
                "name": self.name(),
                "type": "credit",
                "mask": "0012",
                "balances": self.sparse(balances),
            }
        )

    def feed_responses(self) -> list[dict]:
        responses = []
        for fetch_id in range(10, 700, 10):
            source = self.choice(PARENTS)
            pages = [
                ("accounts", 0),
                *(("transactions", n) for n in range(self.randint(0, 3))),
            ]
            for kind, page_no in pages:
                entry_factory = self.feed_account if kind == "accounts" else self.item
                page_size = self.randrange(7)
                entries = [
                    self.choice([entry_factory()] * 20 + [None, 3])
                    for _ in range(page_size)
                ]
                body = {"total_transactions": self.pick(range(8)), kind: entries}
                failed = self.random() < 0.17
                responses.append(
                    {
                        "fetch_id": fetch_id,
                        "source_name": self.choice([source] * 30 + PARENTS[3:5]),
                        "feed_kind": kind,
                        "page_no": page_no,
                        "fetched_at": self.instant(),
                        "window_start": self.choice(["2024-05-28", "2023-01-01"]),
                        "window_end": self.choice(["2024-06-03", "2024-06-30"]),
                        "response_body": (
                            self.choice(FAILED_BODIES) if failed else json.dumps(body)
                        ),
                    }
                )
        return responses

    def typed(self, column: str) -> str:
        if column.lower().endswith(("date", "_dt")):
            day = self.day()
            return self.choice([f"{day}", f"{day:%m/%d/%Y}"] * 15 + USER_ENTERED_DATES)
        if column.lower().endswith(("amount", "debit", "credit", "balance")):
            return self.choice(USER_ENTERED_AMOUNTS)
        ids = {
            "txn_id": self.txn_id(),
            "account_id": self.choice([*ACCOUNTS, "new0", "m1", "m2"]),
        }
        csv_edge_cases = [
            "a,b",
            'say "hi"',
            "two\r\n\nlines",
            " padded ",
            '"',
            "back\\slash",
            "",
        ]
        return self.choice([ids.get(column, self.name())] * 20 + csv_edge_cases)

    def csv_text(self, columns: list[str]) -> str:
        header = self.sample(columns, len(columns) - (self.random() < 0.15))
        header += self.choice([[], [], [], header[:1], ["extra"]])
        records = [
            [self.typed(column) for column in header] for _ in range(self.randrange(14))
        ]
        records += self.choices(records, k=len(records) // 4)
        ragged_rows = [
            self.choice([row] * 15 + [row[:-1], [*row, ""], []]) for row in records
        ]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([header, *ragged_rows])
        content = self.choice(["", "\ufeff", "\n"]) + buffer.getvalue()
        return self.choice([content] * 8 + [content.rstrip("\r\n"), "", "\ufeff"])

    def drop_files(self) -> list[dict]:
        manual_txn_columns = [
            "txn_id",
            "account_id",
            "txn_date",
            "txn_name",
            "txn_amount",
            "create_dt",
        ]
        columns_by_path = {
            **{
                f"statements/{name}/PARENT/FILE": h
                for name, h in STATEMENT_HEADERS.items()
            },
            "balances/PARENT/balance.csv": ["date", "balance"],
            "balances/PARENT/FILE": ["date", "balance"],
            "income/home/FILE": ["txn_id", "txn_date", "txn_amount", "memo"],
            "income/other/FILE": ["txn_id", "txn_date", "txn_amount"],
            "manual/txns/FILE": manual_txn_columns,
            "manual/accounts/FILE": ACCOUNT_INFO.columns,
            "history/FILE": ["txn_desc", "txn_cat"],
        }
        names = ["a.csv", "b.csv", "é.csv", "balance.csv"] * 3 + [
            ".csv",
            "a.CSV",
            "old/a.csv",
        ]
        files = [
            (
                path.replace("PARENT", self.choice(PARENTS)).replace(
                    "FILE", self.choice(names)
                ),
                text,
            )
            for path, columns in columns_by_path.items()
            for text in (self.csv_text(columns) for _ in range(9))
        ]
        files = self.sample(files + files[::7], len(files))
        timestamps = sorted(self.instant() for _ in files)
        return [
            {
                "file_id": 3 * n,
                "landed_at": landed_at,
                "file_path": path,
                "file_text": text,
            }
            for n, (landed_at, (path, text)) in enumerate(zip(timestamps, files))
        ]

    def cell(self, column: str) -> str | None:
        composite_key = (
            f"{self.day()}~{self.choice(AMOUNTS)}~{self.choice(NAMES)}~Big Bank_1"
        )
        choices = {
            "Date": [
                "45440",
                "45441",
                "045446",
                "0",
                "1234567",
                "45440.5",
                "2024-06-01",
                "",
            ],
            "Amount": USER_ENTERED_AMOUNTS,
            "Category": [*LABELS, "No Category"],
            "Complete": ["True", "True", "False", "true", "yes", ""],
            "Key": [
                *[self.txn_id()] * 4,
                f"f{self.randrange(40)}",
                composite_key,
                composite_key,
                composite_key,
                "",
                "  ",
            ],
        }
        return self.maybe(self.choice(choices.get(column, NAMES)), 0.03)

    def review_rows(self) -> list[dict]:
        rows = []
        for pull_id in range(30):
            header = self.sample(list(REVIEW_HEADINGS), 7)
            header[0] = self.choice([header[0], header[0], header[1], "Format", None])
            grid = [
                [self.cell(column) for column in header]
                for _ in range(self.randrange(40))
            ]
            grid = [
                self.choice([cells] * 12 + [cells[:6], [*cells, ""], []])
                for cells in grid
            ]
            pull_metadata = {"pull_id": pull_id, "tab_name": f"tab {pull_id % 3}"}
            rows += [
                {
                    **pull_metadata,
                    "row_no": row_no,
                    "pulled_at": self.instant(),
                    "cells": cells,
                }
                for row_no, cells in enumerate(
                    [["Title"], [], header, *grid][: 2 + 50 * pull_id]
                )
            ]
        return rows

    def txn(self) -> dict:
        return {
            "txn_id": self.txn_id(),
            "txn_date": self.maybe(self.day()),
            "txn_name": self.maybe(self.name()),
            "txn_amount": self.pick([*AMOUNTS * 6, "9999999999999999.99"]),
        }

    def raw_txn(self) -> dict:
        return {
            **self.txn(),
            "account_id": self.pick(ACCOUNTS),
            "merchant_name": self.maybe(self.name()),
            "feed_cat_detail": self.pick(["A_B", "A_C", ""]),
            "create_dt": self.maybe(self.day() + timedelta(self.choice([0, 30, 31]))),
            "raw_data": self.choice(
                [json.dumps(self.item())] * 30 + FAILED_BODIES + ["3", "{}"]
            ),
            "is_current": self.random() < 0.9,
        }

    def account_info(self) -> list[dict]:
        parents = ["Big Bank"] * 4 + [
            "Crédit 2",
            None,
            "only snapshots",
            "Bank 3",
            "Bank 4",
            "",
        ]
        ids = [account for account in dict.fromkeys(ACCOUNTS) if account != "unknown"]
        types = ["depository", "credit", "credit", None, "depository", "Credit"] * 2
        return [
            {
                "account_id": account,
                "account_name": self.maybe("Main"),
                "account_name_parent": parent,
                "account_type": account_type,
            }
            for account, parent, account_type in zip(ids, parents, types)
        ]

    def raw_balances(self) -> list[dict]:
        snapshot_keys = {(self.choice(ACCOUNTS[:-3]), self.day()) for _ in range(110)}
        snapshot_keys |= {
            ("xMANUAL_1", date(2022, 12, 1)),
            ("unknown", date(2024, 6, 1)),
        }
        return [
            {
                "account_id": account,
                "bal_date": day,
                "bal_current": self.pick(["-3.00", "-1.00", "0.00", "10.00", "250.75"]),
                "bal_limit": self.pick(["0.00", "300.00", "7.00"]),
            }
            for account, day in sorted(snapshot_keys)
        ]

    def ledger_txn(self) -> dict:
        return {
            **self.txn(),
            "account_id": self.choice(ACCOUNTS),
            "account_name_parent": self.pick(PARENTS),
            "account_name": self.maybe("Main"),
            "txn_cat": self.choice(LABELS),
            "txn_cat_flag": self.random() < 0.3,
        }

    def subscription(self) -> list[dict]:
        charge = {**self.ledger_txn(), "txn_name": "WEEKLY BOX", "txn_amount": "9.99"}
        return [
            {**charge, "seq": 9000 + n, "txn_date": date(2024, 1, 1) + timedelta(n)}
            for n in (0, 7, 14, 24, 60)
        ]

    def edit(self) -> dict:
        return {
            **self.txn(),
            "account_name_parent": self.pick(PARENTS),
            "txn_cat": self.pick(LABELS),
            "txn_cat_flag": self.pick([True, False, None]),
        }

    def example(self) -> dict:
        txn = self.txn()
        majority_label = "Gas" if "F" in (txn["txn_name"] or "") else "Dining"
        return {**txn, "txn_cat": self.pick([majority_label] * 12 + LABELS)}
