"""Generate a small version of every input table, covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted journals, exports and rule files.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from random import Random

from tests.helpers import write_table

BOOK_IDS = [1, 1, 1, 1, 2, 3, 4, 5, -7, 2**62]
COMMON_ACCOUNTS = [
    "Assets:Checking",
    "Assets:Savings",
    "Expenses:Food:Lunch",
    "Expenses:Rent",
    "[Expenses:Rent]",
    "Income:Salary",
    "Liabilities:Loan",
]
EDGE_CASE_ACCOUNTS = [
    *(
        None,
        "",
        " ",
        ":",
        ":Assets:",
        "Assets::Old",
        "Total",
        "assets:cash",
        "ASSETS:401k",
        "Assets:401K",
    ),
    *(
        "Assets:Savings:Expenses",
        "Expenses:Income Cover",
        "Expenses:Taxes:Income",
        "Expenses:Household",
    ),
    *(
        "[Expenses:Food:Budget]",
        "[Assets:Savings]",
        "[Assets:\nBudget]",
        "]Assets[",
        "(Assets:Checking)",
    ),
    *(
        "İncome",
        "Aſſets",
        "Assets:401\N{KELVIN SIGN}",
        "Liabilities:Amex",
        "Income:401K",
    ),
    *("Expenses:", "Expenses:Crèche 😀", "[Expenses]"),
    *(
        "Expenses:<b>&'\"",
        "Assets:Two  Spaces",
        "Assets:Checking ",
        "Expenses:\uffee",
        "Expenses:P.ts",
    ),
]
COMMON_NOTES = [
    "Corner Cafe",
    "Corner Café",
    "corner  cafe #12",
    "Corner Caf",
    "Cornet Cafe",
    "Landlord",
    "LANDLORD ",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " #1",
        "a #1 #2",
        "Shop #7\n",
        "\\N",
        "\\",
        '"',
        '""',
        '"a"',
        'a"",b',
        "a,b",
        "NULL",
        "null",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "\r",
        "\n",
        "\x00",
        "\ufeffmark",
        "\uffff",
        "a\u2028b",
        "\u0085",
        "\ttab\t",
    ),
    *(
        "#hash",
        "😀😀😀😀😀😀",
        "😀😀😀😀😀😁",
        "Cafe\u0301 Noir",
        "aaaaaa",
        "aaaaaaa",
        "aaaaa",
        "abcdef",
        "abdcef",
    ),
]
EDGE_CASE_DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(2005, 7, 31),
    date(9999, 12, 31),
]
EDGE_CASE_AMOUNTS = [
    None,
    *map(Decimal, ("0", "0.01", "-0.01", "99999999999.99", "-99999999999.99")),
]
MAX_AMOUNT = Decimal("9999999999999999.99")


class EdgeCaseTableGenerator:
    """Generate random rows for each input table. Output is deterministic for a given seed."""

    def __init__(self, seed: int = 1):
        self.random = Random(seed)

    def write(self, folder: Path) -> str:
        tables = (
            *(
                "postings",
                "books",
                "journal_files",
                "csv_exports",
                "journal_entries",
                "entry_edits",
            ),
            *(
                "rule_files",
                "schedule_rules",
                "account_rewrites",
                "account_selections",
                "report_requests",
            ),
        )
        for name in tables:
            write_table(folder, name, getattr(self, name)())
        return str(folder)

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def day(self) -> date | None:
        return self.mostly(
            date(2011, 9, 30) - timedelta(int(self.random.expovariate(1 / 400))),
            EDGE_CASE_DATES,
            0.05,
        )

    def moment(self) -> datetime:
        timestamp = datetime(2011, 5, 1) + timedelta(
            days=self.random.choice([0, 31, 61, 92, 123, 140])
        )
        return self.mostly(
            timestamp,
            [timestamp - timedelta(microseconds=1), datetime(2011, 3, 13, 2, 30)],
            0.3,
        )

    def account(self) -> str | None:
        return self.mostly(
            self.random.choice(COMMON_ACCOUNTS), EDGE_CASE_ACCOUNTS, 0.25
        )

    def note(self) -> str | None:
        return self.mostly(self.random.choice(COMMON_NOTES), EDGE_CASE_TEXTS, 0.25)

    def commodity(self) -> str | None:
        return self.mostly("$", [None, "", "EUR", "$ "], 0.08)

    def amount(self) -> Decimal | None:
        return self.mostly(
            Decimal(self.random.randint(-40, 90) * 25).scaleb(-2),
            EDGE_CASE_AMOUNTS,
            0.04,
        )

    def damaged(self, text: str, fragments: list[str], corruption_rate: float) -> str:
        """Randomly corrupt the text by inserting fragments or replacing a few characters with them."""
        while self.random.random() < corruption_rate:
            offset = self.random.choice(
                [0, len(text), *[self.random.randint(0, len(text))] * 6]
            )
            text = (
                text[:offset]
                + self.random.choice(fragments)
                + text[offset + self.random.choice([0, 0, 1, 4]) :]
            )
        return text

    def postings(self) -> list[dict]:
        checknums = [
            "7",
            "007",
            "8",
            "12",
            "12\n",
            "٣",
            "9" * 15,
            "9" * 16,
            "",
            "-3",
            *map(str, range(20, 60, 3)),
        ]
        rows = [
            {
                "book_id": self.random.choice(BOOK_IDS),
                "xtn_date": self.day(),
                "checknum": self.mostly(None, checknums, 0.6),
                "note": self.note(),
                "account": self.account(),
                "commodity": self.commodity(),
                "amount": self.amount(),
                "cleared": self.mostly("*", [None, "", "!", " ", "😀"], 0.3),
                "tags": self.mostly(None, EDGE_CASE_TEXTS, 0.5),
                "received_at": self.moment(),
            }
            for _ in range(4000)
        ]
        base_row = {
            **rows[0],
            "commodity": "$",
            "note": "Landlord",
            "xtn_date": date(2011, 3, 3),
        }
        rent_row = {**base_row, "book_id": 6, "account": "Expenses:Rent"}
        recurring_bills = [
            {
                **rent_row,
                "amount": 700 + month,
                "xtn_date": date(2010, month, 2 + month % 2),
            }
            for month in range(1, 13)
        ]
        large_amount_rows = [
            {
                **base_row,
                "book_id": 8,
                "account": account,
                "amount": MAX_AMOUNT - offset,
            }
            for account in ("Assets:Savings", "Expenses:Yacht")
            for offset in range(12)
        ]
        minimal_row = {"book_id": 9, "received_at": self.moment()}
        return [
            *rows,
            *rows[:200],
            *rows[:1] * 30,
            *recurring_bills,
            *large_amount_rows,
            minimal_row,
        ]

    def books(self) -> list[dict]:
        parent_chain = {book_id: book_id + 1 for book_id in range(100, 140)}
        parents = {
            1: 100,
            2: 1,
            3: 1,
            4: 4,
            5: 20,
            20: 21,
            21: 22,
            22: 20,
            -7: None,
            6: 999,
            8: -7,
            **parent_chain,
        }
        return [
            {
                "book_id": book_id,
                "parent_book_id": parent_id,
                "kind": self.random.choice(
                    ["household", "Household", "CLÜB", "", None]
                ),
                "pay_cutover": self.mostly(self.day(), [None], 0.4),
            }
            for book_id, parent_id in parents.items()
        ]

    def journal_files(self) -> list[dict]:
        fragments = [
            "\n",
            "\r\n",
            "\r",
            " ",
            "\t",
            "    ",
            "; remark\n",
            "\n \t\r\n",
            "9",
            "-",
            "$",
            "\u2028",
            "\x00",
            "",
        ]

        def make_entry() -> str:
            debit, credit = (
                self.mostly(
                    self.random.choice(COMMON_ACCOUNTS), EDGE_CASE_ACCOUNTS[3:17]
                )
                for _ in range(2)
            )
            amount = self.amount() or Decimal("5.00")
            balanced_suffix = self.random.choice(["", "    ", f"    ${-amount}"])
            suffix = self.mostly(balanced_suffix, ["    $1.00", "\n    Equity"], 0.04)
            header = f"{str(self.day() or '2011-02-30').replace('-', '/')} * {self.mostly('Shop', [' a  b', '😀'])}"
            return self.mostly(
                f"{header}\n    {debit}    ${amount}\n    {credit}{suffix}\n",
                [f"{header}\n"],
                0.02,
            )

        def make_body() -> str | None:
            text = "".join(make_entry() for _ in range(self.random.randint(1, 6)))
            variants = [
                text.replace("\n", "\r\n"),
                text.rstrip(),
                f"\n \n{text}",
                f"\n    Stray\n{text}",
            ]
            text = self.mostly(text, variants, 0.3)
            return self.mostly(
                self.damaged(text, fragments, 0.4),
                [None, "", " \n\t\r\n", "    Stray"],
                0.08,
            )

        file_names = ["a.journal", "A.journal", "", "sub/dir ü+%.journal", "x" * 300]
        return [
            {
                "file_id": i - 5,
                "book_id": self.random.choice(BOOK_IDS),
                "file_name": self.random.choice(file_names),
                "saved_at": self.moment(),
                "body": make_body(),
            }
            for i in range(200)
        ] + [
            {
                "file_id": 900,
                "book_id": 77,
                "file_name": "only",
                "saved_at": self.moment(),
            }
        ]

    def csv_exports(self) -> list[dict]:
        def format_field(text: str | None) -> str:
            if text is None or (
                text and not set(text) & set('",\r\n') and self.random.random() < 0.3
            ):
                return text or ""
            return '"' + text.replace('"', '""') + '"'

        def make_record() -> list[str | None]:
            day = self.day()
            edge_case_dates = [
                "",
                "2011/02/30",
                "2011-01-01",
                "2011/1/1",
                "0000/01/01",
                "2011/01/01\n",
            ]
            zero_padded = "0" * 40 + "1." + "0" * 45
            amount = self.random.choice(
                [None, "800", "7.5", "7.450", "-0", zero_padded, str(MAX_AMOUNT)]
            )
            edge_case_amounts = [
                "",
                "7.456",
                "1e3",
                "+1",
                " 1",
                "1.",
                ".5",
                "1" + "0" * 16,
                "1\n",
                "٣",
            ]
            return [
                self.mostly(day and str(day).replace("-", "/"), edge_case_dates, 0.02),
                self.mostly(None, ["", "12"]),
                *(self.note(), self.account(), self.commodity()),
                self.mostly(amount, edge_case_amounts, 0.03),
                self.mostly(
                    self.random.choice(["*", "", None, '"', "😀"]),
                    ["**", "e\u0301"],
                    0.02,
                ),
                self.mostly(None, EDGE_CASE_TEXTS, 0.5),
            ]

        pool = [make_record() for _ in range(300)]

        def make_body() -> str | None:
            newline = self.random.choice(["\n", "\r\n"])
            records = self.random.choices(pool[:3], k=2) + self.random.choices(
                pool, k=self.random.randint(0, 4)
            )
            text = newline.join(
                ",".join(map(format_field, record)) for record in records
            ) + self.random.choice([newline, ""])
            fragments = ['"', ",", "\n", "\r", " ", ""]
            return self.mostly(
                self.damaged(text, fragments, 0.25),
                [None, "", "\n", ",,,,,,,", "no such book"],
                0.08,
            )

        rows = [
            {
                "export_id": i,
                "book_id": self.random.choice(BOOK_IDS),
                "exported_at": self.moment(),
                "body": make_body(),
            }
            for i in range(250)
        ]
        failed_export = {"book_id": 77, "exported_at": self.moment()}
        return [
            *rows,
            {"export_id": 900, **failed_export},
            {"export_id": 901, "body": ",,,,,,,\r\n,,,,,,,\r", **failed_export},
        ]

    def entry(self, txn_id: int) -> dict:
        amounts = [self.amount() for _ in range(self.mostly(1, [2, 3, 30], 0.3))]
        balance = self.mostly(
            self.random.choice([None, -sum(filter(None, amounts), Decimal(0))]),
            [Decimal(1)],
            0.1,
        )
        commodity = self.commodity()
        legs = [
            self.mostly(
                {
                    "account": self.account(),
                    "commodity": self.mostly(commodity, ["GBP", None], 0.03),
                    "amount": amount,
                },
                [None],
                0.02,
            )
            for amount in (*amounts, balance)
        ]
        self.random.shuffle(legs)
        return {
            "txn_id": txn_id,
            "book_id": self.random.choice(BOOK_IDS),
            "xtn_date": self.day(),
            "payee": self.note(),
            "legs": self.mostly(legs, [None, []], 0.03),
        }

    def journal_entries(self) -> list[dict]:
        rows = [self.entry(txn_id) for txn_id in range(500)]
        near_duplicates = [
            {
                **rows[i % 15],
                "txn_id": 1000 + i,
                "xtn_date": date(2011, 1, self.random.randint(1, 20)),
            }
            for i in range(90)
        ]
        cyclic_transfers = [
            {
                "txn_id": 2000 + i,
                "book_id": 6,
                "legs": [
                    {"account": f"Income:{i}", "commodity": "$", "amount": Decimal(-1)},
                    {
                        "account": f"Income:{(i + 1) % 11}",
                        "commodity": "$",
                        "amount": Decimal(1),
                    },
                ],
            }
            for i in range(11)
        ]
        return rows + near_duplicates + cyclic_transfers

    def entry_edits(self) -> list[dict]:
        rows = [
            {
                **self.entry(self.random.randint(400, 560)),
                "edit_id": edit_id,
                "edited_at": self.moment(),
                "op": self.mostly("put", ["delete", "delete", "PUT", ""], 0.4),
            }
            for edit_id in range(300)
        ]
        return rows + rows[::4]

    def rule_files(self) -> list[dict]:
        invalid_values = [
            None,
            True,
            "7",
            1.0,
            2**31,
            -1e12,
            [],
            [None],
            ["7"],
            [[1]],
            {},
            "2011/02/30",
            "2011/01/01\n",
            "[1]",
        ]
        invalid_legs = [
            None,
            "A",
            [],
            [1],
            ["A", 1, 2],
            *(["A", value] for value in ("1", [1], [1, None], 1e12, True)),
        ]

        def make_rule() -> str:
            amounts = [
                12,
                2.675,
                -0.005,
                1e-7,
                999999999999.99,
                [1, 2],
                [9.5, 1, 3],
                [1, 2, 7],
                None,
            ]
            amount = self.random.choice(amounts)
            fields = {
                "payee": self.random.choice(
                    [self.note() or "", [self.note() or "", "Shop", "Shop"]]
                ),
                "postings": [
                    self.mostly([self.account() or "", amount], invalid_legs, 0.04),
                    ["Assets:Checking"],
                ],
                "start": "2010/03/15",
                "end": self.random.choice(["2010/09/01", "2009/01/01", "9999/12/31"]),
                "day": self.random.choice([31, 0, [], [1, 15, 15], -(2**31)]),
                "dow": self.random.choice([3, [5, 6]]),
                "probability": self.random.choice([0, 0.5, 1, 2]),
                "once": self.random.choice([True, False, None]),
                "Day": {"nested": [1, {"once": 1}]},
            }
            selected_keys = [
                key
                for key in fields
                if self.random.random()
                < (0.98 if key in ("payee", "postings") else 0.4)
            ]
            rule = {
                key: self.mostly(fields[key], invalid_values, 0.02)
                for key in selected_keys
            }
            text = json.dumps(rule, ensure_ascii=self.random.random() < 0.5)
            duplicate_key_variants = [
                '{"payee": 1, "day": "x", ' + text[1:],
                '{"once": {"a": 1, "a": 2}, ' + text[1:],
            ]
            duplicate_key_variants.append(text[:-1] + ', "dow": {"a": 1, "a": 2}}')
            return self.mostly(
                text,
                [*duplicate_key_variants, json.dumps(text), "null", "[]", "7"],
                0.08,
            )

        def make_body() -> str | None:
            text = (
                "["
                + ", ".join(make_rule() for _ in range(self.random.randint(0, 4)))
                + "]"
            )
            edge_cases = [None, "", " ", "{}", "null", '"[]"', "12", "[NaN]", "['a']"]
            edge_cases += [f"{text} x", f"{text}]", f"{text},{text}", f"\n{text}\t"]
            return self.mostly(
                self.damaged(text, [",", '"', "]", "\n", ""], 0.08), edge_cases
            )

        return [
            {
                "rule_file_id": i,
                "book_id": self.random.choice(BOOK_IDS),
                "body": make_body(),
            }
            for i in range(300)
        ]

    def schedule_rules(self) -> list[dict]:
        nan, infinity = float("nan"), float("inf")
        probabilities = [
            0.0,
            -1.0,
            1e-300,
            0.3,
            0.3,
            0.9,
            1.0,
            2.0,
            infinity,
            -infinity,
            nan,
        ]
        ranges = [(5, 20, None), (20, 5, 6), (3, 3, 3), (-9, 4, -9)]
        edge_case_ranges = [(1, 2, 3), (None, 2, None), (None, None, 1), (0, 1e12, 1)]
        edge_case_ranges += [(nan, 1, None), (1, 2, nan), (0, infinity, 1)]

        def make_leg() -> dict | None:
            bounds = dict(
                zip(
                    ("low", "high", "peak"),
                    self.mostly(self.random.choice(ranges), edge_case_ranges, 0.1),
                )
            )
            amount_fields = self.random.choice(
                [{"amount": self.amount()}, bounds, {"amount": self.amount(), **bounds}]
            )
            return self.mostly(
                {"account": self.account(), **amount_fields}, [None], 0.02
            )

        def make_legs() -> list | None:
            random_legs = [make_leg() for _ in range(self.random.randint(1, 3))]
            explicit_legs = [
                {"account": "Expenses:Rent", "amount": 5},
                {"account": "Assets:Checking", "amount": -5},
            ]
            return self.mostly(
                [*random_legs, {"account": "Assets:Checking"}],
                [None, [], random_legs, explicit_legs, explicit_legs],
            )

        return [
            {
                "rule_id": rule_id,
                "book_id": self.mostly(self.random.choice(BOOK_IDS), [88], 0.02),
                "payees": self.mostly(
                    [self.note() for _ in range(self.random.randint(1, 3))],
                    [None, []],
                    0.04,
                ),
                "start_date": self.mostly(self.day(), [None], 0.3),
                "end_date": self.mostly(self.day(), [None], 0.6),
                "once": self.random.choice([None, False, False, True]),
                "month_days": self.random.choice(
                    [None, [], [31], [1, 15, 15], [0, 32, None, 29]]
                ),
                "day_is_list": self.random.choice([None, False, True]),
                "dows": self.random.choice([None, [], [3], [None, 7, -1, 6]]),
                "probability": self.mostly(None, probabilities, 0.5),
                "legs": make_legs(),
            }
            for rule_id in range(250)
        ]

    def account_rewrites(self) -> list[dict]:
        patterns = [
            None,
            "",
            "Rent",
            "rent",
            "Assets",
            "Savings",
            ":",
            "😀",
            "Food",
            "Income",
            "[",
            "Loan",
        ]
        rows = [
            {
                "book_id": self.random.choice(BOOK_IDS),
                "rule_order": self.random.choice([None, 1, 2, 3]),
                "match_text": self.random.choice(patterns),
                "unless_text": self.random.choice(patterns),
                "becomes": self.account(),
            }
            for _ in range(50)
        ]
        names = ["Total", *(f"Step {step};" for step in range(70))]
        chain = [
            {"book_id": 1, "rule_order": 0, "match_text": old, "becomes": new}
            for old, new in pairwise(names)
        ]
        return [
            {"rewrite_id": rewrite_id, **row}
            for rewrite_id, row in enumerate(rows + chain)
        ]

    def account_selections(self) -> list[dict]:
        pattern_lists = [
            None,
            [],
            [None],
            [""],
            ["assets", None],
            ["P.ts", "["],
            ["Income", "Rent"],
        ]
        pattern_lists += [["CRÈCHE", "rent"], ["crèche 😀"], ["401k", "\n"]]
        return [
            {
                "selection_name": f"filter {i}" if i else "",
                "includes": self.random.choice(pattern_lists),
                "ignore_case": self.random.choice([None, False, True, True]),
                "excludes": self.mostly(None, pattern_lists, 0.5),
                "drop_virtual": self.random.choice([None, False, True]),
                "commodity": self.random.choice([None, None, "$", ""]),
            }
            for i in range(70)
        ]

    def report_requests(self) -> list[dict]:
        edge_case_months = [
            None,
            "",
            "2011-07",
            "2011-7-1",
            " 2011-07-01",
            "2011-07-01\n",
            "2011-02-30",
            "0000-01-01",
            "2011/7/1",
        ]
        rows = [
            {
                "request_id": request_id,
                "book_id": self.mostly(
                    self.random.choice(BOOK_IDS), [6, 8, 9, 404], 0.3
                ),
                "month_text": self.mostly(str(self.day()), edge_case_months, 0.3),
                "requested_at": self.moment(),
            }
            for request_id in range(200)
        ]
        return rows + rows[::3]
