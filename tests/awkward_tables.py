"""Generate a small version of every standard table, filled with edge cases that break jobs.

All data, including the malformed CSV lines, is synthetic.
"""

import random
from datetime import date, datetime

from tallyfence.plans.tables import SCHEMAS
from tests.support import INF, NAN, write_parquet_file

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends\n",
    "\ttab",
    "#hash",
    "null",
    "007",
    "a=b/c%2F*?",
    'nul\0 and "quote"',
    "half._COPYING_",
    "Île ～",
    "Île \U0001f30d",
    "long " * 120,
]
REGIONS = [
    "North",
    "north",
    "NORTH",
    " North",
    "South",
    "Unknown",
    "unknown",
    "île",
    "ÎLE",
]
STATUSES = ["Completed"] * 30 + ["Refunded"] * 8 + ["completed", "Completed "] + TEXTS
METHODS = ["Card", "ACH", "Check", "Cash"] * 10 + TEXTS
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    5e-324,
    1e-9,
    0.1 + 0.2,
    123456789.125,
    9.99,
    9.99,
]
EDGE_CASE_DATES = [
    None,
    date(1, 1, 1),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(9999, 12, 31),
]

LONG_AMOUNT = "1." + "3" * 40
CSV_FIELDS = {
    "id": [
        "",
        "-7",
        "007",
        "+1",
        " 1",
        "1.0",
        "x",
        "9" * 18,
        "9" * 19,
        "2147483648",
        "٣",
        '1"',
    ],
    "day": [
        "",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2024-1-5",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 anything",
        "2024-01-05x",
        "2024-01-05\n",
    ],
    "amount": [
        "",
        "NaN",
        "1e3",
        "8,25",
        "$8.25",
        ".5",
        "5.",
        "-0",
        "-0.50",
        LONG_AMOUNT,
        "1\n",
    ],
}
MALFORMED_LINES = [
    "",
    ",",
    '"',
    "1;2;3;4;5;6",
    '1,"2,3,4,5,6',
    '1,2"x,3,4,5,6',
    '1,"2"x,3,4',
    "1,2,3",
]
LEGACY_DATES = [
    None,
    "",
    "  .",
    "31FEB2024",
    "05mar2024",
    " 05MAR2024 ",
    "05MAR24",
    "01XYZ2024",
]
LEGACY_AMOUNTS = [None, "", ".", "********", " 12.50 ", "1e3", "-.5", "\t1", "9" * 400]


def write(data_dir, empty=False, seed=7):
    """Write the tables to `data_dir` as Parquet files and return the directory path."""
    schemas = SCHEMAS | {"events": "event_id bigint, event_type string, value double"}
    for name, rows in _DataGenerator(seed).tables().items():
        write_parquet_file(
            data_dir / f"{name}.parquet", [] if empty else rows, schemas[name]
        )
    return str(data_dir)


class _DataGenerator(random.Random):
    def tables(self):
        regions = [*REGIONS, *REGIONS, *TEXTS, "__HIVE_DEFAULT_PARTITION__"]
        customers = [
            (n, self.choice(TEXTS), name, self.day()) for n, name in enumerate(regions)
        ]
        txns = [self.transaction(self.randrange(1000)) for _ in range(900)]
        txns += [self.transaction(5) for _ in range(100)]
        txns += [(6, 0, date(2024, 3, 1), 25.0, "Card", "Completed")] * 400
        txns += [
            (2**63 - 1, -5, None, None, None, None),
            (-(2**63), -5, None, NAN, "", ""),
        ]
        customers.append((-5, None, "No amounts", None))
        self.shuffle(txns)
        arrivals = [self.transaction(self.randrange(900, 1100)) for _ in range(200)]
        arrivals += [*self.sample(arrivals, 40), self.transaction(5)]
        return {
            "txns": txns,
            "customers": customers,
            "legacy_txns": [
                row for txn in txns + arrivals[:20] for row in self.legacy(txn)
            ],
            "txn_arrivals": [
                (n, self.moment(), *row) for n, row in enumerate(arrivals)
            ],
            "customer_updates": [
                (n, self.moment(), self.randrange(50), *self.choice(customers)[1:])
                for n in range(40)
            ],
            "txn_csv_lines": self.lines(["id", "id", "day", "amount", "text", "text"]),
            "customer_csv_lines": self.lines(["id", "text", "text", "day"]),
            "report_regions": [
                (name,) for name in [*REGIONS, "North", "", "Polar", "No amounts"]
            ],
            "events": [
                (n // 2, self.choice(TEXTS[:5]), self.amount()) for n in range(300)
            ],
        }

    def sometimes(self, edge_cases, default, probability=0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def day(self):
        return self.sometimes(
            EDGE_CASE_DATES, date(self.randint(2023, 2024), self.randint(1, 12), 28)
        )

    def moment(self):
        return datetime(2026, 3, 8, self.randrange(4), 30)

    def amount(self):
        magnitude = round(self.lognormvariate(4, 1.5), 2)
        return self.sometimes(
            EDGE_CASE_AMOUNTS, self.sometimes([-magnitude], magnitude), 0.2
        )

    def transaction(self, transaction_id):
        customer_id = self.sometimes([None, 0, 0, 0], self.randrange(45), 0.3)
        method_and_status = self.choice(METHODS), self.choice(STATUSES)
        return (
            transaction_id,
            customer_id,
            self.day(),
            self.amount(),
            *method_and_status,
        )

    def legacy(self, txn):
        transaction_id, customer_id, txn_date, amount, method, status = txn
        date_text = f"{txn_date:%d%b}{txn_date.year:04d}".upper() if txn_date else "."
        row = (
            transaction_id,
            self.sometimes([None, 3], customer_id, 0.05),
            self.sometimes(LEGACY_DATES, date_text, 0.05),
            self.sometimes(
                LEGACY_AMOUNTS, "." if amount is None else f"{amount:.2f}", 0.05
            ),
            method and f"{method:8}",
            status and f"{status:12}",
        )
        return [row] * self.sometimes([0, 2], 1, 0.03)

    def lines(self, field_types):
        rows = [("header only.csv", 1, "A,B")]
        for name, count in [
            ("b.csv", 150),
            ("B.csv", 50),
            *[(f"é{n}.csv", 2) for n in range(30)],
        ]:
            rows += [
                (name, line_no, self.line(field_types))
                for line_no in range(1, count + 2)
            ]
        return rows

    def line(self, field_types):
        return self.sometimes(MALFORMED_LINES, ",".join(map(self.field, field_types)))

    def field(self, field_type):
        if field_type == "text":
            text = self.choice(TEXTS + REGIONS) or ""
        else:
            record_id = self.randrange(60)
            amount = self.randrange(99) / 4
            defaults = {"id": record_id, "day": "2024-05-06", "amount": amount}
            text = self.sometimes(
                CSV_FIELDS[field_type], str(defaults[field_type]), 0.25
            )
        if set(text) & set(',"\r\n') or self.random() < 0.2:
            return '"' + text.replace('"', '""') + '"'
        return text
