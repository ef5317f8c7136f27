"""Generate a full set of synthetic input tables containing edge-case rows.

The data is deliberately skewed: one customer, one merchant, one file, one manifest path and one
detection each account for about a third of their table.
"""

import csv
import io
import math
import random
from decimal import Decimal

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at
from tillwatch import schemas

TABLE_SCHEMAS = {
    "payments": schemas.PAYMENTS_SCHEMA,
    "customer_importance": schemas.IMPORTANCE_SCHEMA,
    "file_lines": schemas.FILE_LINES_SCHEMA,
    "stored_files": schemas.STORED_FILES_SCHEMA,
    "chunk_manifest": schemas.MANIFEST_SCHEMA,
    "prior_merchant_stats": schemas.MERCHANT_STATS_SCHEMA,
    "prior_pair_stats": schemas.PAIR_STATS_SCHEMA | {"transaction_count": "int"},
    "prior_detections": schemas.STORED_DETECTION_SCHEMA,
    "detection_buffer": schemas.DETECTION_SCHEMA,
}

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "'",
    "'X'",
    "x ",
    "é",
    "é",
    "～",
    "\U0001f4b3",
    'a,"b\\',
]
EDGE_CASE_IDS += ["null", "L" * 170]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
EDGE_CASE_AMOUNTS = [
    *EDGE_CASE_NUMBERS,
    1.005,
    2.675,
    1e-9,
    30.0,
    9_999_999_999_999.99,
    1e13,
    1e300,
]

# Deliberately corrupted CSV fields.
EDGE_CASE_FIELDS = [
    "34.0",
    "34.5",
    "n/a",
    "NaN",
    "12,50",
    " 7.25",
    "-0",
    "1e3",
    "+1",
    "9" * 25,
    "٣",
]

SECONDS_PER_MONTH = 30 * 86_400


def write_edge_case_tables(output_dir, payment_count):
    """Write the tables as Parquet, scaled by ``payment_count``, and return the output directory."""
    for name, rows in _EdgeCaseTableGenerator(payment_count).tables().items():
        table = make_arrow_table(TABLE_SCHEMAS[name], rows)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=10_000)
    return str(output_dir)


class _EdgeCaseTableGenerator(random.Random):
    def __init__(self, size):
        super().__init__(7)
        self.size = size

    def tables(self):
        files = self.files()
        paths = [
            *files,
            *[f"input-chunks/empty_{i}.csv" for i in range(len(files) // 8)],
        ]
        stored_at = {path: self.randrange(SECONDS_PER_MONTH) for path in paths}
        detections = self.with_copies(self.detection, self.size // 100)
        buffered = [self.detection() for _ in detections[::5]] + detections[::3]
        merchants = sorted({self.merchant() for _ in range(self.size // 300)} - {None})
        pairs = dict.fromkeys(
            (self.customer(), self.merchant()) for _ in range(self.size // 100)
        )
        return {
            "payments": self.payments(),
            "customer_importance": [self.rating() for _ in range(self.size // 8)],
            "file_lines": [
                (path, len(path) * i - 5, line)
                for path, lines in files.items()
                for i, line in enumerate(lines)
            ],
            "stored_files": [
                (path, 40 * len(files.get(path, ())), at(stored_at[path]))
                for path in paths
                if self.random() < 0.9
            ],
            "chunk_manifest": [self.chunk(i, stored_at) for i in range(2 * len(files))],
            "prior_merchant_stats": [self.merchant_balance(name) for name in merchants],
            "prior_pair_stats": [
                self.pair_balance(pair) for pair in pairs if None not in pair
            ],
            "prior_detections": [self.stored(detection) for detection in detections],
            "detection_buffer": [row for row in buffered if None not in row[:4]],
        }

    def mostly(self, default, replacements, replacement_rate=0.03):
        return (
            self.choice(replacements) if self.random() < replacement_rate else default
        )

    def with_copies(self, make_row, count):
        duplicate_row = make_row()
        return [self.mostly(make_row(), [duplicate_row], 1 / 3) for _ in range(count)]

    def customer(self):
        return self.mostly(
            self.mostly(f"C_{self.randrange(900)}", ["C_0"], 1 / 3), EDGE_CASE_IDS
        )

    def merchant(self):
        merchant_id = f"M_{int(60 * self.random() ** 2)}"
        return self.mostly(self.mostly(merchant_id, ["M_0"], 1 / 4), EDGE_CASE_IDS, 0.1)

    def payment(self):
        customer = self.customer()
        customer_hash = sum((customer or "").encode())
        return (
            self.mostly(
                self.randrange(720), [None, -1, -200, 1_000_000, 1_000_001, 2**40]
            ),
            customer,
            self.mostly(18 + customer_hash % 60, [None, 0, -5, 999]),
            self.mostly(
                "MMFMF"[customer_hash % 5], [None, "M", "F", "f", " F", "'M'", "U", ""]
            ),
            self.mostly(
                f"'0{customer_hash % 9}123'",
                [None, "''1''", "'", "''", " '1' ", "1'\n"],
            ),
            self.merchant(),
            self.mostly("'28007'", [None, "", "a\r\nb"]),
            self.mostly(self.choice(["es_food", "es_health"]), EDGE_CASE_IDS),
            self.mostly(self.randrange(5_900) / 100, EDGE_CASE_AMOUNTS, 0.01),
            self.mostly(0, [None, 1, 1, 2]),
        )

    def payments(self):
        rows, row_no = [], -(2**62)
        for _ in range(self.size):
            row_no += self.mostly(1, [2, 63, 64, 20_000, 2**53], 0.08)
            is_duplicate = rows and self.random() < 0.03
            rows.append(
                (row_no, *(self.choice(rows)[1:] if is_duplicate else self.payment()))
            )
        self.shuffle(rows)
        return rows

    def rating(self):
        weight = self.mostly(self.randrange(10, 101) / 100, [self.random()], 0.2)
        return (
            self.customer(),
            self.merchant(),
            self.mostly(weight, [*EDGE_CASE_NUMBERS, 7.0], 0.01),
            self.mostly(self.choice(["Purchase", "Transfer"]), [None, "", "purchase "]),
            self.mostly(0, [None, 1, 2]),
        )

    def files(self):
        files = {}
        for i in range(self.size // 500):
            if i % 6 == 5:
                prefix = "importance/"
                lines = self.lines(schemas.IMPORTANCE_FILE_LAYOUT, self.rating, 20)
            else:
                row_count = self.size // 20 if i == 0 else self.choice([0, 1, 30, 200])
                prefix = "input-chunks/" if i % 20 < 19 else "Input-Chunks/"
                lines = self.lines(schemas.PAYMENT_FILE_LAYOUT, self.payment, row_count)
            files[f"{prefix}{i}.csv"] = lines
            if i % 10 == 1:
                files[f"{prefix}again/{i}.csv"] = lines
                files[f"{prefix}{i}.reordered"] = lines[:1] + lines[:0:-1]
        return files

    def lines(self, layout, make_row, row_count):
        columns = list(layout.header)
        header_variants = [
            columns[::-1],
            columns[1:],
            [*columns, "note"],
            [*columns, columns[0]],
            ["STEP"],
            [],
        ]
        header = (
            columns if row_count > 200 else self.mostly(columns, header_variants, 0.3)
        )
        lines = [self.csv_line(header)]
        for _ in range(row_count):
            row = dict(zip(columns, make_row()))
            line = self.csv_line(
                [self.mostly(row.get(name), EDGE_CASE_FIELDS, 0.01) for name in header]
            )
            malformed_lines = [
                "",
                lines[0],
                line[:-9],
                f"{line},",
                f'{line}"',
                f'"x"{line}',
            ]
            lines.append(self.mostly(line, malformed_lines))
        return lines

    def csv_line(self, fields):
        buffer = io.StringIO()
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.1)
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().replace("\r", "").replace("\n", "")

    def chunk(self, index, stored_at):
        paths = list(stored_at)
        path = self.mostly(self.choice(paths), paths[2:3], 1 / 3) if index else paths[0]
        delay = self.choice([-60.000001, -60, 0, 5, 600, 600.000001, 90_000])
        return (
            f"chunk_{self.randrange(1000)}_{index}",
            (
                self.mostly(path, [None, "", "input-chunks/lost.csv"], 0.1)
                if index
                else path
            ),
            self.choice([False, False, True, None]) if index else False,
            self.mostly(
                at(stored_at[path] + delay), [None, at(66_600), at(66_599.999999)], 0.2
            ),
        )

    def merchant_balance(self, merchant):
        total = self.choice([None, 0, 9_700, 9_999, 10_000, 10_001, 2**40])
        return (
            merchant,
            total,
            self.choice([None, 0, 3]),
            0,
            self.choice([None, at(-SECONDS_PER_MONTH)]),
        )

    def pair_balance(self, pair):
        total = self.choice([None, Decimal("-12.35"), Decimal("9999999999999.99")])
        count = self.choice([None, 0, -1, 7, 2**31 - 1])
        return (
            *pair,
            count,
            total,
            self.choice([None, Decimal(0)]),
            self.choice([None, at(-SECONDS_PER_MONTH)]),
        )

    def detection(self):
        # The second run's local start time in Asia/Kolkata falls in New York's DST gap on that date.
        start = self.choice([0.5, 7 * 86_400 + 21 * 3_600])
        pattern = self.choice([("PatId1", "UPGRADE"), ("PatId3", "DEI-NEEDED")])
        return (
            self.mostly(at(start), [None]),
            self.mostly(at(start + self.randrange(-2, 40) / 8), [None]),
            *self.mostly(pattern, [(None, None), ("", "")]),
            self.mostly(self.customer(), EDGE_CASE_IDS, 0.2),
            self.merchant(),
        )

    def stored(self, detection):
        processed = self.choice([False, False, False, True, None])
        created_at = self.choice([None, at(1), at(2)])
        return f"{self.getrandbits(128):032x}", *detection, processed, created_at
