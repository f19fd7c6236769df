"""Generate a small synthetic test archive covering the data quality issues the feeds allow.

Keys are drawn from small pools to produce duplicates and collisions, and nearly every column can be null.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from setlake.sources.archive import SCHEMAS
from tests.helpers import make_arrow_table, at, jan

DAYS = range(2, 10)
SET_NUMBERS = [
    "007-1",
    "007-1 ",
    "7-1",
    "kx1-1",
    "KX1-1",
    "",
    "é-1",
    "￮-1",
    "🧱-1",
    *map(str, range(12)),
]
OWNERS = [-5, 0, 1, 2, 3, 4, 5, 3_000_000_017]
THEME_IDS = [-1, *range(12), 2**40]
TEXTS = [
    "Tram",
    "tram",
    "Tram ",
    " ",
    "",
    'a "b", c',
    "a\\",
    "a\nb",
    "a\r\nb",
    "\t",
    "null",
    "城 🧱",
    "o'clock",
]
LONG_TEXT = "long " * 8000
PRICES = [
    Decimal(text) for text in ("0.00", "-3.10", "0.01", "19.99", "20.00", "99999999.99")
]
CSV_VALUES = [
    *TEXTS,
    *(
        "7",
        "-7",
        "007",
        "+7",
        " 7",
        "7.",
        "7.50",
        "1e3",
        "٧",
        "2147483648",
        "9223372036854775808",
    ),
    *("TRUE", "false", "t", "2024-02-29", "2025-02-29", "2025-1-2"),
]
BAD_JSON_LINES = [
    '{"a": 1}{"a": 2}',
    '{"results": [',
    "[]",
    "null",
    "7",
    "<html>",
    "{'a': 1}",
    "  }",
    "",
    " \r",
]


def write_archive(folder: Path, tables: dict[str, list]) -> str:
    """Write ``tables`` as Parquet files and return the archive path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_messy_tables(seed: int) -> dict[str, list]:
    generator = _TableGenerator(seed)
    tables = {name: list(getattr(generator, name)()) for name in SCHEMAS}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _TableGenerator(random.Random):
    """Seeded test data generator. Each table has a method of the same name that yields its rows."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.ids = count(1)

    def maybe(self, values, null_probability=0.12):
        return None if self.random() < null_probability else self.choice(values)

    def copies(self, row):
        return [row] * self.choice([1, 1, 1, 2, 3])

    def times(self, day):
        fetched_at = at(
            day,
            self.choice([0, 0, 5, 23]),
            self.choice([0, 59]),
            microsecond=self.choice([0, 999_999]),
        )
        delay = self.choice(
            [
                timedelta(0),
                timedelta(hours=1),
                timedelta(hours=1, microseconds=1),
                timedelta(days=4),
            ]
        )
        return fetched_at, fetched_at + delay

    def some_date(self):
        return self.maybe(
            [
                date(2023, 12, 31),
                date(2024, 2, 29),
                date(2024, 11, 30),
                jan(1),
                date(2026, 3, 1),
            ]
        )

    def set_values(self):
        return (
            self.maybe(TEXTS),
            self.maybe([0, 1999, 2023, 2025]),
            self.maybe([*THEME_IDS[:6], 99]),
            self.maybe([-1, 0, 5, 120, 2**31 - 1]),
            self.maybe([*TEXTS, LONG_TEXT]),
        )

    def element(self):
        set_info = {
            "set_num": self.maybe([*SET_NUMBERS, "new", "newer"]),
            "name": self.maybe(TEXTS),
        }
        return self.maybe(
            [
                {
                    "quantity": self.maybe([0, 1, 2, 2**31 - 1]),
                    "set": self.maybe([set_info]),
                }
            ]
        )

    def set_drops(self):
        values = {set_num: self.set_values() for set_num in [*SET_NUMBERS, None]}
        for day in (day for day in DAYS if day != 5):
            for set_num in [set_num for set_num in values if self.random() < 0.85]:
                for _ in range(self.choice([1, 1, 1, 2])):
                    values[set_num] = (
                        self.set_values() if self.random() < 0.2 else values[set_num]
                    )
                    yield next(self.ids), jan(day), set_num, *values[set_num], at(
                        self.choice([day, day, 11])
                    )

    def theme_drops(self):
        for day in (day for day in DAYS if day != 7):
            for theme_id in [*THEME_IDS, None, *self.sample(THEME_IDS, 3)]:
                yield next(self.ids), jan(day), theme_id, self.maybe(TEXTS), self.maybe(
                    [*THEME_IDS, 77, 99], 0.2
                )

    def owner_profile(self):
        return (
            (jan(day), self.maybe(OWNERS), self.maybe(TEXTS), at(day))
            for day in DAYS
            if day != 6
        )

    def profile_drops(self):
        for day in self.choices(DAYS, k=70):
            values = self.maybe(OWNERS), self.maybe(TEXTS), self.maybe(TEXTS)
            yield from self.copies(
                (next(self.ids), jan(day), *values, *self.times(day))
            )

    def owned_pages(self):
        for day in DAYS:
            for list_id in self.sample(range(8), 6):
                sizes = [self.randrange(4) for _ in range(self.randint(1, 2))]
                for page_no, size in [
                    *enumerate(sizes, 1),
                    *self.choice([[], [], [(1, sizes[0])]]),
                ]:
                    results = self.maybe([[self.element() for _ in range(size)]])
                    page = (
                        self.maybe([OWNERS[list_id // 2]]),
                        list_id,
                        page_no,
                        self.maybe([sum(sizes)]),
                        results,
                    )
                    yield from self.copies(
                        (next(self.ids), jan(day), *page, *self.times(day))
                    )

    def owned_facts(self):
        for _ in range(110):
            key = self.maybe([*SET_NUMBERS[:-4], "gone"]), self.maybe(OWNERS)
            yield from self.copies((*key, self.some_date(), self.maybe(PRICES)))

    def price_entries(self):
        for day in self.choices(DAYS[:2], k=80):
            entry = (
                self.maybe(OWNERS[:4]),
                self.maybe(SET_NUMBERS[:6]),
                self.some_date(),
                self.maybe(PRICES),
            )
            yield from self.copies((next(self.ids), *entry, *self.times(day)))

    def inventories(self):
        return (
            (inventory_id, self.maybe([-1, 1, 2]), self.maybe(SET_NUMBERS))
            for inventory_id in range(30)
        )

    def inventory_parts(self):
        for _ in range(80):
            part_key = self.maybe(["01", "1", "", "é", "🧱"]), self.maybe([0, 1])
            row = (
                self.randrange(33),
                *part_key,
                self.maybe([-1, 0, 1, 5, 2**31 - 1]),
                self.maybe([True, False]),
            )
            yield from self.copies(row)

    def inventory_sets(self):
        for _ in range(32):
            yield from self.copies(
                (self.randrange(33), self.maybe(SET_NUMBERS), self.maybe([-1, 0, 1, 3]))
            )

    def landing_files(self):
        generators = {
            "Catalog/Sets/{}/sets.csv": self.csv_file,
            "Catalog/Themes/{}/themes.csv": lambda: self.choice(
                ["id,name\n", "id,name\r\n", "name,id,id", "\n"]
            ),
            "Catalog/MyInventory/{}/myinvento_ry.csv": self.csv_file,
            "Users/Sets/{}/sets.json": self.owned_file,
            "Users/Profile/{}/profile.json": self.profile_file,
        }
        date_dirs = [f"2025/01/{day:02}" for day in DAYS]
        edge_case_dirs = [
            "2025/1/3",
            "2025/02/30",
            "2024/02/29",
            "2025/01/04/retry",
            "2025/01",
            "2025//04",
            "٢٠٢٥/01/02",
        ]
        generators_by_path = {
            f"{root}/{pattern.format(date_dir)}": generate
            for root in ("a", "A", "b c", "")
            for pattern, generate in generators.items()
            for date_dir in date_dirs + self.sample(edge_case_dirs, 2)
            if self.random() < 0.93
        }
        invalid_paths = [
            "notes.csv",
            "a/Catalog/x.json",
            "a/catalog/Sets/2025/01/02/sets.csv",
            "a/Users/Éa/b",
            "a/Users//b",
        ]
        for path, generate in (
            generators_by_path | dict.fromkeys(invalid_paths, self.csv_file)
        ).items():
            yield path, self.randrange(100), self.times(self.choice(DAYS))[
                1
            ], self.maybe([generate()], 0.06)

    def csv_file(self):
        header = self.choices(
            ["set_num", "name", "year", "theme_id", "num_parts", "img_url", "Name"], k=4
        )
        columns = [self.sample(CSV_VALUES, self.randint(1, 2)) for _ in range(5)]
        widths = self.choices([4, 4, 4, 4, 3, 5], k=self.randrange(5))
        rows = [[self.choice(values) for values in columns[:width]] for width in widths]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = self.choice(["\n", "\r\n"])
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
        writer.writerows(
            [
                *self.choice([[], [[]]]),
                header,
                *rows,
                self.choice([header, []]),
                *rows[:1],
            ]
        )
        return self.choice(
            ["", "\N{BYTE ORDER MARK}"]
        ) + buffer.getvalue().removesuffix(self.choice(["", line_end]))

    def owned_file(self):
        extras = [
            1,
            1.0,
            2**63,
            "1",
            True,
            [],
            [[1, None], []],
            {},
            {"Deep": {"er": [{"x": 1.5}]}},
        ]
        documents = [
            {
                "results": self.maybe(
                    [[self.element() for _ in range(self.randrange(5))]]
                ),
                "x": self.maybe(extras),
            }
            for _ in range(self.randrange(4))
        ]
        return self.json_file(documents)

    def profile_file(self):
        return self.json_file(
            [{"user_id": self.maybe(OWNERS)}] * self.choice([0, 1, 1, 1, 1, 2])
        )

    def json_file(self, documents):
        lines = [
            json.dumps(document, ensure_ascii=self.random() < 0.5)
            for document in documents
        ]
        lines += self.sample(BAD_JSON_LINES, self.randrange(3))
        return self.choice(["\n", "\r\n"]).join(self.sample(lines, len(lines)))
