"""A small marketplace dataset of edge cases. All data is synthetic, including the corrupt text.

The tables contain frequent nulls, orphaned foreign keys, and duplicate rows and keys. Join keys are
skewed: the first customer, order, product, seller and zip each get about a third of the references.
"""

from __future__ import annotations

import csv
import io
from datetime import UTC, datetime, timedelta
from random import Random

from parcelstar.sources.schemas import RAW_SCHEMAS, SCHEMAS

# The last two values sort differently by code point than by UTF-16 code unit.
STATES = (
    "SP",
    "SP",
    "SP",
    "RJ",
    "RJ",
    "MG",
    "sp",
    " SP",
    "SP\t",
    "",
    None,
    "Ａ",
    "\U0001f69a",
)
CITIES = (
    "São Vale",
    "sao vale",
    " SA\u0303O VALE ",
    "Porto, Alto",
    "ÍLHA",
    "  ",
    "",
    None,
)
CATEGORIES = (
    "brinquedos",
    "brinquedos",
    "jogos",
    "livros",
    "LIVROS",
    " livros",
    "flores",
    None,
)
TRANSLATIONS = {
    "brinquedos": "toys",
    "jogos": "toys",
    "livros": None,
    "musica": "music",
}
STATUSES = (
    "created",
    "approved",
    "shipped",
    "shipped",
    "canceled",
    "Delivered",
    " shipped",
    None,
)
UNREADABLE_TIMES = (
    "2018-02-30 10:00:00",
    "2018-03-01 24:00:00",
    "2018-03-01T10:00:00",
    " 2018-03-01 10:00:00",
    "2018-03-01 10:00:00.5",
    "2018-3-1 10:00:00",
    "2018-03-01",
    "soon",
    "",
)
COMMENTS = (
    'said "fine", twice',
    "two\n\nparagraphs\n",
    "windows\r\nline",
    " tab\tand \\ backslash\\",
    '"',
    "# 👍",
    "NA at first",
    "long, " * 6_000,
)
BAD_NUMBERS = ("1e3", " 7", "+7", "7.", "1,5", "9" * 400, "Infinity", "٣")

ZIPS = (1037, 2000, 3000, 4000, 5000)
FEED_START = datetime(2019, 1, 1, tzinfo=UTC)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    generator = _RowGenerator(Random(seed))
    tables = generator.raw_tables()
    tables["order_updates"] = generator.with_copies(
        [generator.update(i) for i in range(300)]
    )
    tables["prediction_requests"] = generator.with_copies(
        [generator.request(i) for i in range(90)]
    )
    tables["landing_files"] = generator.landing_files()
    return {
        name: [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in tables.items()
    }


class _RowGenerator:
    """Generates random rows as tuples in schema column order."""

    SIZES = {
        "order": 240,
        "customer": 50,
        "person": 30,
        "product": 24,
        "seller": 8,
        "review": 150,
    }

    def __init__(self, rng: Random):
        self.random = rng

    def raw_tables(self) -> dict[str, list[tuple]]:
        def generate_ids(entity: str) -> list[str]:
            return [f"{entity}-{i}" for i in range(self.SIZES[entity])]

        return {
            "raw_orders": [self.order(order_id) for order_id in generate_ids("order")],
            "raw_order_items": self.with_copies([self.line() for _ in range(600)]),
            "raw_order_payments": self.with_copies(
                [self.payment() for _ in range(300)]
            ),
            "raw_order_reviews": self.with_copies([self.review() for _ in range(150)]),
            "raw_customers": [
                (key, self.maybe(self.key("person")), *self.address())
                for key in generate_ids("customer")
            ],
            "raw_products": [
                self.product(product_id) for product_id in generate_ids("product")
            ],
            "raw_sellers": [
                (seller_id, *self.address()) for seller_id in generate_ids("seller")
            ],
            "raw_geolocations": self.with_copies([self.point() for _ in range(120)]),
            "raw_category_translation": list(TRANSLATIONS.items()),
        }

    def order(self, order_id: str) -> tuple:
        start = self.pick(*[datetime(2018, 5, 1)] * 9, datetime(2015, 7, 1))
        timestamps = [start + timedelta(seconds=self.random.randrange(240 * 86_400))]
        for max_hours in (30, 100, 400):
            timestamps.append(
                timestamps[-1] + timedelta(hours=self.random.randint(-8, max_hours))
            )
        estimated_delivery = datetime.combine(
            timestamps[0] + timedelta(days=14), datetime.min.time()
        )
        status = self.pick("delivered", "delivered", self.pick(*STATUSES))
        return (
            order_id,
            self.key("customer"),
            status,
            *map(self.time_text, [*timestamps, estimated_delivery]),
        )

    def line(self) -> tuple:
        deadline = datetime(2018, self.random.randint(5, 12), 15)
        return (
            self.key("order"),
            self.pick(1, 1, 2, 3),
            self.maybe(self.key("product")),
            self.maybe(self.key("seller")),
            self.time_text(deadline),
            self.money(),
            self.money(),
        )

    def payment(self) -> tuple:
        payment_type = self.pick("card", "card", "CARD", "voucher", None)
        return (
            self.key("order"),
            self.pick(1, 2),
            payment_type,
            self.pick(0, 1, 12, None),
            self.money(),
        )

    def review(self) -> tuple:
        comments = (self.pick(None, self.pick(*COMMENTS)) for _ in range(2))
        timestamps = (
            self.time_text(datetime(2018, 12, self.pick(1, 2))) for _ in range(2)
        )
        score = self.pick(0, 1, 2, 3, 4, 5, 6, None)
        return self.key("review"), self.key("order"), score, *comments, *timestamps

    def product(self, product_id: str) -> tuple:
        measurements = (
            self.maybe(self.pick(0.0, 10.0, 250.0, 900.5)) for _ in range(4)
        )
        return product_id, self.pick(*CATEGORIES), *measurements

    def address(self) -> tuple:
        return self.zip_code(), self.pick(*CITIES), self.pick(*STATES)

    def point(self) -> tuple:
        zip_code = self.zip_code()
        if zip_code == ZIPS[-1]:
            return zip_code, None, None, None, None
        lat, lng = (
            round(self.random.gauss(center - (zip_code or 0) / 700, 0.1), 6)
            for center in (-9, -45)
        )
        coordinates = self.pick(
            *[(lat, lng)] * 8, (lng, lat), (0.0, 0.0), (lat, None), (None, lng)
        )
        return zip_code, *coordinates, self.pick(*CITIES), self.pick(*STATES)

    def update(self, index: int) -> tuple:
        updated_at = FEED_START + timedelta(hours=12 * self.random.randrange(150))
        delay = timedelta(hours=self.pick(0, 1, 24, 24.001, 200))
        order = self.order(
            self.pick("order-0", *[f"order-{self.random.randint(205, 255)}"] * 2)
        )
        return (
            index * 7 % 307,
            updated_at,
            updated_at + delay,
            self.random.random() < 0.1,
            *order,
        )

    def request(self, request_id: int) -> tuple:
        return (
            request_id,
            FEED_START + timedelta(minutes=self.random.randrange(10_000)),
            self.pick("SP", "RJ", self.pick(*STATES, "XX")),
            self.pick("toys", "toys", "livros", "unknown", "Toys", None),
            self.pick(None, 0.0, 250.0, 900.0, 50_000.0, 50_000.5, -1.0),
            self.pick(None, 0.0, 12.5, 80.0, 500.0, 500.01, -0.01),
        )

    def landing_files(self) -> list[tuple]:
        contents = [
            ("raw_sellers", self.csv_file("raw_sellers", [])),
            ("invoices", "a,b\n1,2\n"),
        ]
        for table, rows in self.raw_tables().items():
            batches = [rows[::2], rows[1::2], self.raw_tables()[table][:8] + rows[:4]]
            contents += [(table, self.csv_file(table, batch)) for batch in batches]
        self.random.shuffle(contents)
        return [
            (file_id, table, FEED_START + timedelta(days=self.pick(0, 1, 2)), content)
            for file_id, (table, content) in enumerate(contents)
        ]

    def csv_file(self, table: str, rows: list[tuple]) -> str:
        line_end = self.pick("\n", "\r\n")
        buffer = io.StringIO()
        quoting = self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(map(self.pick(str.lower, str.upper), RAW_SCHEMAS[table].names))
        for row in rows:
            fields = [self.csv_field(value) for value in row]
            writer.writerow(
                self.pick(*[fields] * 30, fields[:-1], [*fields, ""], [*fields] * 3)
            )
            buffer.write(self.pick(*[""] * 20, line_end))
        return self.pick("", "\ufeff") + buffer.getvalue().removesuffix(
            self.pick("", line_end)
        )

    def csv_field(self, value: object) -> str:
        if value is None:
            return self.pick("", "NA", "None", "<NA>", "nan")
        if isinstance(value, str):
            return value
        return self.pick(
            *[str(value)] * 40, f"0{value}", f"{value}.0", self.pick(*BAD_NUMBERS)
        )

    def key(self, entity: str) -> str:
        """Return a foreign key that is skewed toward the first row and occasionally orphaned."""
        index = self.random.randrange(self.SIZES[entity] + 2)
        return f"{entity}-{self.pick(0, index, index)}"

    def zip_code(self) -> int | None:
        return self.maybe(self.pick(ZIPS[0], *ZIPS))

    def time_text(self, timestamp: datetime) -> str | None:
        return self.pick(
            *[f"{timestamp:%Y-%m-%d %H:%M:%S}"] * 14, self.pick(*UNREADABLE_TIMES), None
        )

    def money(self) -> float | None:
        return self.maybe(
            self.pick(0, 10, -115, *[self.random.randrange(20_000)] * 6) / 100
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def pick(self, *choices):
        return self.random.choice(choices)
