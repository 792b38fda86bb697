"""Random input tables built from the edge-case values most likely to expose bugs in the rules.

All data here is synthetic, including the corrupted text.
"""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from hemline.operators.channels import ARCHIVED_PRICES
from hemline.rules import MARKETS, SEASON_GROUPS
from hemline.schemas import SCHEMAS
from tests.support import append_parquet_file, at

NAN = float("nan")

PRICE_COLUMNS = ("pb_row1", "pb_im", "pb_ce", "pb_xsln1", "pb_gb")
TAG_COLUMNS = ("private_high", "private_medium", "public_high", "public_medium")

SKUS = [f"s{n:03d}" for n in range(300)]
EDGE_CASE_SKUS = [
    None,
    None,
    "",
    " ",
    "S001",
    "s002 ",
    " s003",
    "é-1",
    "É-1",
    "𝒜",
    "ｚ",
    'q"1,',
    "a\nb",
]
BRANDS = [
    "Quenlow",
    "QUENLOW",
    "quenlow ",
    "Brakkö",
    "BRAKKÖ",
    "Élisorne",
    'Ondrel, "Fyke"',
    "1st Row",
    "Norvask Outlet",
    "norvask outlet",
    "",
    None,
]
DATES = [
    "2025-10-01",
    "2025-06-15T08:30:00",
    "2025-11-01 00:00:00",
    "2024-02-29",
    "2025-12-24x",
    "2025-09-09",
    "2026-01-05",
    "2026-01-19T23:59:59",
    "2026-01-20T00:00:00",
    "2026-07-20",
]
INVALID_DATES = [
    "2025-02-29",
    "2025-13-01",
    "2025-1-05",
    " 2025-10-01",
    "01/10/2025",
    "0000-01-01",
    "2025",
    "",
    "２０２５-10-01",
    None,
]
PRICES = [
    0.0,
    -5.0,
    NAN,
    None,
    0.4,
    70.0,
    100.0,
    105.0,
    122.0,
    200.0,
    250.5,
    599.99,
    600.0,
    2e5,
]
TAGS = ["No"] * 12 + [
    None,
    "Added",
    "added 30%",
    "Not added",
    "ADDED",
    'see "note", ' * 800,
]
STATUSES = [
    "Existing CO",
    "New CO",
    "LS Existing CO",
    "LS New CO",
    "Discontinued CO",
    "co",
    None,
]
SUBCATS = [
    "Coats",
    "JACKETS",
    "dresses",
    "T-Shirts",
    "Swimwear",
    "Coats ",
    "Bags",
    "Bags",
    None,
]
PRICE_BOOKS = [
    book for market in MARKETS for book in (market.reseller_book, market.retail_book)
]

# Includes gaps between runs, runs not on a Tuesday, and runs on and after the run date.
RUN_DATES = [
    date(2025, 11, 11) + timedelta(days)
    for days in (0, 21, 28, 31, 35, 56, 63, 79, 84, 91)
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables, each shuffled across three files and most with duplicate rows."""
    rng = random.Random(seed)
    tables = {
        "products": [_random_product(rng) for _ in range(2500)],
        "carryover": [_random_carryover(rng) for _ in range(1500)],
        "product_changes": [
            _random_change_event(rng, change_id) for change_id in range(500)
        ],
        "pricebooks": [_random_price_book_entry(rng) for _ in range(6000)],
        "price_archive": [_random_archive_row(rng) for _ in range(3000)],
        "stock_moves": _random_stock_moves(rng, 6000),
        **_random_lookup_tables(rng),
    }
    tables = {
        name: rows + rng.sample(rows, len(rows) // 10) for name, rows in tables.items()
    }
    for name, rows in {**tables, "export_lines": _random_export_lines(rng)}.items():
        rng.shuffle(rows)
        for file_index in range(3):
            append_parquet_file(folder, name, rows[file_index::3])
    return str(folder)


def _random_sku(rng: random.Random) -> str | None:
    return rng.choice(rng.choice([SKUS] * 8 + [SKUS[:1], EDGE_CASE_SKUS]))


def _random_external_sku(rng: random.Random) -> str | None:
    """Return a SKU as formatted by an external system, which may have no match in the feeds."""
    return (
        _random_sku(rng)
        if rng.random() < 0.95
        else rng.choice(["S004", "s005  ", "É-1 ", "TBC"])
    )


def _random_date(rng: random.Random) -> str | None:
    return rng.choice(DATES if rng.random() < 0.9 else INVALID_DATES)


def _random_article(rng: random.Random) -> dict:
    # Out of 20 units, these sold quantities put sell-through on each band boundary.
    units_sold = rng.choice([0, 2, 5, 6, 8, 12, 17, 19, 20, 23, -4])
    cost = rng.choice([100.0] * 6 + [400.0, 33.33, 0.0, -10.0, NAN, None])
    return {
        "sku": _random_sku(rng),
        "brand": rng.choice(BRANDS),
        "season": rng.choice(
            ["SS26", "AW25", "SS25", "AW24"] * 3 + ["AW26", "CO", "ss26", None]
        ),
        "season_group": rng.choice(
            [*SEASON_GROUPS, *SEASON_GROUPS[1:3] * 3, "3. seasonal", None]
        ),
        "publishing_date": _random_date(rng),
        "available_qty": rng.choice([20 - units_sold] * 8 + [0, 2, 3, None]),
        "eur_cost_price": cost,
        "net_whs_value": rng.choice(
            [-units_sold * (cost or 0.0)] * 8 + [200.0, 300.0, NAN, None]
        ),
        **{name: rng.choice(PRICES) for name in PRICE_COLUMNS},
        **{name: rng.choice(TAGS) for name in TAG_COLUMNS},
        "online_com": rng.choice(["Y", "N", None]),
        "online_im": rng.choice(["Y", "N", None]),
    }


def _random_product(rng: random.Random) -> dict:
    merch_subcats = ["Jersey", "Knits", "", None]
    return {
        **_random_article(rng),
        "subcat": rng.choice(SUBCATS),
        "subcat_merch": rng.choice(merch_subcats),
    }


def _random_carryover(rng: random.Random) -> dict:
    row = {
        **_random_article(rng),
        "co_status": rng.choice(STATUSES),
        "last_season": rng.choice(["SS26", "AW25", "SS25", "AW24", None]),
        "received_lm": rng.choice([None, 0, 0, 3, 40, -2]),
        "returned_lm": rng.choice([None, 0, 0, 1, 8]),
        "sold_lm": rng.choice([None, 0, 1, 2, 4, 30]),
        "avg_ops_date": _random_date(rng),
    }
    if rng.random() < 0.2:
        # At one sale per day, these quantities give exactly 20, 36 and 56 weeks of cover.
        row |= {
            "available_qty": rng.choice([140, 252, 392]),
            "received_lm": 0,
            "sold_lm": 30,
        }
    return row


def _random_change_event(rng: random.Random, change_id: int) -> dict:
    op = rng.choice(["upsert"] * 5 + ["delete", "noop", "UPSERT"])
    row = ({} if op == "delete" else _random_product(rng)) | {
        "sku": _random_external_sku(rng)
    }
    changed_at = at("2026-02-03") + timedelta(hours=rng.randrange(3))
    return {"change_id": change_id, "changed_at": changed_at, "op": op, **row}


def _random_price_book_entry(rng: random.Random) -> dict:
    book = rng.choice([*PRICE_BOOKS, "09CA", "09gb"])
    return {
        "book": book,
        "sku": _random_external_sku(rng),
        "amount": rng.choice(PRICES),
    }


def _random_archive_row(rng: random.Random) -> dict:
    prices = {name: rng.choice([200.0] * 8 + PRICES) for name in ARCHIVED_PRICES}
    return {
        "sku": _random_external_sku(rng),
        "calc_date": rng.choice(RUN_DATES),
        **prices,
    }


def _random_stock_moves(rng: random.Random, num_moves: int) -> list[dict]:
    microsecond, moves = timedelta(microseconds=1), []
    for move_id in range(num_moves):
        kind = rng.choice(
            ["sale"] * 6 + ["receipt", "receipt", "return", "return", "SALE", None]
        )
        day_offset = rng.choice(
            [rng.randrange(20), rng.randrange(40, 100), rng.randrange(40, 100)]
        )
        moved_at = (
            at("2025-11-04")
            + timedelta(days=day_offset)
            + rng.choice([0, -1, 5 * 10**10]) * microsecond
        )
        row = {"sku": _random_external_sku(rng), "sale_id": rng.choice([None, -1])}
        if kind == "return" and moves and rng.random() < 0.8:
            sale = rng.choice(moves)
            delay = (
                timedelta(hours=rng.choice([0, 5, 720]))
                + rng.choice([0, 0, 1, -1]) * microsecond
            )
            moved_at = (sale["moved_at"] or moved_at) + delay
            row = {
                "sku": rng.choice([sale["sku"]] * 9 + ["s007"]),
                "sale_id": sale["move_id"],
            }
        row |= {
            "move_id": move_id,
            "kind": kind,
            "channel": rng.choice(["IM", "IM", "IM", "CE", "XSLN1", "im", None]),
            "qty": rng.choice(
                [1, 1, 1, 2, 12 if kind == "receipt" else 3, 0, -1, None]
            ),
            "unit_price": rng.choice([*PRICES, 200.01, 199.98, 200.0]),
            "moved_at": None if rng.random() < 0.02 else moved_at,
            "booked_at": moved_at
            + rng.choice(
                [0 * microsecond, microsecond, timedelta(days=7), -microsecond]
            ),
        }
        moves.append(row)
    return moves


def _random_lookup_tables(rng: random.Random) -> dict[str, list[dict]]:
    discounts = [0.0, 0.2, 0.5, 1.0, 30.0, -0.1, NAN, None]
    rule_brands = [
        *BRANDS,
        "quenlow",
        "brakkö",
        " élisorne",
        "st row",
        "line\r\nbreak",
        "#1",
        "\\",
    ]
    cost_keys = [market.cost_key for market in MARKETS[1:]] + ["gb", "", None]
    brand_subcat_keys = [
        "quenlowjersey",
        "quenlow",
        "brakköknits",
        "Quenlowknits",
        "jersey",
        "",
        None,
    ]
    return {
        "promos": [
            {
                "sku": rng.choice(SKUS[200:240] + EDGE_CASE_SKUS),
                "max_disc_b2b": rng.choice(discounts),
                "max_disc_private": rng.choice(discounts),
                "chameleon_flag": rng.choice([True, False, None]),
            }
            for _ in range(90)
        ],
        "promo_exclusions": [{"sku": sku} for sku in SKUS[220:260] + EDGE_CASE_SKUS],
        "brand_exclusions": [{}]
        + [
            {
                "brand": rng.choice(rule_brands),
                "season_rank": rng.choice([1, 2, 3, 4, 11, 41, None]),
                "tier": rng.choice([0, 1, 2, 3, None]),
            }
            for _ in range(150)
        ],
        "variable_costs": [{}]
        + [
            {
                "price_column": key,
                "total": rng.choice([0.1, 0.1, -0.05, 0.0, -0.65, NAN, None]),
            }
            for key in cost_keys * 2
        ],
        "protected_subcats": [
            {"brand_subcat": key, "protected": rng.choice([True, False, None])}
            for key in brand_subcat_keys * 2
        ],
    }


def _random_export_lines(rng: random.Random) -> list[dict]:
    def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue().replace("\n", " ")

    edge_case_numbers = [
        "12,50",
        "€128",
        "tbc",
        "1e3",
        " 7",
        "+7",
        "7.",
        ".5",
        "-",
        "-0",
        "9" * 19,
        "٣",
    ]
    rows = []
    for file_id in range(14):
        columns = rng.sample(SCHEMAS["products"].names, 21 - file_id % 3) + ["note"] * (
            file_id % 2
        )
        quoting = csv.QUOTE_ALL if file_id % 4 == 0 else csv.QUOTE_MINIMAL
        header = format_csv_line(columns, quoting)
        first_line = header.replace("sku", "SKU") if file_id == 5 else header
        lines = [rng.choice(["", "\N{BOM}"]) + first_line]
        for _ in range(60):
            record = _random_product(rng)
            if rng.random() < 0.15:
                record[rng.choice(["available_qty", "pb_im"])] = rng.choice(
                    edge_case_numbers
                )
            fields = [record.get(name) for name in columns]
            fields = [None if value != value else value for value in fields]
            well_formed_line = format_csv_line(fields, quoting)
            malformed_lines = [
                "",
                " ",
                header,
                well_formed_line + ",",
                format_csv_line(fields[:-1]),
            ]
            lines.append(rng.choice([well_formed_line] * 20 + malformed_lines))
        export_date = date(2026, 1, 13) + timedelta(
            weeks=(0, 1, 11)[file_id % 3], days=file_id % 2
        )
        file_metadata = {"file_id": file_id, "export_date": export_date}
        # Omit the header line from one file.
        for line_no, text in list(enumerate(lines, start=1))[file_id == 7 :]:
            rows.append({**file_metadata, "line_no": line_no, "line": text})
    return rows
