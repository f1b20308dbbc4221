"""Small source tables that are dense in everything that can go wrong.

All of it is made up for the tests. Values are drawn from short lists, so nulls, repeated keys,
ties and values right at a threshold meet in every combination.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support import at

_random = Random(7)
pick = _random.choice

TIMES = [
    at(text)
    for text in (
        "2020-02-29",
        "2023-01-01",
        "2023-01-01 00:00:00.000001",
        "2023-03-12 02:30:00",
        "2023-08-05",
        "2023-10-03",
        "2023-10-03 12:00:00",
        "2023-11-02",
        "2023-11-03",
        "2023-11-05 01:30:00",
        "2023-12-31",
        "2024-01-01",
        "2024-01-10",
        "2024-01-20 12:00:00",
        "2024-01-25",
        "2024-01-30 23:59:59.999999",
        "2024-01-31",
        "2024-01-31 12:00:00",
        "2024-02-01",
    )
]
AMOUNTS = [
    None,
    *map(Decimal, ["-50.00", "0.00", "19.99", "20.00", "49.99", "50.00", "250.01"]),
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    'say "hi"',
    "a,b",
    "two\r\nlines",
    "back\\",
    " é😀 ",
]
CUSTOMER_IDS = [None, "", "c1", "C1 ", *["C1"] * 6, *[f"C{n}" for n in range(2, 16)]]
PRODUCT_IDS = [None, "", "p1", *["P1"] * 3, *[f"P{n}" for n in range(2, 22)]]
CATEGORIES = [None, *"|toys|TOYS|toys |men's 3d|CAFÉ-bar|посуда|a.b`c|😀|ｚ".split("|")]
PAYMENTS = [
    None,
    "",
    "cash",
    "Cash",
    "credit card",
    "creditcard",
    "debit_card",
    "digital_wallet",
]
COUNTRIES = [None, "", "NA", "US", "us", "U.K.", "Canada", "France", " France"]
BUCKETS = ["raw-ingestion-zone", "process-zone", "access-zone"]
CLASSES = [
    None,
    "",
    "Public",
    "internal",
    "CONFIDENTIAL",
    "Restricted",
    "restricted ",
    "secret",
]
DATASETS = [
    ("raw-ingestion-zone", "crm/customers.csv"),
    ("multiple", "multiple"),
    ("unknown", "a/b"),
    *[
        (bucket, name)
        for bucket in BUCKETS
        for name in ("a/b", "a_b", "", "É", "x", "y", "z")
    ],
    ("access-zone", "analytics/customer_summary.parquet"),
    ("access-zone", "last"),
]
INCOMPLETE_DATASET_REFS = [(None, "a/b"), ("process-zone", None), (None, None)]
MEMBERS = [None, "", "ops", "Ops", "analysts", "guests", "strangers"]


def random_list(make, sizes=(None, 0, 1, 2, 3, 5)):
    """A null, empty or short list, with the odd null element."""
    size = pick(sizes)
    return (
        None
        if size is None
        else [make() if pick(range(9)) else None for _ in range(size)]
    )


def random_customer():
    return (
        pick(CUSTOMER_IDS),
        *_random.choices(TEXTS, k=3),
        pick([None, *TIMES]),
        pick(COUNTRIES),
    )


def transactions():
    rows = [
        (
            pick([None, -1, 2**62, *range(150)]),
            pick([*CUSTOMER_IDS, "ghost"]),
            pick([None, *TIMES]),
            pick([*PRODUCT_IDS, "ghost"]),
            pick(AMOUNTS),
            pick(PAYMENTS),
            pick(TIMES),
        )
        for _ in range(300)
    ]
    blank = (None, "blank", None, "blank", None, None, TIMES[0])
    huge = (
        151,
        "C2",
        TIMES[5],
        "P2",
        Decimal("9999999999999999.99"),
        "cash",
        at("2024-01-05"),
    )
    return [*rows, *rows[:20], blank, huge]


def crm_updates():
    rows = [
        (n, *random_customer(), pick([True, False]), pick(TIMES[:4]), pick(TIMES))
        for n in range(24)
    ]
    return [*rows, *rows[:5]]


def landing_files():
    names = [
        "sales/a.csv",
        "sales/deep/_b",
        "Sales/a.csv",
        "crm/é.jsonl",
        "crm",
        "misc/c",
    ]
    bodies = ["", "x", "x\n", "x\r\n", "é😀"]
    rows = [
        (n, pick(BUCKETS[:2]), pick(names), pick(TIMES[:3]), pick(bodies))
        for n in range(30)
    ]
    return [*rows, (30, "elsewhere", "misc/c", TIMES[0], "")]


def random_edge_endpoints():
    """Mostly downstream, with a few cycles, self-loops and incomplete ends."""
    source = pick(range(len(DATASETS)))
    target = min(max(source + pick([-1, 0, 1, 2, 3, 4, 5, 6, 8]), 0), len(DATASETS) - 1)
    return DATASETS[source], (
        DATASETS[target] if pick(range(12)) else pick(INCOMPLETE_DATASET_REFS)
    )


def lineage_edges():
    pairs = [random_edge_endpoints() for _ in range(45)] + [(None, DATASETS[3])]
    ring = [("process-zone", name) for name in ("ring1", "ring2", "ring3")]
    pairs += [
        *zip(ring, [*ring[1:], ring[0]]),
        (DATASETS[0], ring[1]),
        (ring[2], DATASETS[-2]),
    ]
    return [
        (n, pick(TIMES[:3]), *pair, pick(TEXTS))
        for n, pair in enumerate(pairs + pairs[:25])
    ]


def catalog_entries():
    def column():
        return pick([None, "id", "Email", "email", "phone ", "address"]), pick(
            [None, "int", "INT"]
        )

    def tags():
        frequencies = _random.choices(
            [None, "Daily", "WEEKLY", "daily ", "hourly"], k=2
        )
        return pick(TEXTS), pick(TEXTS), pick(CLASSES), *frequencies

    return [
        (
            n,
            *pick([*DATASETS[::2], *DATASETS[3:12], *INCOMPLETE_DATASET_REFS]),
            pick(TIMES),
            pick([None, "csv"]),
            pick([None, 0, 5, 10, 20, 21, 100]),
            random_list(column),
            tags() if n % 9 else None,
        )
        for n in range(200)
    ]


def check():
    kinds = [None, "no_nulls", "unique"]
    outcomes = [None, True, False, False]
    return pick(kinds), pick([None, "id", "id", "Id"]), pick(outcomes), pick(TEXTS)


def quality_runs():
    names = [None, "a/b", "x", "É", "ring1"]
    return [
        (n, pick(names), pick(TIMES[:6]), pick([None, 7]), random_list(check))
        for n in range(150)
    ]


def govern_documents():
    def metadata():
        bucket, name = pick([*DATASETS[:6], *INCOMPLETE_DATASET_REFS])
        return {
            "source_bucket": bucket,
            "object_name": name,
            "description": pick(TEXTS),
            "Description": "other key",
            "data_classification": pick(CLASSES),
            "format": "csv",
            "rows": pick([None, 12, -3, "12", 12.0, 2**70]),
            "columns": random_list(lambda: pick(TEXTS)),
        }

    def lineage():
        source, target = (
            dict(zip(("bucket", "object"), end)) for end in random_edge_endpoints()
        )
        return {"source": source, "target": target, "transformation": pick(TEXTS)}

    def quality():
        stamps = [None, "", "2023-02-30T00:00:00", "2023-03-12"]
        stamps += [time.isoformat() for time in TIMES[:4]]
        checks = random_list(
            lambda: dict(zip(("check", "column", "passed", "details"), check()))
        )
        return {"dataset": pick(TEXTS), "timestamp": pick(stamps), "checks": checks}

    def body(content):
        kept = {key: value for key, value in content.items() if pick(range(12))}
        text = json.dumps(
            kept, indent=pick([None, 2]), ensure_ascii=pick([True, False])
        )
        broken = [
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            f"{text},{text}",
        ]
        return text if pick(range(5)) else pick(broken)

    rows = []
    for n in range(300):
        make = pick([metadata, lineage, quality])
        folder = make.__name__ + pick(["/"] * 9 + ["_old/"])
        rows.append((n, f"{folder}{n % 7}.json", pick(TIMES[:3]), body(make())))
    return rows


def access_requests():
    starts = [TIMES[3], TIMES[8], at("2023-12-31 23:20:00")]
    rows = [
        (
            n,
            pick(starts)
            + timedelta(minutes=5 * pick(range(18)), microseconds=pick([0, 0, 1])),
            pick([None, "", "ann", "ann", "bo"]),
            pick(MEMBERS),
            *pick([*DATASETS, *INCOMPLETE_DATASET_REFS]),
            pick([None, "READ", "read", "read", "write", "delete"]),
            pick([None, 0, 0, 10]),
        )
        for n in range(400)
    ]
    return [*rows, *rows[:40]]


EDGE_CASE_TABLES = {
    "raw_transactions": transactions(),
    "raw_customers": [
        *(random_customer() for _ in range(28)),
        (None,) * 6,
        ("blank", *(None,) * 5),
    ],
    "raw_products": [
        (
            pick(PRODUCT_IDS),
            pick(TEXTS),
            pick(CATEGORIES),
            pick(AMOUNTS),
            pick([None, True, False]),
        )
        for _ in range(45)
    ],
    "crm_updates": crm_updates(),
    "landing_files": landing_files(),
    "govern_documents": govern_documents(),
    "catalog_entries": catalog_entries(),
    "lineage_edges": lineage_edges(),
    "quality_runs": quality_runs(),
    "access_requests": access_requests(),
    "zone_policies": [
        (
            "raw-ingestion-zone",
            ["admin", "admin", None],
            ["admin", "nowhere"],
            None,
            "90 days",
        ),
        ("process-zone", ["reader", "admin"], [], ["vacant"], "1 years"),
        ("access-zone", None, None, None, "permanent"),
        ("unknown", ["reader"], None, [None], "1000 days"),
    ],
    "policy_roles": [
        ("admin", ["ops", "ops", None]),
        ("reader", ["analysts", "ops", ""]),
        ("visitor", ["guests"]),
        ("vacant", [None]),
        ("retired", None),
    ],
}
