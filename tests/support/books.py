"""Synthetic membership data: a hand-crafted golden dataset and a randomly generated edge-case dataset."""

import random
from datetime import date, timedelta

from tests.support.rows import timestamp_at, make_fee, money

GOLDEN_MEMBERS = [
    (
        1,
        "anne MARIE",
        "HANSEN",
        "15.06.1990",
        "k",
        " senior",
        "Stor gata 1 B",
        1500,
        "MOSS",
    ),
    (2, "per-Åge", "Berg", "1.3.2012", "M", "Senior", None, None, "mo i rana"),
    (3, "Kari", "Lie", "01.01.1980", "K", "Senior", "A1", 1500, "Moss"),
    (3, "Nils", "Moe", "02.02.1970", "M", "Senior", "A2", 1500, "Moss"),
    (4, "Eva", "Dahl", "31.02.1980", "K", "Senior", "A4", 1500, "Moss"),
    (5, "Tor", "Vik", "01.01.2100", "M", "Junior", "A5", 1500, "Moss"),
    (6, "Liv", "Aas", None, "K", "Senior", "A6", 1500, "Moss"),
    (7, "Jon", "Eng", "05.05.1985", "M", "Senior", "A7", 1500, "Moss"),
    (8, "Ida", "Ruud", "06.01.2007", "K", "Junior", "A8", 1500, "Moss"),
    (9, "Odd", "Bye", "01.06.1964", "M", "Senior", "A9", 1500, "Moss"),
    (10, "ØYSTEIN", "Foss", "10.01.1964", "M", None, "A10", 1500, "Moss"),
    (11, "Mia", "Holm", "01.01.2025", "K", "Junior", "A11", 1500, "Moss"),
    (12, "Leo", "Ness", "01.01.1995", "M", "Senior", "A12", 1500, "Moss"),
    (13, "Una", "Lund", "01.01.1996", "K", "Senior", "A13", 1500, "Moss"),
    (14, "Kim", "Sand", "01.07.2007", "M", "Junior", "A14", 1500, "Moss"),
]
GOLDEN_PAYMENTS = [
    (member_id, money(amount), period, date(period, 2, min(member_id, 15)))
    for member_id, amount, period in [
        (1, 900, 2024),
        (2, 900, 2024),
        (3, 900, 2024),
        (4, 900, 2024),
        (7, 850, 2023),
        (7, 900, 2024),
        (8, 400, 2024),
        (9, None, 2024),
        (10, 750, 2024),
        (11, 400, 2024),
        (12, 900, 2022),
        (14, 350, 2023),
        (99, 900, 2024),
    ]
]
GOLDEN_FEES = [
    ("Junior", 2023, money(350), "10-17"),
    ("Senior", 2023, money(850), "17-60"),
    ("Veteran", 2023, money(700), "+60"),
    ("JUNIOR", 2024, money(400), "10 - 17"),
    ("senior", 2024, money(900), "18-60"),
    ("Veteran", 2024, money(750), "60 +"),
]

_FIRST_NAMES = [
    "Åse",
    " åSE",
    "Åse",
    "Ase",
    "anne MARIE",
    "Annemarie",
    "ОЛЕГ",
    "Ola\t",
    " ",
    None,
]
_LAST_NAMES = ["Lie", "LIE ", "Li", "Lien", "o'NEIL", "Bø-Ås", "Dahl", "Moe ", "", None]
_BIRTH_DATES = [
    *[
        "15.06.1990",
        "1.3.2012",
        "01.03.2012",
        "06.01.2007",
        "07.01.2007",
        "10.01.1964",
        "01.06.1964",
    ]
    * 4,
    *[
        "01.01.1900",
        "28.02.1900",
        "29.02.2000",
        "01.01.2025",
        "05.10.1582",
        "01.01.0001",
        "15.06.2024",
        "1.7.2007",
    ],
    *[
        "02.01.2025",
        "29.02.1900",
        "01.01.0000",
        "1.1.90",
        " 1.1.1990",
        "1.1.1990\n",
        "001.01.1990",
        "",
        None,
    ],
]
_TYPES = ["Senior", " SENIOR", "junior", "Vete ran", "Senior\t", "Æresmedlem", "", None]
_STREETS = [
    "Storgata 1",
    "stor gata 1",
    "Lia 2",
    '<b>"Bakken" & 3</b>\r\n_x0041_ \x07',
    "note " * 900,
    " ",
    None,
]
_AMOUNTS = [
    900,
    900,
    900,
    450,
    450,
    400,
    750,
    850,
    "37.50",
    0,
    -900,
    -1,
    "9999999999.99",
    None,
]
_PERIODS = [2021, 2022, 2023, 2023, 2024, 2024, 2024, 2025, 24, -1, 2**31 - 1, None]
_FEES = [
    *[make_fee(*row) for row in GOLDEN_FEES],
    make_fee("senior", 2024, 900, "18-60"),
    make_fee("Senior", 2024, None, "30-40"),
    make_fee(None, 2022, 450, "0-17"),
    make_fee("Senior", 2022, 850, "60-18"),
    make_fee("Veteran", 2022, None, "fra 60+ (maks 99)"),
    make_fee("Junior", 2025, 400, "00-17"),
    make_fee("Senior", 2025, 900, "18-60"),
    make_fee("Student", 2025, 450, "13-25"),
    make_fee("", 2025, 750, "60+ ÅR"),
    make_fee("Senior", None, 900, "0+"),
]


def make_edge_case_tables(seed: int, size: int = 160) -> dict[str, list]:
    """Generate small tables with frequent ties, nulls, duplicates, merge cycles and extreme values."""
    rng = random.Random(seed)
    pick = rng.choice
    member_ids = [*range(100, 100 + size), -21, 0, 2**63 - 1, -(2**63)]
    unknown_ids = [-12, 12, 1000, *range(100 + size, 110 + size), 2**63 - 2]

    def make_attributes() -> dict:
        return dict(
            first_name=pick(_FIRST_NAMES),
            last_name=pick(_LAST_NAMES),
            birth_date=pick(_BIRTH_DATES),
            gender=pick(["K", "m", " M", None]),
            member_type=pick(_TYPES),
            street=pick(_STREETS),
            postcode=pick([1500, 1500, 8600, -1, None]),
            city=pick(["Moss", "MOSS", " moss", "Mo i Rana", "", None]),
        )

    def make_payment(member_id: int | None) -> dict:
        paid_date = pick(
            [
                None,
                *[
                    date(2024, 12, 1) + timedelta(days)
                    for days in (-400, 0, 14, 15, 24, 29)
                ],
            ]
        )
        return dict(
            member_id=member_id,
            amount=money(pick(_AMOUNTS)),
            period=pick(_PERIODS),
            paid_date=paid_date,
        )

    def make_timestamp() -> object:
        return timestamp_at(pick([0, 0, 1, 24, 168, 169, 336, 337, 900]))

    members = [
        dict(member_id=member_id, **make_attributes()) for member_id in member_ids
    ]
    members += [
        row | {pick(list(make_attributes())): None}
        for row in rng.sample(members, size // 12)
    ]
    members += [
        dict(member_id=pick(member_ids), **make_attributes()) for _ in range(size // 20)
    ] + rng.sample(members, 4)
    payments = [
        make_payment(member_id)
        for member_id in rng.sample(member_ids, size * 3 // 4) + unknown_ids
    ]
    payments += [
        make_payment(pick(member_ids[: size // 4] + unknown_ids))
        for _ in range(size * 2)
    ]
    payments += [make_payment(member_ids[0]) for _ in range(size)] + rng.sample(
        payments, 8
    )
    # Add a null ID and a literal -1. Even seeds keep both unique so that they match; odd seeds duplicate the null.
    for member_id in [None, -1] + [None] * (seed % 2):
        members.append(
            dict(member_id=member_id, **make_attributes())
            | {"birth_date": "15.06.1990"}
        )
        payments.append(make_payment(member_id) | {"period": pick([2023, None])})

    change_types = ["upsert"] * 5 + ["merge"] * 3 + ["delete", "UPSERT"]
    changed_ids = member_ids[size // 5 : size // 2] + unknown_ids
    changes = [
        dict(
            change_id=n,
            changed_at=make_timestamp(),
            change_type=pick(change_types),
            member_id=pick(changed_ids),
            **make_attributes()
        )
        | {"merged_into": pick([*changed_ids, None])}
        for n in range(size)
    ]
    payer_ids = member_ids + changed_ids + unknown_ids * 3 + [None] * 4 * (seed % 2)
    feed = [
        dict(message_id=n, booked_at=make_timestamp(), **make_payment(pick(payer_ids)))
        for n in range(size)
    ]
    drafts = [
        dict(draft_id=draft, **row)
        for draft in range(6)
        for row in rng.sample(_FEES, 8)
    ]
    drafts += [
        dict(draft_id=draft, **make_fee("Senior", None, 1, text))
        for draft, text in enumerate([None, "13–19"])
    ]
    tables = dict(
        members=members,
        payments=payments,
        fees=list(_FEES),
        fee_drafts=drafts,
        member_changes=changes + rng.sample(changes, size // 8),
        payment_feed=feed + rng.sample(feed, size // 8),
        reviewed_pairs=[
            (
                n,
                date(pick([2022, 2023, 2024]), 1, 1),
                pick(changed_ids),
                pick(member_ids),
                pick([True, False, None]),
            )
            for n in range(size)
        ],
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_skewed_tables(seed: int) -> dict[str, list]:
    """Generate edge-case tables where one hot key holds a third of the rows in each table with a ``member_id``."""
    tables = make_edge_case_tables(seed)
    for name, hot_key in [("members", 101), ("payments", 102)]:
        tables[name] += [row | {"member_id": hot_key} for row in tables[name][::2]]
    for name, key in [("member_changes", "change_id"), ("payment_feed", "message_id")]:
        tables[name] += [
            row | {"member_id": 1000, key: -1 - row[key]} for row in tables[name][::2]
        ]
    return tables


def make_overlapping_batches(rows: list) -> list[list]:
    """Split rows into three overlapping batches to simulate at-least-once delivery."""
    batch_size = len(rows) // 3
    return [
        rows[:batch_size],
        rows[batch_size - 5 : 2 * batch_size],
        rows[2 * batch_size - 5 :],
    ]
