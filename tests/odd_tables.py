"""Small test tables in which nearly every row is an edge case.

All names and addresses are synthetic, and the malformed CSV lines are intentional.
"""

import random
from collections import Counter
from datetime import timedelta

from tests.helpers import utc_timestamp, make_raw_rows

AREAS = ["IT", "IT", "IT", "Marketing", "Marketing", "it", "IT ", "", " ", None]
COUNTS = [
    *[(200, successful) for successful in (57, 150, 151, 190, 190, 191)],
    *[(1000, 754), (40, 23), (20, 19), (200, 1), (300, 1), (3, 5), (0, 0), (0, 4)],
    *[(-200, -151), (200, -57), (None, 4), (9, None), (None, None)],
]
NAMES = [
    "Anna Bos",
    "anna  bos",
    "Ana Bos",
    "Anna Bas",
    "Ånna Bos",
    "Zoë",
    "😀",
    "",
    " ",
    None,
]
ADDRESSES = [
    "Testlaan 8, 1234 AB, Proefdorp",
    "testlaan  8,1234 ab, PROEFDORP",
    "1234 AB, Proefdorp",
    'Huize "Proef", Weg 1234 AB 5678 CD , X',
    "Unit 4\\b,, Kade  12 , 4321\tZZ,\nNergens ",
    "é1234 ABé, 9999 Z9",
    "12345 AB, Weg 7a, 1111xy",
    "1234\N{NO-BREAK SPACE}AB, 1234 ÄÖ",
    '7, 2222 AA ,", ",Stad',
    "Lang " * 300 + ", 3333 BB",
    " , ",
    "",
    None,
]
AMOUNTS = [
    9999.5,
    99653.96,
    100000.25,
    100000.25,
    12345678.5,
    0.1,
    0.2,
    0.0,
    -80.25,
    None,
]
COMPANIES = [
    *[
        f"Proef {word} B.V."
        for word in ("Aa", "Ab", "Aab", "Ba", "Cc", "Dd", "Ee", "Ff", "Gg")
    ],
    *[
        "PROEF AA BV",
        "Proef Äa B.V.",
        "x",
        "y",
        "xy",
        "😀y",
        "z" * 400,
        "z" * 401,
        "., ",
        "",
        None,
    ],
]
COUNTRIES = [
    "Netherlands",
    "Netherlands",
    "Netherlands",
    "Belgium",
    "France",
    "NL",
    "",
    None,
]
PRODUCTS = [
    "Pens",
    "Pens",
    "pens",
    'Screen 27"',
    "Flyers, folded",
    "Café Card",
    "",
    None,
]
QUANTITIES = [1, 2, 2, 2, 2, 3, 3, 3, 0, -40, 900, None]
AGES = [-1, 0, 9, 10, 35, 120, 121, None]

# Event time offsets and send delays at and around every threshold used by the jobs.
MICROSECOND = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
DAY = timedelta(hours=24)
TWO_DAYS = timedelta(hours=48)
TIME_STEPS = [
    timedelta(0),
    timedelta(minutes=15),
    HALF_HOUR,
    HALF_HOUR + MICROSECOND,
    2 * HALF_HOUR,
    DAY,
]
DELAYS = [
    timedelta(0),
    HALF_HOUR,
    HALF_HOUR,
    -HALF_HOUR,
    TWO_DAYS,
    TWO_DAYS + MICROSECOND,
    20 * DAY,
]
SHIFT_LENGTHS = [
    HALF_HOUR,
    2 * HALF_HOUR,
    DAY,
    DAY + MICROSECOND,
    timedelta(0),
    -HALF_HOUR,
    None,
]
START_TIMES = [
    utc_timestamp(f"2025-{day}")
    for day in ("03-02 23:30", "03-17 00:00", "03-23 23:45", "04-05 13:30")
]

CALL_FILES = {
    "a.csv": [
        "\N{BYTE ORDER MARK}ID,AREA,CALLS_MADE,CALLS_SUCCESSFUL",
        *[
            "7,IT,200,151",
            "07,IT, 40 ,23",
            "7,IT,200,151",
            "8,Marketing,20,19,checked",
            "9,IT,0,0",
        ],
        *[
            "",
            "   ",
            "id,area,calls_made,calls_successful",
            "E7,IT,n/a,NaN",
            '10,"IT","5","4',
        ],
        *[
            f"11,IT,{'9' * 22},+7",
            "12,,1e3,1.0",
            "13, IT,\t5,-0",
            ",,,",
            '14,"',
            "#15,IT,4,4",
        ],
        *["\t", " \t ", '18,""""'],
    ],
    "no header/é=1.csv": [None, "16,Marketing,10,9"],
    "_blank header.csv": ["", "17,IT,10,8"],
    "empty.csv": ["id,area,calls_made,calls_successful"],
}
PERSONAL_FILES = {
    "a.csv": [
        "id,name,address,sales_amount",
        '7,"Bos, Anna ""An""","Testlaan 8, 1234 AB, Proefdorp",9999.5',
        "07, Zoë ,Unit 4\\b,100000.25",
        '8,"",", 1234\tAB\\", 12. ',
        '8,Ana,,"12,50"',
        f"9,Big,Stad,{'9' * 22}",
        '10,Cut,"Huize ""Proef""',
        '11,Cut,"',
        '16,Mid"dle,Nergens,.5',
        "17,Exact,1111 AA,-0.125,surplus",
        "\t",
        '11,Quote,""""',
    ],
}
SALES_FILES = {
    "a.csv": [
        "id,caller_id,company,recipient,age,country,product_sold,quantity",
        '1,7,"Proef, Ltd.",Anna,31,Netherlands,"Screen 27"" Max",5',
        '2,7,Proef,Anna,n/a,Belgium,"Screen 27"',
        ",7,Proef,,31,,Pens,5",
        '"",7,Proef,,31,,Pens,"5"',
        "\t",
        '4,8,Mid"dle,"""",31,Belgium,Pens,2',
    ],
    "b.csv": [
        '\N{BYTE ORDER MARK}Quantity,channel,"ID",channel,company,company',
        "4,x,3,y,One,Two,z",
    ],
    "c.csv": ["caller_id", "7", "x"],
    "d.csv": [None, "5,7"],
}


def make_edge_case_tables(seed=0):
    """Generate rows for all nine tables, skewed so that about a third of each has ID 7."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_employee_id(upper_bound=45):
        return choice([7, 7, 7, None, *rng.sample(range(-1, upper_bound), 5)])

    def random_timestamp():
        return choice(START_TIMES) + choice(TIME_STEPS)

    def make_sale(sale_id, caller_id_bound):
        buyer = choice(COMPANIES), choice(NAMES), choice(AGES), choice(COUNTRIES)
        return (
            sale_id,
            random_employee_id(caller_id_bound),
            *buyer,
            choice(PRODUCTS),
            choice(QUANTITIES),
        )

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def make_report(report_id):
        start = random_timestamp()
        duration = choice(SHIFT_LENGTHS)
        timestamps = (
            maybe_null(start),
            None if duration is None else start + duration,
            start + choice(DELAYS),
        )
        return (
            report_id,
            random_employee_id(9),
            choice(AREAS),
            *choice(COUNTS),
            *timestamps,
        )

    def make_change(change_id):
        changed_at = random_timestamp()
        has_left = rng.random() < 0.25
        attributes = choice(NAMES), choice([*ADDRESSES[:4], None]), choice(AMOUNTS)
        return (
            change_id,
            random_employee_id(60),
            *attributes,
            has_left,
            changed_at,
            changed_at + choice(DELAYS),
        )

    def make_sale_event(sale_id):
        sold_at = random_timestamp()
        _, caller_id, company, *rest = make_sale(sale_id, 9)
        company = company if sale_id % 10 else f"Nieuw {sale_id % 4}"
        return (
            sale_id,
            caller_id,
            company,
            *rest,
            maybe_null(sold_at),
            sold_at + choice(DELAYS),
        )

    def add_duplicates(rows):
        return rng.sample(
            rows + rows[::5] + rows[:1] * 9, len(rows) + len(rows[::5]) + 9
        )

    calls = [(random_employee_id(), choice(AREAS), *choice(COUNTS)) for _ in range(80)]
    personal = [
        (random_employee_id(), choice(NAMES), choice(ADDRESSES), choice(AMOUNTS))
        for _ in range(80)
    ]
    return {
        "employee_calls": add_duplicates(calls),
        "employee_personal": add_duplicates(personal),
        "employee_sales": add_duplicates(
            [make_sale(maybe_null(rng.randrange(300)), 50) for _ in range(500)]
        ),
        "calls_csv": make_raw_rows(CALL_FILES)[::-1],
        "personal_csv": make_raw_rows(PERSONAL_FILES)[::-1],
        "sales_csv": make_raw_rows(SALES_FILES)[::-1],
        "calls_feed": add_duplicates(
            [make_report(report_id) for report_id in range(120)]
        ),
        "personal_feed": add_duplicates(
            [make_change(change_id) for change_id in range(70)]
        ),
        "sales_feed": add_duplicates(
            [make_sale_event(sale_id) for sale_id in range(250, 450)]
        ),
    }


def make_partial_edge_case_tables():
    """Generate an earlier, incomplete snapshot of the edge case tables.

    Each feed is missing messages sent before, at and after its latest timestamp. The calls CSV
    input has missing files and a truncated file.
    """
    tables = make_edge_case_tables()
    for name in ("calls_feed", "personal_feed", "sales_feed"):
        sent_at_by_id = {row[0]: row[-1] for row in tables[name]}
        middle_timestamps = sorted(sent_at_by_id.values())[
            len(sent_at_by_id) // 4 : -len(sent_at_by_id) // 4
        ]
        ((cutoff, count),) = Counter(middle_timestamps).most_common(1)
        assert count > 1
        included_ids = sorted(
            (key for key in sent_at_by_id if sent_at_by_id[key] <= cutoff),
            key=sent_at_by_id.get,
        )[::2]
        tables[name] = [row for row in tables[name] if row[0] in included_ids]
    tables["calls_csv"] = make_raw_rows({"a.csv": CALL_FILES["a.csv"][:5]})
    return tables
