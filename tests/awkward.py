"""Synthetic edge-case rows for every raw table. Many are intentionally malformed.

Values are drawn from small pools so that ties, duplicates and cross-table collisions are common.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime

from tillstar.model.lines import LINE_RULES

# Dates special-cased by jobs, the bounds of the history, a year boundary and a midnight DST gap.
EDGE_CASE_DATES = [
    date.fromisoformat(text)
    for text in (
        "2009-11-30 2009-12-01 2010-01-01 2010-01-31 2010-02-01 2010-10-17 2010-11-25 2010-11-27 "
        "2010-11-28 2011-01-02 2011-01-31 2011-07-01 2011-09-10 2011-10-01 2011-12-09 2012-02-29"
    ).split()
]
BLANKS = [None, "", " ", "\t", "\r\n"]
CURRENCY_CODES = ["NOR", "TWI", "GBP", "nor", " N", "a,b", '"', "#", "a/b", "%20"]

# (valid, invalid) raw values for each transaction line column.
FIELD_SAMPLES = {
    "invoice_id": (
        ["1", "2", "10", "C1", "c1", " 1", "#1", "NULL", "é" * 50],
        ["x" * 51],
    ),
    "stock_code": (
        ["A", "a", "A ", "B", "C", "D", "\U0001f381", "\uff21", "\\"],
        ["é" * 51],
    ),
    "description": (
        [
            "MUG",
            "mug",
            ' 6" MUG, RED ',
            "TWO\nLINES",
            "CR\r\nLF",
            'END\\"',
            '""',
            "é" * 255,
        ],
        ["x" * 256, "y" * 5000],
    ),
    "quantity": (
        ["1", "1", "2", "+2", " 03 ", "0", "-1", "-2", "2147483647", "-2147483648"],
        ["12.0", "1e2", "2147483648", "\t1", "\u0661", "1 2", "-"],
    ),
    "price": (
        [
            "1.5",
            "1.50",
            "15e-1",
            ".5",
            "2.",
            "6.955",
            "-6.955",
            "0",
            "0.004",
            "99999.99",
        ],
        [
            "NaN",
            "Infinity",
            "3,75",
            "9999999999.995",
            "1e10",
            "1.5\n",
            "0x10",
            "1d",
            ".",
        ],
    ),
    "customer_id": (
        ["7", "7.0", "6.5", "8", "-8", "9e0", "999999999999999999"],
        ["1e18", "n/a", "7\t"],
    ),
    "country": (
        [
            "Norland",
            "NORLAND",
            "twinland",
            "Homeland",
            " Norland",
            "Norlnd",
            "Mixedland",
        ]
        + ["Côte", "Doubleland", "Codeless", 'Isle, "Free"', "Oddland", "x"],
        ["z" * 256],
    ),
}
TIMESTAMP_SAMPLES = (
    ["{} 10:00:00", "{}T10:00", " {} 10:00:00 ", "{}", "{} 00:30:00", "{} 23:59:59"],
    [
        "2010-02-30",
        "1/12/2009 07:45",
        "{} 24:00:00",
        "{} 10:00:60",
        "{} 10",
        "{} 10:00:00Z",
        " ",
    ],
)


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    lines = [_random_line(rng, rng.choice(EDGE_CASE_DATES)) for _ in range(1500)]
    resent_lines = [
        (*row, rng.randint(1, 2)) for row in lines if row[-1] in EDGE_CASE_DATES[2:6]
    ]
    invalid_line = ("1", "A", "MUG", "1", "never", "1", "7", "Norland")
    return {
        "transaction_lines": [
            *lines,
            *(row for row in lines if row[-1] == EDGE_CASE_DATES[-1]),
            *[(*invalid_line, date(2010, 1, 9))] * 2,
            (*[None] * 8, EDGE_CASE_DATES[1]),
        ],
        "resent_lines": [
            *resent_lines,
            (*invalid_line, EDGE_CASE_DATES[9], 10**12),
            (*_random_line(rng, date(2010, 1, 16)), -1),
        ],
        "inbox_files": _random_inbox_files(rng),
        "source_objects": [
            (
                "transactions/2010/2010-11-27__transactions.gz",
                datetime(2010, 11, 28, 7),
            ),
            (
                "transactions/2010/2010-01-09__transactions.gz",
                datetime(2010, 1, 10, 7, 0, 0, 1),
            ),
            (
                "transactions/2010/2010-10-16__transactions.gz",
                datetime(2010, 10, 17, 7),
            ),
            ("transactions/2010/2010-01-16__transactions.gz\n", datetime(2010, 1, 17)),
            ("Transactions/2010/2010-01-23__transactions.gz", datetime(2010, 1, 24)),
        ],
        "country_list": _country_rows(),
        "country_list_next": [
            *_country_rows()[2:],
            ("NORLND", "Twin", "TWI", "2", "1"),
        ],
        "fx_responses": _random_fx_responses(rng),
        "resent_rates": [_random_resent_rate(rng) for _ in range(150)],
    }


def _random_line(rng: random.Random, file_date: date) -> tuple:
    def sample_value(valid: list, invalid: list, blanks: list) -> str | None:
        return rng.choice(rng.choices([valid, invalid, blanks], [90, 2, 8])[0])

    invoice_date = rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else file_date
    fields = {
        name: sample_value(*pools, BLANKS) for name, pools in FIELD_SAMPLES.items()
    }
    fields["invoice_date"] = sample_value(
        *TIMESTAMP_SAMPLES, TIMESTAMP_SAMPLES[0]
    ).format(invoice_date)
    return (*(fields[name] for name in LINE_RULES.names), file_date)


def _random_inbox_files(rng: random.Random) -> list[tuple]:
    files = []
    for index in range(30):
        file_date = rng.choice(EDGE_CASE_DATES)
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(
            rng.choice([LINE_RULES.names, ["one"], ["two\nlines", *LINE_RULES.names]])
        )
        for _ in range(rng.randrange(12)):
            fields = _random_line(rng, file_date)[:-1]
            malformed_rows = [
                fields[:7],
                (*fields, ""),
                [],
                [" "],
                [""],
                [""] * 8,
                LINE_RULES.names,
            ]
            writer.writerow(
                rng.choice(malformed_rows) if rng.random() < 0.3 else fields
            )
        content = rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
        key = f"transactions/{file_date.year}/{file_date}__transactions_x{index}.gz"
        files.append((key, content.rstrip("\r\n") if index % 4 == 0 else content))
    longest_content = max((text for _, text in files), key=len)
    edge_case_keys = [
        "undated.gz",
        "a b/2010-01-01 +%.gz",
        "x/2010-02-30.gz",
        "_x/2010-01-01.csv",
    ]
    return [
        *files,
        *((f"transactions/{key}", longest_content) for key in edge_case_keys),
        ("transactions/2010/2010-01-02__transactions_x.gz", None),
        ("transactions/2010/2010-01-09__transactions_x.gz", ""),
    ]


def _country_rows() -> list[tuple]:
    return [
        ("NORLAND", "Crown", "NOR", "036", "0"),
        ("TWINLAND", "Crown", "NOR", "36", "-1"),
        ("TWINLAND", "Twin", "TWI", " +2 ", "3"),
        ("HOMELAND", " ", "GBP", None, "4"),
        ("Mixedland", "Crown", "NOR", "036", "2"),
        ("CÔTE", "Crown", "nor", "036", "5"),
        ('ISLE, "FREE"', "Two\nlines", "a,b", "1", "1"),
        ("CODELESS", None, "\t", "", None),
        ("NORLND", "Crown", "LONG", "036", "2"),
        ("NORLND", "Crown", "NOR", "32768", "N.A."),
        *(("ODDLAND", "Odd", code, "1", "2") for code in CURRENCY_CODES[4:]),
        *[("DOUBLELAND", "Twin", "TWI", "2", "2")] * 2,
        *[(None,) * 5] * 2,
    ]


def _random_fx_responses(rng: random.Random) -> list[tuple]:
    rate_values = [
        "1.5",
        "1.65",
        "0.12345678905",
        "25E-3",
        '" 2.5"',
        "0",
        "-1",
        "null",
        '" "',
    ]
    rate_values += ["1e8", '"n/a"', "true", "[1]", '{"a":1}']
    body_templates = ['{"base":"GBP","rates":{%s},"date":"DAY"}'] * 6 + [
        ' {"date" : "DAY",\n"more":{"rates":1},"rates":{%s},"base":"GBP"} ',
        '{"base":"EUR","rates":{%s},"date":"DAY"}',
        '{"base":"GBP","rates":{%s},"date":"2010-02-30"}',
        '{"base":"GBP","rates":[{%s}],"date":"DAY"}',
        '[{"base":"GBP","rates":{%s},"date":"DAY"}]',
        '{"base":"GBP","date":"DAY","rates":{%s}',
        '{"base":"GBP","rates":{%s},"date":"DAY"}}',
    ]
    rate_keys = [code.replace('"', '\\"') for code in CURRENCY_CODES] + [
        "NOR",
        "TWI",
        "LONG",
        "",
        " ",
    ]
    responses = []
    for index, rate_date in enumerate(EDGE_CASE_DATES * 2):
        entries = (
            f'"{key}":{rng.choice(rate_values)}' for key in rng.sample(rate_keys, 12)
        )
        body = rng.choice(body_templates).replace("DAY", str(rate_date)) % ",".join(
            entries
        )
        responses.append((10**10 + index, rate_date, body))
    empty_rates_body = '{"base":"GBP","rates":{},"date":"2009-12-01"}'
    return [
        *responses,
        (10**11, EDGE_CASE_DATES[1], empty_rates_body),
        (-1, EDGE_CASE_DATES[2], None),
        (-2, EDGE_CASE_DATES[2], ""),
    ]


def _random_resent_rate(rng: random.Random) -> tuple:
    rate_date = str(rng.choice(EDGE_CASE_DATES))
    return (
        rng.choice([*CURRENCY_CODES, "NOR", "TWI", "LONG", None]),
        rng.choice(["GBP"] * 8 + ["gbp", None]),
        rng.choice(["1.5", "1.50e0", "2", "-2", "1e8", "n/a", None, " "]),
        rng.choice([rate_date, rate_date, "2009-11-27", "2010-13-01"]),
        rng.choice(
            [rate_date, rate_date, f" {rate_date} ", f"{rate_date} 00:00:00", None]
        ),
        rng.randint(1000, 1002),
    )
