"""Tests for PII pseudonymisation. All values and keys are synthetic test data."""

from __future__ import annotations

import hmac
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tests.compare import row_multiset, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, collect_by_id, documents
from tickloom.llm.feistel import ROUNDS, Feistel
from tickloom.llm.pseudonyms import pseudonymise, restore

KEY = b"a key for tests"


def figures(value):
    return re.sub(r"\D", "", value)


def luhn(value):
    digits = map(int, reversed(figures(value)))
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def day(value):
    date_format = (
        "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else "%m/%d/%Y"
    )
    return datetime.strptime(value, date_format)


VALID_CASES = {
    "card": (
        luhn,
        [
            "4111111111111111",
            "4111 1111 1111 1111",
            "3782-822463-10005",
            "4222222222222",
        ],
    ),
    "iban": (
        iban,
        [
            "DE89 3704 0044 0532 0130 00",
            "GB82WEST12345698765432",
            "MT84MALT011000012345MTLCAST001S",
        ],
    ),
    "phone": (
        figures,
        [
            "+1 (212) 555-0123",
            "212.555.0123",
            "+12125550123",
            "(013) 555-0100",
            "+44 20 7946 0958",
        ],
    ),
    "ssn": (
        re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match,
        ["123-45-6789", "899-99-9999"],
    ),
    "ip": (ipaddress.ip_address, ["192.0.2.17", "0.0.0.0", "255.255.255.255"]),
    "date": (
        day,
        ["1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"],
    ),
    "email": (
        re.compile(r".+@mail\.example\.com").match,
        ["Jo.Doe+7@mail.example.com", "x" * 40 + "@mail.example.com"],
    ),
}
INVALID_VALUES = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "123-456-7890",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "01.2.3.4",
    "1985-02-29",
    "1899-12-31",
    "2020-13-01",
    "31 April 1990",
    "February 29th, 1985",
    "5 Mayor 1990",
    "1.5.3.1990",
    "x4111111111111111",
    "version 2.0",
    "a@b",
    "0.4111111111111111",
]
VALID_VALUES = [value for _, values in VALID_CASES.values() for value in values]


@pytest.fixture(scope="module")
def rewritten(spark):
    docs = documents(
        spark,
        enumerate(f"é {value}, ({value})." for value in VALID_VALUES + INVALID_VALUES),
    )
    return dict(
        zip(VALID_VALUES + INVALID_VALUES, sorted(pseudonymise(docs, KEY).collect()))
    )


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


@pytest.mark.parametrize("kind", VALID_CASES)
def test_pseudonyms_are_valid_and_preserve_format(rewritten, kind):
    is_valid, values = VALID_CASES[kind]
    for value in values:
        first, second = rewritten[value].replacements
        assert first == second and first.kind == kind
        assert (
            first.value != value
            and shape(first.value) == shape(value)
            and is_valid(first.value)
        )
        assert rewritten[value].text == f"é {first.value}, ({first.value})."


def test_invalid_values_are_unchanged(rewritten):
    assert [rewritten[value][1:3] for value in INVALID_VALUES] == [
        (f"é {v}, ({v}).", 0) for v in INVALID_VALUES
    ]


def test_pseudonyms_are_consistent_across_formats(rewritten):
    def get_pseudonyms(kind, count):
        return [
            rewritten[value].replacements[0].value
            for value in VALID_CASES[kind][1][:count]
        ]

    assert len(set(map(figures, get_pseudonyms("card", 2)))) == 1
    assert len({figures(value)[-10:] for value in get_pseudonyms("phone", 3)}) == 1
    assert len(set(map(day, get_pseudonyms("date", 3)))) == 1


def format_date_variants(dt):
    suffixes = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
    ordinal = f"{dt.day}{suffixes.get(dt.day, 'th')}"
    return [
        f"{dt:%Y-%m-%d}",
        f"{dt:%Y/%m/%d}",
        f"{dt:%d-%b-%Y}",
        f"{dt.day} {dt:%B %Y}",
        f"{ordinal} {dt:%B %Y}",
        f"{dt:%B} {dt.day}, {dt.year}",
        f"{dt:%B} {ordinal}, {dt.year}",
    ]


def test_textual_and_numeric_dates_map_to_same_date(spark):
    dates = [date(1900, 1, 1) + timedelta(n) for n in range(0, 73_049, 331)]
    docs = documents(
        spark, enumerate(" 10:00; ".join(format_date_variants(dt)) for dt in dates)
    )
    actual = sorted(pseudonymise(docs, KEY).collect())
    for row in actual:
        assert row.n_replaced == 7
        assert row.text == " 10:00; ".join(
            format_date_variants(date.fromisoformat(row.text[:10]))
        )
    stored_df = documents(spark, [row[:2] for row in actual])
    assert row_multiset(restore(stored_df, KEY), "doc_id", "text") == row_multiset(
        docs, "doc_id", "text"
    )


def test_short_date_formats_map_to_same_date(spark):
    docs = documents(
        spark, [(1, "1990-03-05; 5.3.1990; 3/5/1990; 05 Mar 1990; Mar 5, 1990")]
    )
    iso_date, *variants = pseudonymise(docs, KEY).first().text.split("; ")
    dt = date.fromisoformat(iso_date)
    assert dt != date(1990, 3, 5)
    assert variants == [
        f"{dt.day}.{dt.month}.{dt.year}",
        f"{dt.month}/{dt.day}/{dt.year}",
        f"{dt.day} {dt:%b %Y}",
        f"{dt:%b} {dt.day}, {dt.year}",
    ]


def test_restore_round_trips_only_with_correct_key(spark):
    dates_text = " ".join(
        f"{date(1900, 1, 1) + timedelta(n)}T10:00" for n in range(0, 73_049, 97)
    )
    rows = [
        (1, " and ".join(VALID_VALUES + INVALID_VALUES)),
        (2, "ka " * 300_000 + VALID_VALUES[0]),
        (3, dates_text),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    pseudonymised_df = pseudonymise(docs, KEY)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_physical_plan(pseudonymised_df)
    )
    actual = pseudonymised_df.collect()
    assert [row.n_replaced for row in actual] == [len(VALID_VALUES), 1, 754] + [
        0
    ] * len(EDGE_CASE_ROWS)

    stored_df = documents(spark, [row[:2] for row in actual])
    assert row_multiset(restore(stored_df, KEY), "doc_id", "text") == row_multiset(
        docs, "doc_id", "text"
    )
    assert collect_by_id(restore(stored_df, b"another key"))[3].text != dates_text
    assert pseudonymise(docs.limit(0), KEY).isEmpty()


@pytest.mark.parametrize(("key", "a", "b"), [(KEY, 17, 31), (b"k" * 100, 1, 26)])
def test_feistel_network_is_hmac_keyed_permutation(spark, key, a, b):
    def permute_reference(number):
        halves, sizes = list(divmod(number, b)), (a, b)
        for round_index in range(ROUNDS):
            side = round_index % 2
            message = f"tweak|{a}|{b}|{round_index}|{halves[1 - side]}".encode()
            halves[side] = (
                halves[side] + int(hmac.digest(key, message, "sha256").hex()[:15], 16)
            ) % sizes[side]
        return halves[0] * b + halves[1]

    permuted_df = spark.range(a * b).selectExpr(
        Feistel(key).permute("id", a, b, "'tweak'") + " AS image"
    )
    actual = [row.image for row in permuted_df.collect()]
    assert actual == [permute_reference(number) for number in range(a * b)]
    assert sorted(actual) == list(range(a * b))
