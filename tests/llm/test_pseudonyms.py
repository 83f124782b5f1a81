"""Tests that pseudonymisation preserves format and validity and is deterministic and reversible."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from forecourt.llm.pseudonyms import pseudonymise_documents, restore_documents
from forecourt.llm.queries import TRIAL_KEY, get_pseudonym_key, pseudonymised_texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_by_id,
    sort_rows,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

# The key and all PII in this module are synthetic test data.
KEY = "test key"
VALID_PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("ssn", "667-05-1120"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "12/31/2099"),
    ("ipv4", "192.0.2.17"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202-555-0143"),
    ("phone", "+46 70 174 06 05"),
    ("email", "Zoé.42@mail.example.com"),
    ("email", "ZOÉ.42@MAIL.EXAMPLE.COM"),
    ("date", "25/12/1984"),
    ("date", "1984/02/29"),
    ("date", "29 Feb 1984"),
    ("date", "Feb 29, 1984"),
]
INVALID_PII_VALUES = """4111111111111112 GB83WEST12345698765432 666-05-1120 2023-02-30 1850-01-01 256.1.1.1
    1.2.3.4.5 3.4111111111111111 x4111111111111111 +1 23 version 2.0 name@host 01.02.3.4
    31/04/1990 13/13/1990 00/00/0000 30 Feb 1984 Feb 30, 1984 29 Feb 1900 29 Feb 1500"""


def pseudonymise_texts(spark, texts, key=KEY):
    return [
        row.text
        for _, row in sorted(
            collect_by_id(pseudonymise_documents(table(spark, texts), key)).items()
        )
    ]


def shape(text):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    ]


def test_replaces_each_pii_type_preserving_format_and_validity(spark):
    actual = collect_by_id(
        pseudonymise_documents(
            table(spark, [f"See {value}, then." for _, value in VALID_PII_VALUES]), KEY
        )
    )
    pseudonyms = [
        actual[i].text.removeprefix("See ").removesuffix(", then.")
        for i in range(len(VALID_PII_VALUES))
    ]
    for i, (pii_type, value) in enumerate(VALID_PII_VALUES):
        assert (actual[i].n_pseudonyms, actual[i].pseudonym_kinds) == (1, [pii_type])
        assert pseudonyms[i] != value and shape(pseudonyms[i]) == shape(value)
    for card in pseudonyms[:3]:
        digits = [int(digit) for digit in reversed(re.sub(r"\D", "", card))]
        assert (
            sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        ) % 10 == 0
    for iban in pseudonyms[3:5]:
        rearranged = (iban[4:] + iban[:4]).replace(" ", "")
        assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    assert IPv4Address(pseudonyms[9])
    assert pseudonyms[0] == pseudonyms[1].replace(" ", "")
    assert date.fromisoformat(pseudonyms[6]).strftime("%d.%m.%Y") == pseudonyms[7]
    assert pseudonyms[13].upper() == pseudonyms[14]


def test_pseudonyms_are_key_dependent_and_reversible(spark):
    text = (
        " and ".join(value for _, value in VALID_PII_VALUES)
        + " +1 (202) 555-0143 4111111111111111"
    )
    pseudonymised_df = pseudonymise_documents(table(spark, [text]), KEY)
    assert pseudonymised_df.first().n_pseudonyms == len(VALID_PII_VALUES) + 2
    assert restore_documents(pseudonymised_df, KEY).first().text == text
    assert pseudonymise_texts(spark, [text], "another") != [
        pseudonymised_df.first().text
    ]


def test_distinct_values_get_distinct_pseudonyms(spark):
    dates = " ".join(str(date(1998, 1, 1) + timedelta(n)) for n in range(1500))
    assert len(set(pseudonymise_texts(spark, [dates])[0].split())) == 1500


def test_date_pseudonym_is_consistent_across_formats(spark):
    formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d %b %Y", "%b %d, %Y"]
    pseudonyms = pseudonymise_texts(
        spark, [date(1984, 2, 29).strftime(fmt) for fmt in formats]
    )
    assert len(set(map(datetime.strptime, pseudonyms, formats))) == 1


def test_day_first_dates_remain_unambiguous(spark):
    dates = (date(1999, 1, 1) + timedelta(n) for n in range(800))
    text = " ".join(f"{dt:%d/%m/%Y}" for dt in dates if dt.day > 12)
    pseudonymised_df = pseudonymise_documents(table(spark, [text]), KEY)
    pseudonyms = {
        datetime.strptime(value, "%d/%m/%Y")
        for value in pseudonymised_df.first().text.split()
    }
    assert (
        len(pseudonyms) == len(text.split()) and min(dt.day for dt in pseudonyms) == 13
    )
    assert restore_documents(pseudonymised_df, KEY).first().text == text


def test_warns_on_fallback_to_public_trial_key(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        assert get_pseudonym_key(spark) == TRIAL_KEY


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    rows = [*EDGE_CASE_ROWS, (9, INVALID_PII_VALUES)]
    result = pseudonymise_documents(with_conflicting_columns(table(spark, rows)), KEY)
    expected = [(*row, "extra", 0, []) for row in rows]
    actual = result.select("doc_id", "text", "value", "n_pseudonyms", "pseudonym_kinds")
    assert sort_rows(actual.collect()) == sort_rows(expected)
    assert pseudonymise_documents(table(spark, []), KEY).count() == 0


def test_sample_round_trips_without_python_udfs_or_shuffle(spark, sample_dir):
    pseudonymised_df = pseudonymised_texts(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(pseudonymised_df))
    assert get_executed_plan(pseudonymised_df).count("regexp_extract_all") == 1
    original_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    restored_rows = restore_documents(pseudonymised_df, TRIAL_KEY).collect()
    assert sum(row.n_pseudonyms for row in restored_rows) > 0
    assert sort_rows(row[:2] for row in restored_rows) == sort_rows(
        original_df.collect()
    )
