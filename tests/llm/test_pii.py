"""Test that PII pseudonyms are valid, format-preserving, consistent and reversible.

All personal data in this module is synthetic.
"""

import ipaddress
import re
from datetime import datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from marquee.llm import queries
from marquee.llm.pii import feistel_permute, pseudonymize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, get_physical_plan, to_sorted_rows

SECRET_KEY = "a key for the test"
VALUES = {
    "email": ["Jo.Doe+42@mail.example.com", "a@b.io"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5555-5555-5555-4444",
        "378282246310005",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120", "665-99-9999", "667-01-0001", "899-12-3456"],
    "phone": ["+1 (988) 555-2485", "988-555-2485", "+19885552485", "+44 20 7946 0958"],
    "ip": ["192.0.2.255", "10.99.100.9"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
}
PII_NEAR_MISSES = (
    "4111111111111112 DE88370400440532013000 666-12-3456 000-12-3456 900-12-3456 123-00-4567 "
    "123-456-7890 300.1.2.3 01.2.3.4 1.2.3.4.5 2023-02-29 1899-12-31 2100-01-01 13/01/2020 "
    "x4111111111111111 version 2.0 user@host 12345 0000-00-00"
)


def _is_valid(kind: str, value: str) -> bool:
    digits = re.sub(r"\D", "", value)
    if kind == "card":
        luhn_digits = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        return sum(map(int, luhn_digits)) % 10 == 0
    if kind == "iban":
        rearranged = (value[4:] + value[:4]).replace(" ", "")
        return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    if kind == "ssn":
        return bool(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value))
    if kind == "phone":
        return bool(re.fullmatch(r"44\d+|1?[2-9]\d\d[2-9]\d{6}", digits))
    if kind == "ip":
        return ipaddress.ip_address(value).version == 4
    if kind == "date":
        return 1900 <= _parse_date(value).year <= 2099
    return value.endswith((".com", ".io"))


def _parse_date(value: str) -> datetime:
    format_by_separator = {"-": "%Y-%m-%d", "/": "%m/%d/%Y", ".": "%d.%m.%Y"}
    return datetime.strptime(value, format_by_separator[re.search(r"\D", value)[0]])


def _format_mask(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", value)))


def _collect_texts(docs_df) -> list[str | None]:
    return [text for _, text in to_sorted_rows(docs_df.select("doc_id", "text"))]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, tuple]:
    values = [value for group in VALUES.values() for value in group]
    rows = to_sorted_rows(pseudonymize(create_docs_df(spark, values), SECRET_KEY))
    return {value: row[1:] for value, row in zip(values, rows)}


@pytest.mark.parametrize(
    ("kind", "value"), [(k, v) for k, group in VALUES.items() for v in group]
)
def test_pseudonym_is_different_valid_value_with_same_format(pseudonyms, kind, value):
    pseudonym, kinds = pseudonyms[value]
    assert kinds == [kind] and pseudonym != value
    assert _format_mask(pseudonym) == _format_mask(value) and _is_valid(kind, pseudonym)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def get_pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", pseudonyms[value][0])[-10:]

    assert len(set(map(get_pseudonym_digits, VALUES["card"][:2]))) == 1
    assert len(set(map(get_pseudonym_digits, VALUES["phone"][:3]))) == 1
    assert len({_parse_date(pseudonyms[value][0]) for value in VALUES["date"][:3]}) == 1


def test_explicitly_formatted_phone_number_is_replaced_despite_invalid_area_code(spark):
    (pseudonym,) = _collect_texts(
        pseudonymize(create_docs_df(spark, ["+1 (136) 555-7479"]), SECRET_KEY)
    )
    assert (
        re.fullmatch(r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}", pseudonym)
        and "555" not in pseudonym
    )


def test_non_pii_text_is_unchanged(spark, pseudonyms):
    filler = random_text(0, 50_000)

    def build_text(values) -> str:
        return f"{', é '.join(values)}. {filler} <{next(iter(values))}>"

    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        PII_NEAR_MISSES,
        "1" * 100_000,
        "a.b" * 50_000 + "@",
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*non_pii_texts, *[build_text(pseudonyms)] * 2]),
        "pii_kinds",
    )
    result_df = pseudonymize(docs_df, SECRET_KEY)
    assert _collect_texts(result_df) == [
        *non_pii_texts,
        *[build_text([pseudonym for pseudonym, _ in pseudonyms.values()])] * 2,
    ]
    assert result_df.columns == ["doc_id", "odd.`name", "text", "pii_kinds"]


def test_pseudonymization_is_reversible_only_with_correct_key(spark):
    rng = Random(0)
    masks = [_format_mask(value) for group in VALUES.values() for value in group] * 30
    texts = [re.sub("0", lambda _: rng.choice("0112234589"), mask) for mask in masks]
    pseudonymized_df = create_docs_df(
        spark, _collect_texts(pseudonymize(create_docs_df(spark, texts), SECRET_KEY))
    )
    assert (
        _collect_texts(pseudonymize(pseudonymized_df, SECRET_KEY, undo=True)) == texts
    )
    assert (
        _collect_texts(pseudonymize(pseudonymized_df, "another key", undo=True))
        != texts
    )


def test_feistel_network_permutes_entire_domain(spark):
    radices = (7, 10, 3)
    domain = list(product(*map(range, radices)))
    rows = [(list(zip(values, radices)),) for values in domain]
    df = create_dataframe(spark, "digits array<struct<value: int, radix: int>>", rows)
    outputs = [
        tuple(row[0])
        for row in df.select(feistel_permute(df.digits, lit(SECRET_KEY))).collect()
    ]
    assert sorted(outputs) == domain
    assert sum(output == values for output, values in zip(outputs, domain)) < 6


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(create_docs_df(spark, []), SECRET_KEY).collect() == []


def test_query_modifies_exactly_the_documents_with_pii(spark, sample_dir, documents):
    result_df = queries.pseudonymized_documents(spark, sample_dir)
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    for before, (_, after, count, _) in zip(
        _collect_texts(documents), to_sorted_rows(result_df), strict=True
    ):
        assert pii_pattern.split(after) == pii_pattern.split(before)
        values = pii_pattern.findall(before)
        changed = [old != new for old, new in zip(values, pii_pattern.findall(after))]
        assert changed == [
            not value.isdigit() or _is_valid("card", value) for value in values
        ]
        assert count == sum(changed)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
