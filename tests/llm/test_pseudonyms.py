"""Tests that pseudonymization is format-preserving, consistent for equal values and reversible with the key."""

import re
from collections import Counter
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from bookwright.llm.jobs import (
    PSEUDONYM_KEY_SETTING,
    pseudonymized_documents,
    read_table,
)
from bookwright.llm.pseudonyms import pseudonymize
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, collect_row_counts, documents
from tests.support import values

# The key and all PII in this module are synthetic test data.
SECRET_KEY = "made-up key"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "192.0.2.55": "ip_address",
    "123-45-6789": "ssn",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "Jo.Doe_77@mail.example.com": "email",
}
INVALID_PII = [
    *(
        "4111111111111112",
        "DE88370400440532013000",
        "192.0.2.256",
        "1.02.3.4",
        "1.2.3.4.5",
        "666-45-6789",
    ),
    *(
        "123-00-6789",
        "2023-02-29",
        "13/13/2024",
        "1850-01-01",
        "x4111111111111111",
        "version 4.0",
        "12345",
    ),
]


def transform_texts(spark, texts, key=SECRET_KEY, restore=False):
    result_df = pseudonymize(documents(spark, enumerate(texts)), key, restore)
    return [text for _, text in values(result_df, "doc_id", "text")]


def layout(value):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(zip(VALID_PII, transform_texts(spark, VALID_PII)))


def test_changes_values_and_preserves_format(pseudonyms):
    assert all(
        pseudonym != original and layout(pseudonym) == layout(original)
        for original, pseudonym in pseudonyms.items()
    )


def test_pseudonyms_pass_format_validation(pseudonyms):
    for original, pseudonym in pseudonyms.items():
        if VALID_PII[original] == "card":
            luhn_terms = (
                int(digit) * (1 + position % 2)
                for position, digit in enumerate(extract_digits(pseudonym)[::-1])
            )
            assert (
                sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
                and pseudonym[0] == original[0]
            )
        if VALID_PII[original] == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    assert IPv4Address(pseudonyms["192.0.2.55"])
    assert pseudonyms["Jo.Doe_77@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert pseudonyms["4111111111111111"] == extract_digits(
        pseudonyms["4111 1111 1111 1111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    parsed_date = datetime.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["02/29/2024"], pseudonyms["29.02.2024"]) == (
        f"{parsed_date:%m/%d/%Y}",
        f"{parsed_date:%d.%m.%Y}",
    )


def test_replaces_pii_in_free_text_and_reports_spans(spark, pseudonyms):
    def build_text(pii_values):
        return (
            "😀 é "
            + "; then\n".join([*pii_values, *INVALID_PII])
            + f". {LONG_TEXT} ({next(iter(pii_values))})."
        )

    [row] = pseudonymize(
        documents(spark, [(1, build_text(VALID_PII))]), SECRET_KEY
    ).collect()
    assert row.text == build_text(pseudonyms.values())
    spans = [(row.text[span.start :][: span.length], span.kind) for span in row.spans]
    assert (
        spans[:-1] == list(zip(pseudonyms.values(), VALID_PII.values()))
        and spans[-1] == spans[0]
    )


def test_pseudonyms_are_reversible_and_key_dependent(spark, pseudonyms):
    assert transform_texts(spark, pseudonyms.values(), restore=True) == list(VALID_PII)
    assert not set(transform_texts(spark, VALID_PII, key="another made-up key")) & set(
        pseudonyms.values()
    )


def test_pseudonymization_permutes_format_domain(spark):
    addresses = [".".join(f"{n:04d}") for n in range(10_000)]
    actual = transform_texts(spark, addresses)
    assert sorted(actual) == addresses and sum(map(str.__eq__, actual, addresses)) < 10


def test_dates_and_ssns_stay_in_valid_range(spark):
    dates = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 184)]
    ssns = [f"{area:03d}-99-9999" for area in range(1, 900) if area != 666]
    actual = transform_texts(spark, dates + ssns)
    assert all(
        1900 <= date.fromisoformat(iso_date).year <= 2099
        for iso_date in actual[: len(dates)]
    )
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in actual[len(dates) :]
    )
    assert transform_texts(spark, actual, restore=True) == dates + ssns


def test_reports_all_ip_address_spans_in_large_log(spark):
    # Every other address is invalid.
    entries = [f"é 10.0.{n % 250}.{n % 2 * 999}" for n in range(40_000)]
    row = pseudonymize(documents(spark, [(1, "\n".join(entries))]), SECRET_KEY).first()
    address_matches = list(re.finditer(r"[\d.]+", row.text))
    assert [(span.start, span.start + span.length) for span in row.spans] == [
        match.span() for match in address_matches[::2]
    ]
    assert row.text.split("\n")[1::2] == entries[1::2]


def test_preserves_edge_case_rows_and_columns(odd_docs, no_docs):
    result_df = pseudonymize(odd_docs, SECRET_KEY)
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    assert set(values(result_df, "size(spans)", "row")) == {(0, "theirs")}
    assert pseudonymize(no_docs, SECRET_KEY).count() == 0


def test_sample_data_round_trips_without_python_udfs_or_shuffles(spark, data_dir):
    session = spark.newSession()
    session.conf.set(PSEUDONYM_KEY_SETTING, SECRET_KEY)
    pseudonymized_df = pseudonymized_documents(session, str(data_dir / "sf0.01"))
    assert not re.search(
        "Python|Arrow|Exchange",
        pseudonymized_df._jdf.queryExecution().executedPlan().toString(),
    )
    original_rows = collect_row_counts(
        read_table(spark, data_dir / "sf0.01", "documents"), "doc_id", "text"
    )
    pseudonymized_rows = collect_row_counts(pseudonymized_df, "doc_id", "text")
    assert (
        len(pseudonymized_rows - original_rows)
        == pseudonymized_df.filter("n_replaced > 0").count()
        > 20
    )
    assert (
        collect_row_counts(
            pseudonymize(
                documents(spark, pseudonymized_rows), SECRET_KEY, restore=True
            ),
            "doc_id",
            "text",
        )
        == original_rows
    )


def test_warns_on_missing_key_and_rejects_empty_key(spark, data_dir, no_docs):
    with pytest.warns(UserWarning, match="is not set"):
        pseudonymized_documents(spark, str(data_dir / "sf0.001"))
    with pytest.raises(ValueError, match="empty"):
        pseudonymize(no_docs, "")
