"""Tests that pseudonymisation is format-preserving, consistent and reversible. All PII and keys are synthetic."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta
from itertools import product

import pytest

from pollweave.llm import queries
from pollweave.llm.pseudonyms import (
    PII_FORMATS,
    KeyedPermutation,
    passes_luhn,
    pseudonymise,
    pseudonymise_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, session_settings

KEY = b"made-up key"
FORWARD = KeyedPermutation(KEY)
BACKWARD = KeyedPermutation(KEY, inverse=True)
PII_SAMPLES = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "8100 0000 0000 0002": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "social_security",
    "+1 (202) 555-0143": "phone",
    "+1 (102) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "international_phone",
    "2024-02-29": "date",
    "1984/03/25": "date",
    "25/03/1984": "date",
    "25-03-1984": "date",
    "03/25/84": "date",
    "BE68 5390 0754 7034": "iban",
    "25 Mar 1984": "written_date",
    "Mar 25, 1984": "written_date",
    "Jo.Doe+7@mail.example.org": "email",
    "192.0.2.17": "ip_address",
}


def renamed(text: str) -> str:
    return pseudonymise_text(text, FORWARD)[0]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 997])
def test_feistel_network_permutes_its_domain(size):
    permuted = [FORWARD("tweak", value, size) for value in range(size)]
    assert (
        sorted(permuted)
        == [BACKWARD("tweak", value, size) for value in permuted]
        == list(range(size))
    )


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_is_a_different_valid_value_in_the_same_format(value, kind):
    text = f"before ({value}), after."
    pseudonym, kinds = pseudonymise_text(text, FORWARD)
    assert kinds == [kind] and value not in pseudonym
    assert shape(pseudonym) == shape(text) or kind == "ip_address"
    assert pseudonymise_text(pseudonym, BACKWARD) == (text, [kind])
    assert pseudonymise_text(text, KeyedPermutation(b"another key"))[0] != pseudonym


def test_adjacent_values_are_pseudonymised_separately():
    assert renamed(" ".join(PII_SAMPLES).replace("0958 ", "0958; ")).replace(
        ";", ""
    ) == " ".join(map(renamed, PII_SAMPLES))


def test_equal_values_map_consistently_across_formats():
    card = renamed("4111111111111111")
    assert (
        passes_luhn(card)
        and card[0] == "4"
        and renamed("4111-1111-1111-1111").replace("-", "") == card
    )
    assert re.sub(r"\D", "", renamed("+1 (202) 555-0143")) == "1" + renamed(
        "202-555-0143"
    ).replace("-", "")
    assert renamed("Jo@Example.org").lower() == renamed("jo@example.org")
    day = date.fromisoformat(renamed("1984-03-25"))
    assert (
        renamed("25.03.1984 03/25/1984 1984-03-25T10:00")
        == f"{day:%d.%m.%Y %m/%d/%Y} {day}T10:00"
    )


def test_dates_keep_field_order_and_map_consistently_across_formats():
    for day in (date(1984, 1, 1) + timedelta(offset) for offset in range(366)):
        mapped_date = date.fromisoformat(renamed(str(day)))
        template = (
            "{0:%Y/%m/%d}; {0:%m/%d/%Y}; {0:%B} {0.day}, {0.year}; {0.day} {0:%B %Y}"
        )
        template += "; {0:%d/%m/%Y}" if day.day > 12 else ""
        assert renamed(template.format(day)) == template.format(mapped_date)
        assert pseudonymise_text(template.format(mapped_date), BACKWARD)[
            0
        ] == template.format(day)
    invalid_dates = "30 February 2020, March 3, 1850, Marching 3, 2020 or 25/13/1984"
    assert renamed(invalid_dates) == invalid_dates


@pytest.mark.parametrize(
    "text",
    "4111111111111112 2023-02-29 666-12-3456 256.1.1.1 1.2.3.4.5 DE88370400440532013000 x2024-02-29".split(),
)
def test_invalid_values_are_left_unchanged(text):
    assert pseudonymise_text(f"version 2.0 of 1234: {text}", FORWARD) == (
        f"version 2.0 of 1234: {text}",
        [],
    )


def test_iban_match_excludes_trailing_number():
    iban = "BE68 5390 0754 7034"
    for amount in (*range(101), 2024):
        assert renamed(f"{iban} {amount} euros") == f"{renamed(iban)} {amount} euros"
        assert (
            pseudonymise_text(f"{renamed(iban)} {amount} euros", BACKWARD)[0]
            == f"{iban} {amount} euros"
        )


@pytest.mark.parametrize(
    "mailbox",
    ["josé.garcía", "Jürgen.Straße", "ИВАН.петров", "jose\u0301.garcia", "山田太郎"],
)
def test_email_local_part_is_fully_pseudonymised_in_any_script(mailbox):
    text = f"to {mailbox}@bücher.example."
    pseudonymised = renamed(text)
    assert len(pseudonymised) == len(text) and pseudonymised.endswith(
        "@bücher.example."
    )
    assert not any(part[:3] in pseudonymised for part in mailbox.split("."))
    assert pseudonymise_text(pseudonymised, BACKWARD) == (text, ["email"])
    assert renamed("连络jo@example.org") == "连络" + renamed("jo@example.org")


def test_two_digit_years_and_ordinals_map_consistently_with_full_date():
    mapped_date = date.fromisoformat(renamed("1984-03-25"))
    text = "3/25/84; March 25th, 1984; 25th of March 1984"
    day_pattern = f"{mapped_date.day}(st|nd|rd|th)"
    expected = f"{mapped_date.month}/{mapped_date:%d/%y; %B} {day_pattern}, {mapped_date:%Y}; {day_pattern} of {mapped_date:%B %Y}"
    assert re.fullmatch(expected, renamed(text))
    assert pseudonymise_text(renamed(text), BACKWARD)[0].lstrip("0") == text


def reference_pseudonymize(text: str) -> str:
    """Validate every span of up to 12 tokens and replace the leftmost-longest PII matches."""
    tokens = list(re.finditer(r"[^\W_]+|[+(]", text))
    result = ""
    cursor = 0
    for i, first in enumerate(tokens):
        candidates = [
            text[first.start() : last.end()] for last in reversed(tokens[i : i + 12])
        ]
        if first.start() < cursor or not re.search("[0-9@]", candidates[0]):
            continue
        for (pattern, transform), value in product(PII_FORMATS.values(), candidates):
            if re.fullmatch(pattern, value, re.ASCII) and (
                pseudonym := transform(value, FORWARD)
            ):
                result = result + text[cursor : first.start()] + pseudonym
                cursor = first.start() + len(value)
                break
    return result + text[cursor:]


def test_query_matches_brute_force_span_validation(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *PII_SAMPLES,
        "josé.garcía@example.org",
        "March 25th, 1984",
        "100",
        "7034",
        "4111111111111112",
        "euros",
    ]
    texts = [
        text
        for (text,) in collect_rows(
            queries.read(spark, small_dir, "documents").select("text")
        )
    ]
    texts += [" ".join(rng.choices(fragments, k=12)) for _ in range(200)]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    with session_settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        pseudonymised_df = queries.pseudonymised_texts(spark, str(tmp_path)).select(
            "doc_id", "text", "public_key"
        )
    assert_same_rows(
        pseudonymised_df,
        [
            (doc_id, reference_pseudonymize(text), False)
            for doc_id, text in enumerate(texts)
        ],
    )
    assert queries.pseudonymised_texts(spark, small_dir).first().public_key


def test_edge_case_rows(spark):
    long_text = generate_text(0, 100_000) + " " + "1" * 50_000
    card = "4111111111111111"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, card)] * 2,
        (99, f"{long_text} {card}"),
    ]
    result_df = pseudonymise(
        with_conflicting_columns(table(spark, rows), "kinds", "_rewritten"), KEY
    )
    expected = [
        (
            doc_id,
            text and text.replace(card, renamed(card)),
            (text or "").count(card),
            "mine",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_pseudonyms", "_rewritten"), expected
    )
    assert pseudonymise(make_documents_df(spark, []), KEY).collect() == []


def test_query_replaces_all_pii_and_is_reversible_with_the_key(spark, medium_dir):
    original_df = queries.read(spark, medium_dir, "documents").select("doc_id", "text")
    with session_settings(spark, {queries.PSEUDONYM_KEY_SETTING: KEY.decode()}):
        pseudonymised_df = queries.pseudonymised_texts(spark, medium_dir)

    def extract_pii(df) -> set[str]:
        """Return the distinct PII values. The data also has 16-digit non-card numbers, so apply a Luhn check."""
        pattern = r"[\w.]+@|\b[2-6]\d{15}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
        matches = {
            value
            for (text,) in collect_rows(df.select("text"))
            for value in re.findall(pattern, text)
        }
        return {value for value in matches if not value.isdigit() or passes_luhn(value)}

    before = extract_pii(original_df)
    after = extract_pii(pseudonymised_df)
    assert len(before) == len(after) > 50 and not before & after
    assert_same_rows(
        pseudonymise(pseudonymised_df, KEY, inverse=True).select("doc_id", "text"),
        original_df,
    )
