"""Tests that pseudonyms are format-preserving, valid, consistent and reversible with the key.

All addresses, numbers and keys here are synthetic test data or published examples.
"""

import hashlib
import ipaddress
import re
import struct
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staymart.llm import jobs
from staymart.llm.feistel import STEPS, FeistelCipher
from staymart.llm.pseudonyms import SECRET_CONF_KEY, pseudonymise, get_session_key
from staymart.session import settings
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import make_edge_case_documents, read_sample_documents, table

SECRET_KEY = "key for tests"


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def passes_luhn(text):
    values = [
        int(digit) * (1 + n % 2)
        for n, digit in enumerate(reversed(extract_digits(text)))
    ]
    return sum(sum(divmod(value, 10)) for value in values) % 10 == 0


def passes_mod_97(text):
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


VALID_PII_CASES = [
    ("Ann.Lee42@mail.example.com", "email", lambda text: text.endswith(".com")),
    ("ann.lee42@MAIL.example.com", "email", lambda text: text.endswith(".com")),
    ("4111111111111111", "card", passes_luhn),
    ("4111 1111 1111 1111", "card", passes_luhn),
    ("3782-822463-10005", "card", passes_luhn),
    ("GB82 WEST 1234 5698 7654 32", "iban", passes_mod_97),
    ("DE89370400440532013000", "iban", passes_mod_97),
    (
        "+1 (415) 555-0123",
        "phone",
        lambda text: re.match(r"\+1 \([2-9]..\) [2-9]", text),
    ),
    ("415.555.0123", "phone", lambda text: text[0] > "1"),
    ("+44 20 7946 0958", "phone", lambda text: text.startswith("+44")),
    ("078-05-1120", "social_security", lambda text: "001" <= text < "900"),
    ("203.0.113.77", "ipv4", ipaddress.ip_address),
    ("2001:db8::8a2e:370:7334", "ipv6", ipaddress.ip_address),
    ("1984-02-29", "date", date.fromisoformat),
    ("29.02.1984", "date", lambda text: datetime.strptime(text, "%d.%m.%Y")),
    ("02/29/1984", "date", lambda text: datetime.strptime(text, "%m/%d/%Y")),
]
INVALID_PII = (
    "4111111111111112 GB83WEST12345698765432 666-05-1120 256.1.1.1 1.2.3.4.5 01.2.3.4 1983-02-29 "
    "1492-10-12 version 2.0. 12:30:45 x4111111111111111 a@b 1700000000000 +1 234 5678 dead::beef"
)


def replaced(spark, texts, key=SECRET_KEY):
    result_df = pseudonymise(
        table(spark, list(enumerate(texts))), key, kinds_col="kinds"
    )
    return [(row.text, row.kinds) for row in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [value for value, _, _ in VALID_PII_CASES]
    return dict(zip(values, replaced(spark, values)))


@pytest.mark.parametrize("value, kind, is_valid", VALID_PII_CASES)
def test_pseudonym_is_different_valid_value_with_same_format(
    pseudonyms, value, kind, is_valid
):
    text, kinds = pseudonyms[value]
    assert (
        text != value
        and shape(text) == shape(value)
        and kinds == [kind]
        and is_valid(text)
    )


def test_pseudonyms_are_consistent_across_formatting_and_case(pseudonyms):
    mapping = {value: text for value, (text, _) in pseudonyms.items()}
    assert (
        mapping["Ann.Lee42@mail.example.com"].lower()
        == mapping["ann.lee42@MAIL.example.com"].lower()
    )
    assert extract_digits(mapping["4111 1111 1111 1111"]) == mapping["4111111111111111"]
    assert extract_digits(mapping["+1 (415) 555-0123"])[1:] == extract_digits(
        mapping["415.555.0123"]
    )
    day = date.fromisoformat(mapping["1984-02-29"])
    assert (mapping["29.02.1984"], mapping["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_slash_separated_dates_preserve_day_month_order(spark):
    def format_date_variants(day):
        unambiguous = f"{day:%d/%m/%Y}" if day.day > 12 else ""
        return f"{day} {day:%m/%d/%Y} {unambiguous}"

    days = [date(1999, 6, 1) + timedelta(n) for n in range(400)]
    actual = [text for text, _ in replaced(spark, map(format_date_variants, days))]
    new_days = [date.fromisoformat(text[:10]) for text in actual]
    assert actual == list(map(format_date_variants, new_days))
    assert len(set(new_days)) == len(days) and len({day.year for day in new_days}) > 100


def test_replaces_adjacent_values_and_preserves_invalid_values(spark, pseudonyms):
    def build_texts(values):
        return [
            f"🙂 {separator.join(values)}. {INVALID_PII}"
            for separator in (" ", ", é ", "\n", "!! | ")
        ]

    actual = [text for text, _ in replaced(spark, build_texts(pseudonyms))]
    assert actual == build_texts([text for text, _ in pseudonyms.values()])


def test_different_key_produces_different_pseudonyms(spark, pseudonyms):
    with settings(spark, {SECRET_CONF_KEY: "another key for tests"}):
        other_pseudonyms = replaced(spark, list(pseudonyms), get_session_key(spark))
    assert all(
        baseline != other
        for baseline, other in zip(pseudonyms.values(), other_pseudonyms)
    )


def test_feistel_cipher_permutes_entire_domain(spark):
    symbols = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)
    )
    permuted = FeistelCipher(F.lit(SECRET_KEY), "test").permute(
        symbols, F.lit([7, 10, 26])
    )
    pairs = rows(spark.range(7 * 10 * 26).select(symbols, permuted))
    assert sorted(new for _, new in pairs) == sorted(old for old, _ in pairs)
    assert sum(old == new for old, new in pairs) < 10


def test_card_pseudonym_is_reversible_with_key(pseudonyms):
    state = [int(digit) for digit in pseudonyms["4111111111111111"][0][1:-1]]
    key = hashlib.sha256(SECRET_KEY.encode()).hexdigest()
    for step in range(STEPS, 0, -1):
        round_input = f"{key}|card|{step}|{[10] * 14}|{state[1 - step % 2 :: 2]}"
        seed = xxh64_intdigest(
            hashlib.sha256(round_input.encode()).hexdigest().encode(), 42
        )
        for position in range(step % 2, 14, 2):
            offset = xxh64_intdigest(struct.pack("<i", position), seed) >> 2
            state[position] = (state[position] - offset) % 10
    assert state == [1] * 14


def test_job_replaces_only_pii_without_python_udfs_or_shuffles(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    result_df = jobs.pseudonymised_documents(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    replacements = set()
    for doc_id, text in read_sample_documents(sample_dir):
        pseudonymised = rows_by_id[doc_id].text
        assert pii_pattern.split(pseudonymised) == pii_pattern.split(text) and len(
            pseudonymised
        ) == len(text)
        pairs = list(zip(pii_pattern.findall(text), pii_pattern.findall(pseudonymised)))
        assert all((a == b) == (a.isdigit() and not passes_luhn(a)) for a, b in pairs)
        assert rows_by_id[doc_id].n_replaced == sum(a != b for a, b in pairs)
        replacements.update((a, b) for a, b in pairs if a != b)
    originals, pseudonymised = map(set, zip(*replacements))
    assert (
        len(originals) == len(pseudonymised) == len(replacements) > 20
        and not originals & pseudonymised
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text(
    spark, pseudonyms
):
    filler = "a.b-" * 50_000 + "1" * 50_000 + "@ "
    df = table(spark, make_edge_case_documents() + [(1, filler + "203.0.113.77")])
    expected_df = table(
        spark,
        make_edge_case_documents() + [(1, filler + pseudonyms["203.0.113.77"][0])],
    )
    assert_same_rows(rows(pseudonymise(df, SECRET_KEY)), rows(expected_df))
    assert not pseudonymise(table(spark, []), SECRET_KEY).collect()
