"""PII formats: detection patterns, validators and format-preserving pseudonymisation functions."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from staymart.llm.feistel import FeistelCipher, bind_once, split_chars

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
# The product of these radices is the number of days from FIRST_DAY to LAST_DAY, inclusive.
_DAY_RADICES = (17, 4297)
# Each cycle-walking step terminates with probability >= 39%, so this limit is never hit in practice.
_MAX_CYCLE_WALK_STEPS = 128

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+À-ɏ-]"
_HEXTET = "[0-9A-Fa-f]{1,4}"
# A match must not be part of a word or of a longer number separated by dots or dashes.
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = r"(?!\w|[.-]\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type. Matches of the Java regex `pattern` are pseudonymised if they pass `is_valid`."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _split_numbers(text: Column) -> Column:
    return F.split(text, "[./-]").cast("array<int>")


def _restore_separators(
    original: Column, symbols: Column, symbol_pattern: str = r"\d"
) -> Column:
    """Interleave `symbols` with the separators from `original`."""
    separators = F.split(original, symbol_pattern, -1)
    parts = F.zip_with(
        separators, split_chars(symbols), lambda sep, char: F.concat_ws("", sep, char)
    )
    return F.array_join(parts, "")


def _find_alphabet(char: Column, *alphabets: str) -> Column:
    """Return the first alphabet containing `char`, falling back to the character itself."""
    matches = [
        F.when(F.lit(alphabet).contains(char), alphabet) for alphabet in alphabets
    ]
    return F.coalesce(*matches, char)


def _permute_preserving_case(
    text: Column, cipher: FeistelCipher, letters: str
) -> Column:
    """Permute digits and `letters` case-insensitively, then restore the case at each position."""
    permuted = cipher.permute_text(
        F.lower(text), lambda c, _: _find_alphabet(c, string.digits, letters)
    )
    cased_chars = F.zip_with(
        split_chars(text),
        split_chars(permuted),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return F.array_join(cased_chars, "")


def _pseudonymise_email(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an email, preserving punctuation, accented letters and the top-level domain."""
    without_tld = F.regexp_replace(text, r"\.[^.]*$", "")
    permuted = _permute_preserving_case(without_tld, cipher, string.ascii_lowercase)
    return F.concat_ws(".", permuted, F.substring_index(text, ".", -1))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    values = F.transform(
        split_chars(F.reverse(digits)).cast("array<int>"), weight_digit
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10


def _pseudonymise_card(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving the leading network digit and recomputing the check digit."""
    digits = _extract_digits(text)
    middle_digits = F.substring(digits, 2, F.length(digits) - 2)
    permuted = cipher.permute_text(middle_digits, lambda _, __: F.lit(string.digits))

    def add_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), 10)
        return F.concat(payload, check_digit.cast("string"))

    return _restore_separators(
        text, bind_once(F.concat(F.left(digits, F.lit(1)), permuted), add_check_digit)
    )


def _iban_remainder(head: Column, account: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    return F.aggregate(split_chars(F.concat(account, head)), F.lit(0), update_remainder)


def _iban_account(text: Column) -> Column:
    return F.regexp_replace(text, "^.{4}| ", "")


def _is_iban(text: Column) -> Column:
    account = _iban_account(text)
    return (F.length(account) >= 11) & (
        _iban_remainder(F.left(text, F.lit(4)), account) == 1
    )


def _pseudonymise_iban(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = F.left(text, F.lit(2))
    permuted = cipher.permute_text(
        _iban_account(text),
        lambda c, _: _find_alphabet(c, string.digits, string.ascii_uppercase),
    )

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00")), account)
        return F.format_string("%s%02d%s", country, check_digits, account)

    return _restore_separators(text, bind_once(permuted, build_iban), r"\w")


def _pseudonymise_phone(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number, preserving the dialling prefix.

    Area and exchange codes start with 0 or 1 only if the originals did.
    """
    digits = _extract_digits(text)
    intl_prefix_length = F.when(text.rlike(r"^\+[17]"), 1).when(text.startswith("+"), 2)
    prefix_length = intl_prefix_length.otherwise(F.length(digits) - 10)

    def get_alphabet(digit: Column, index: Column) -> Column:
        leading_alphabet = _find_alphabet(digit, string.digits[:2], string.digits[2:])
        return F.when(index.isin(0, 3), leading_alphabet).otherwise(string.digits)

    permuted = cipher.permute_text(F.substr(digits, prefix_length + 1), get_alphabet)
    return _restore_separators(text, F.concat(F.left(digits, prefix_length), permuted))


def _is_ssn(text: Column) -> Column:
    return ~text.rlike("^(000|666|9)|-00-|-0000")


def _pseudonymise_ssn(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (_split_numbers(text)[i] for i in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return bind_once(cipher.permute(symbols, F.lit([898, 99, 9999])), format_ssn)


def _is_ipv4(text: Column) -> Column:
    return (F.array_max(_split_numbers(text)) <= 255) & ~text.rlike(r"\b0\d")


def _pseudonymise_ipv4(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = _split_numbers(text)
    offsets = F.transform(
        octets, lambda n: F.when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets, lambda n: F.when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    permuted = cipher.permute(
        F.zip_with(octets, offsets, lambda n, offset: n - offset), radices
    )
    return F.array_join(
        F.zip_with(permuted, offsets, lambda n, offset: (n + offset).cast("string")),
        ".",
    )


def _is_ipv6(text: Column) -> Column:
    return text.rlike(r"\d") & (F.regexp_count(text, F.lit(":")) <= 7)


def _is_month_first(text: Column) -> Column:
    return text.contains("/") & (_split_numbers(text)[0] <= 12)


def _parse_date(text: Column) -> Column:
    """Parse year-month-day or day-month-year; slash-separated dates are month-first where possible."""
    a, b, c = (_split_numbers(text)[i] for i in range(3))
    parts = F.when(a > 99, F.array(a, b, c)).when(
        _is_month_first(text), F.array(c, a, b)
    )
    iso_parts = parts.otherwise(F.array(c, b, a)).cast("array<string>")
    return F.array_join(iso_parts, "-").try_cast("date")


def _permute_date(day: Column, cipher: FeistelCipher) -> Column:
    day_offset = F.datediff(day, F.lit(FIRST_DAY))
    radix = _DAY_RADICES[1]
    symbols = F.array(F.floor(day_offset / radix), day_offset % radix)
    permuted = cipher.permute(symbols, F.lit(list(_DAY_RADICES)))
    return F.date_add(
        F.lit(FIRST_DAY),
        bind_once(permuted, lambda n: (n[0] * radix + n[1]).cast("int")),
    )


def _cycle_walk_date(day: Column, cipher: FeistelCipher) -> Column:
    """Permute a date until its day of month is in the same range as the input's (1-12 or 13-31).

    Cycle walking (Black and Rogaway 2002) is itself a permutation. It prevents a date with an
    unambiguous day/month order from mapping to an ambiguous one.
    """

    def step(current: Column, iteration: Column) -> Column:
        is_done = (iteration > 1) & ((F.day(current) > 12) == (F.day(day) > 12))
        return F.when(is_done, current).otherwise(_permute_date(current, cipher))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)), day, step)


def _pseudonymise_date(text: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date within 1900-2099, preserving its format and parsed field order."""
    new_date = bind_once(_parse_date(text), lambda day: _cycle_walk_date(day, cipher))
    date_format = (
        F.when(_split_numbers(text)[0] > 99, "%1$d%2$02d%3$02d")
        .when(_is_month_first(text), "%2$02d%3$02d%1$d")
        .otherwise("%3$02d%2$02d%1$d")
    )
    formatted = bind_once(
        new_date,
        lambda day: F.printf(date_format, F.year(day), F.month(day), F.day(day)),
    )
    return _restore_separators(text, formatted)


def _build_number_pattern(*patterns: str, end: str = _NUMBER_END) -> str:
    return f"{_NUMBER_START}(?:{'|'.join(patterns)}){end}"


# If two patterns match at the same position, the one listed first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++@(?:[A-Za-z0-9-]{{1,63}}\.){{1,16}}[A-Za-z]{{2,24}}",
        lambda text: F.length(text) <= 254,
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        _build_number_pattern(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?(?<=\d))"
        ),
        _is_iban,
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        _build_number_pattern(
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        ),
        lambda text: _luhn_remainder(_extract_digits(text)) == 0,
        _pseudonymise_card,
    ),
    PiiFormat(
        "social_security",
        _build_number_pattern(r"\d{3}-\d\d-\d{4}"),
        _is_ssn,
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "date",
        _build_number_pattern(
            r"\d{4}(?:-\d\d-|/\d\d/)\d\d",
            r"\d\d(?:\.\d\d\.|/\d\d/|-\d\d-)\d{4}",
            end=rf"(?:(?=T\d)|{_NUMBER_END})",
        ),
        lambda text: _parse_date(text).between(FIRST_DAY, LAST_DAY),
        _pseudonymise_date,
    ),
    PiiFormat(
        "ipv4",
        _build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _is_ipv4,
        _pseudonymise_ipv4,
    ),
    PiiFormat(
        "ipv6",
        _build_number_pattern(
            f"{_HEXTET}(?::{_HEXTET}){{7}}",
            f"(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
        ),
        _is_ipv6,
        lambda text, cipher: _permute_preserving_case(text, cipher, "abcdef"),
    ),
    PiiFormat(
        "phone",
        _build_number_pattern(
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+[1-9](?:[ .-]?\(?\d\)?){7,14}(?<=\d)",
        ),
        lambda text: ~text.startswith("+1") | (F.length(_extract_digits(text)) == 11),
        _pseudonymise_phone,
    ),
)
