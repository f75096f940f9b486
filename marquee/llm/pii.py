"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that passes its format's validation is encoded as an array of mixed-radix digits, such that
every array with those radices decodes to a valid value. A keyed Feistel network permutes the
arrays. The mapping is therefore deterministic across documents, collision-free, and reversible
with the key.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    forall,
    format_string,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from marquee.llm.frames import with_struct_fields

FEISTEL_ROUNDS = 10

# The product of these radices is exactly the number of days in the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. Patterns of different formats must not overlap."""

    kind: str
    pattern: str
    # Parses a value into an array of (value, radix) digit structs, or null if it is invalid.
    read: Callable[[Column], Column]
    # Takes the original value and new digits, and renders the digits in the original's format.
    write: Callable[[Column, Column], Column]


def pseudonymize(
    docs: DataFrame, key: str, text_col: str = "text", undo: bool = False
) -> DataFrame:
    """Replace PII in the full text with pseudonyms and add `pii_kinds`, the kind of each match.

    Covers email addresses, payment cards (Luhn), IBANs (mod 97), US social security numbers, North
    American and international phone numbers, IPv4 addresses and dates from 1900 to 2099. Each
    pseudonym is valid and preserves the original's length and punctuation. Matches that fail
    validation are left unchanged. With `undo`, the same key restores the originals. A digest of the
    key appears in the query plan, so treat the event logs as being as sensitive as the key.

    Null text stays null and has no matches. Rows are processed independently, with no deduplication
    or shuffle. An existing `pii_kinds` column is overwritten; all other columns pass through.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()[:32]
    combined_pattern = "|".join(fmt.pattern for fmt in PII_FORMATS)
    pattern = rf"(?<![A-Za-z0-9])(?:{combined_pattern})(?![A-Za-z0-9])"
    text = col(text_col)
    matches = when(text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0))
    replacements = transform(
        coalesce(matches, array()),
        lambda value: _pseudonymize_value(value, key_digest, undo),
    )

    def build_result(replacements: Column) -> Column:
        rewritten = _interleave(split(text, pattern), replacements["text"])
        return struct(
            when(size(replacements) > 0, rewritten).otherwise(text).alias(text_col),
            array_compact(replacements["kind"]).alias("pii_kinds"),
        )

    return with_struct_fields(docs, _bind_once(replacements, build_result))


def feistel_permute(digits: Column, secret: Column, undo: bool = False) -> Column:
    """Apply a keyed permutation to an array of (value, radix) digits and return the new values.

    The even and odd indices form the two halves of the Feistel network. Each round adds a keyed
    hash of one half to the other, modulo each radix. `undo` subtracts the hashes in reverse order.
    """

    def apply_round(values: Column, round_num: Column) -> Column:
        def shift_digit(seed: Column, value: Column, index: Column) -> Column:
            digest = sha2(concat_ws(":", seed, index), 256)
            offset = conv(substring(digest, 1, 14), 16, 10).cast("bigint")
            shifted = pmod(
                value - offset if undo else value + offset, digits[index]["radix"]
            )
            return when((index + round_num) % 2 == 0, shifted.cast("int")).otherwise(
                value
            )

        fixed_half = F.filter(
            values, lambda _, index: (index + round_num) % 2 == 1
        ).cast("array<string>")
        return _bind_once(
            concat_ws(":", secret, size(values), round_num, fixed_half),
            lambda seed: transform(
                values, lambda value, index: shift_digit(seed, value, index)
            ),
        )

    rounds = sequence(lit(1), lit(FEISTEL_ROUNDS))
    return aggregate(reverse(rounds) if undo else rounds, digits["value"], apply_round)


def _pseudonymize_value(value: Column, key_digest: str, undo: bool) -> Column:
    """Return a match's kind and pseudonym, or a null kind and the original value if invalid."""

    def try_format(fmt: PiiFormat) -> Column:
        def permute(digits: Column) -> Column:
            is_valid = forall(
                digits, lambda digit: digit["value"].between(0, digit["radix"] - 1)
            )
            permuted = feistel_permute(digits, lit(f"{key_digest}:{fmt.kind}"), undo)
            pseudonym = _bind_once(permuted, lambda values: fmt.write(value, values))
            return when(
                is_valid, struct(lit(fmt.kind).alias("kind"), pseudonym.alias("text"))
            )

        return when(
            value.rlike(f"^(?:{fmt.pattern})$"), _bind_once(fmt.read(value), permute)
        )

    unchanged = struct(lit(None).cast("string").alias("kind"), value.alias("text"))
    return coalesce(*map(try_format, PII_FORMATS), unchanged)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _make_digit(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _extract_decimal_digits(value: Column, skip: int, leave: int = 0) -> Column:
    """Return a value's decimal digits, excluding the first `skip` and the last `leave`."""
    all_digits = _extract_integers(value)
    inner_digits = F.slice(all_digits, skip + 1, size(all_digits) - skip - leave)
    return transform(inner_digits, lambda digit: _make_digit(digit, 10))


def _replace_last_digits(value: Column, digits: Column) -> Column:
    original_digits = _extract_integers(value)
    prefix = F.slice(original_digits, 1, size(original_digits) - size(digits))
    return _interleave(split(value, r"\d"), concat(prefix, digits))


def _luhn_remainder(value: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return when((index % 2 == 1) & (digit < 9), digit * 2 % 9).otherwise(digit)

    weighted = transform(reverse(_extract_integers(value)), apply_weight)
    return aggregate(weighted, lit(0), lambda acc, digit: acc + digit) % 10


def _parse_card(value: Column) -> Column:
    return when(
        _luhn_remainder(value) == 0, _extract_decimal_digits(value, skip=1, leave=1)
    )


def _format_card(value: Column, digits: Column) -> Column:
    return _bind_once(
        _replace_last_digits(value, array_append(digits, 0)),
        lambda card: _replace_last_digits(
            card, array((10 - _luhn_remainder(card)) % 10)
        ),
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return aggregate(
        regexp_extract_all(rotated, lit(r"\S"), 0), lit(0), update_remainder
    )


def _with_iban_check_digits(value: Column) -> Column:
    check_digits = 98 - _iban_remainder(overlay(value, lit("00"), 3))
    return overlay(value, format_string("%02d", check_digits), 3)


def _parse_iban(value: Column) -> Column:
    digits = _extract_decimal_digits(value, skip=2)
    return when((_with_iban_check_digits(value) == value) & (size(digits) > 1), digits)


def _format_iban(value: Column, digits: Column) -> Column:
    return _bind_once(_replace_last_digits(value, digits), _with_iban_check_digits)


def _parse_ssn(value: Column) -> Column:
    """Parse an SSN. It is invalid if any part is zero, or if the area is 666 or above 899."""
    area, group, serial = (_extract_integers(value, r"\d+")[part] for part in range(3))
    area = when(area < 666, area - 1).when(area > 666, area - 2)
    return array(
        _make_digit(area, 898),
        _make_digit(group - 1, 99),
        _make_digit(serial - 1, 9999),
    )


def _format_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + when(digits[0] < 665, 1).otherwise(2)
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _extract_phone_digits(value: Column) -> Column:
    """Return the last ten digits, each with the lower bound and size of its range.

    North American area codes and exchanges start with 2-9, so a leading 0 or 1 has its own range.
    """

    def with_range(digit: Column, index: Column) -> Column:
        is_leading = index.isin(0, 3)
        lower_bound = when(is_leading & (digit >= 2), 2).otherwise(0)
        radix = when(is_leading & (digit < 2), 2).otherwise(10 - lower_bound)
        return struct(
            digit.alias("digit"), lower_bound.alias("lowest"), radix.alias("radix")
        )

    return transform(F.slice(_extract_integers(value), -10, 10), with_range)


def _parse_phone(value: Column) -> Column:
    """Parse a phone number. Unassignable numbers are accepted only with a '+' or parentheses."""
    phone_digits = _extract_phone_digits(value)
    digits = transform(
        phone_digits, lambda d: _make_digit(d["digit"] - d["lowest"], d["radix"])
    )
    return when(value.rlike("[+(]") | ~array_contains(phone_digits["radix"], 2), digits)


def _format_phone(value: Column, digits: Column) -> Column:
    new_digits = zip_with(
        _extract_phone_digits(value), digits, lambda old, digit: old["lowest"] + digit
    )
    return _replace_last_digits(value, new_digits)


def _select_by_octet_length(octet: Column, choices: Sequence[int]) -> Column:
    return lit(list(choices))[length(octet) - 1]


def _parse_ipv4(value: Column) -> Column:
    """Encode each octet within the range that preserves its length: 0-9, 10-99 or 100-255."""

    def parse_octet(octet: Column) -> Column:
        lower_bound = _select_by_octet_length(octet, (0, 10, 100))
        radix = _select_by_octet_length(octet, (10, 90, 156))
        return _make_digit(octet.cast("int") - lower_bound, radix)

    return transform(split(value, r"\."), parse_octet)


def _format_ipv4(value: Column, digits: Column) -> Column:
    octets = zip_with(
        split(value, r"\."),
        digits,
        lambda octet, digit: digit + _select_by_octet_length(octet, (0, 10, 100)),
    )
    return array_join(octets.cast("array<string>"), ".")


def _make_date_format(pattern: str, date_format: str) -> PiiFormat:
    high_radix, low_radix = _DAY_RADICES

    def parse_date(value: Column) -> Column:
        day_offset = datediff(try_to_date(value, date_format), lit(_FIRST_DAY))
        return array(
            _make_digit(floor(day_offset / low_radix), high_radix),
            _make_digit(day_offset % low_radix, low_radix),
        )

    def format_date(_: Column, digits: Column) -> Column:
        return F.date_format(
            date_add(lit(_FIRST_DAY), digits[0] * low_radix + digits[1]), date_format
        )

    return PiiFormat("date", pattern, parse_date, format_date)


# Matches the alphanumeric characters of an email address, excluding its top-level domain.
_EMAIL_CHAR_PATTERN = r"[A-Za-z0-9](?=.*\.)"


def _char_class_base(char: Column) -> Column:
    return when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))


def _parse_email(value: Column) -> Column:
    def parse_char(char: Column) -> Column:
        radix = when(char >= "A", 26).otherwise(10)
        return _make_digit(F.ascii(char) - _char_class_base(char), radix)

    return transform(regexp_extract_all(value, lit(_EMAIL_CHAR_PATTERN), 0), parse_char)


def _format_email(value: Column, digits: Column) -> Column:
    chars = regexp_extract_all(value, lit(_EMAIL_CHAR_PATTERN), 0)
    new_chars = zip_with(
        chars, digits, lambda old, digit: F.char(_char_class_base(old) + digit)
    )
    return _interleave(split(value, _EMAIL_CHAR_PATTERN), new_chars)


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _parse_email,
        _format_email,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _parse_card,
        _format_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _parse_iban,
        _format_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _parse_ssn, _format_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _parse_phone,
        _format_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ .-]?\d){7,14}",
        lambda value: _extract_decimal_digits(value, skip=2),
        _replace_last_digits,
    ),
    PiiFormat(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _parse_ipv4, _format_ipv4
    ),
    *[
        _make_date_format(pattern, date_format)
        for pattern, date_format in _DATE_FORMATS.items()
    ],
)
