"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value that passes its format's validation is mapped to another valid value by a keyed Feistel permutation, with
cycle walking to stay inside the format (Black and Rogaway, 2002). Equal values get equal pseudonyms regardless of
document or formatting, distinct values stay distinct, and no lookup table is stored or shuffled.
"""

from __future__ import annotations

import hashlib
import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache, partial
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pollweave.llm.corpus import with_text_columns
from pollweave.operators.joins import unique_column_name

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(f"{name}|{name[:3]}" for name in MONTHS)
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
# Two-digit years are interpreted within this range.
TWO_DIGIT_YEAR_RANGE = range(1950, 2050)
# Countries whose IBAN is exactly this many four-character groups, so a trailing number looks like another group.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    4: "BE",
    5: "AT BA EE KZ LT LU MN XK",
    6: "AD CZ ES MD PK RO SA SE SK TN VG",
    7: "AL AZ BY CY DO GT HU LB NI PL SV",
}
# Scripts whose words can adjoin an email address without a space. A local part uses either these scripts only, or
# other scripts and their combining marks.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u9fff\uac00-\ud7ff"
_LETTER = rf"(?u:[^\W_{_UNSPACED_SCRIPT_RANGES}])"
_EMAIL_LOCAL_PART = rf"{_LETTER}(?:{_LETTER}|[_.%+\u0300-\u036f\u0900-\u0dff-]){{0,63}}|[{_UNSPACED_SCRIPT_RANGES}\u3006\u303c]{{1,64}}"
_FEISTEL_ROUNDS = 10


class KeyedPermutation:
    """A family of keyed permutations, one for each ``tweak`` and size; ``inverse`` selects the inverse permutations."""

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._inverse = inverse

    def __call__(
        self,
        tweak: str,
        value: int,
        size: int,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value``, which must itself be allowed, within the allowed integers below ``size``."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.blake2b(f"{tweak}:{size}:".encode(), key=self._key)

        def round_function(number: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%d:%d" % (number, half))
            return int.from_bytes(hasher.digest(), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_FEISTEL_ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(_FEISTEL_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < size and is_allowed(value):
                return value


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, number: str) -> str:
    new_digits = iter(number)
    return re.sub("[0-9]", lambda _: next(new_digits), text)


def _permute_digits(
    text: str,
    permute: KeyedPermutation,
    tweak: str,
    prefix_length: int,
    is_valid: Callable[[str], bool],
) -> str | None:
    """Permute the digits after the first ``prefix_length`` among valid numbers, preserving all other characters."""
    number = _extract_digits(text)
    if not is_valid(number):
        return None
    prefix = number[:prefix_length]
    width = len(number) - prefix_length
    suffix = permute(
        tweak,
        int(number[prefix_length:]),
        10**width,
        lambda value: is_valid(f"{prefix}{value:0{width}}"),
    )
    return _replace_digits(text, f"{prefix}{suffix:0{width}}")


def _pseudonymise_card(text: str, permute: KeyedPermutation) -> str | None:
    return _permute_digits(text, permute, "card", 1, passes_luhn)


def _pseudonymise_ssn(text: str, permute: KeyedPermutation) -> str | None:
    valid_ssn_pattern = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}")
    return _permute_digits(
        text,
        permute,
        "ssn",
        0,
        lambda number: bool(valid_ssn_pattern.fullmatch(number)),
    )


def _pseudonymise_iban(text: str, permute: KeyedPermutation) -> str | None:
    def mod97(iban: str) -> int:
        compact = iban.replace(" ", "")
        return (
            int(
                "".join(
                    str(int(character, 36)) for character in compact[4:] + compact[:4]
                )
            )
            % 97
        )

    def is_valid(iban: str) -> bool:
        return (
            mod97(iban) == 1
            and 2 <= int(iban[2:4]) <= 98
            and len(_extract_digits(iban)) >= 8
        )

    groups = text.split(" ")
    expected_groups = next(
        (
            count
            for count, countries in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
            if text[:2] in countries.split()
        ),
        len(groups),
    )
    if not is_valid(text) or (
        len(groups) > expected_groups and is_valid("".join(groups[:expected_groups]))
    ):
        return None
    account = _permute_digits(text, permute, "iban", 2, lambda _: True)[4:]
    return f"{text[:2]}{98 - mod97(f'{text[:2]}00{account}'):02}{account}"


def _pseudonymise_north_american_phone(
    text: str, permute: KeyedPermutation
) -> str | None:
    """Map assignable numbers to assignable ones. Others are only accepted after ``+1``, and map among themselves."""

    def is_assignable(number: str) -> bool:
        return number[-10] >= "2" and number[-7] >= "2"

    number = _extract_digits(text)
    expect_assignable = is_assignable(number) or not text.startswith("+")
    return _permute_digits(
        text,
        permute,
        "phone",
        len(number) - 10,
        lambda candidate: is_assignable(candidate) == expect_assignable,
    )


def _pseudonymise_international_phone(
    text: str, permute: KeyedPermutation
) -> str | None:
    return _permute_digits(text, permute, "international", 2, lambda _: True)


def _pseudonymise_ip_address(text: str, permute: KeyedPermutation) -> str | None:
    if max(octets := [int(part) for part in text.split(".")]) > 255:
        return None
    return ".".join(
        map(
            str,
            permute("ip", int.from_bytes(bytes(octets), "big"), 1 << 32).to_bytes(
                4, "big"
            ),
        )
    )


def _permute_date(
    permute: KeyedPermutation, year: int, month: int, day: int
) -> date | None:
    """Permute a date, preserving whether its day is after the 12th and its year is in ``TWO_DIGIT_YEAR_RANGE``.

    This keeps an unambiguous day/month order unambiguous, and lets a two-digit year still be written with two digits.
    """

    def is_same_category(number: int) -> bool:
        candidate = FIRST_DAY + timedelta(number)
        return (candidate.day > 12, candidate.year in TWO_DIGIT_YEAR_RANGE) == (
            day > 12,
            year in TWO_DIGIT_YEAR_RANGE,
        )

    try:
        day_offset = (date(year, month, day) - FIRST_DAY).days
        num_days = (LAST_DAY - FIRST_DAY).days + 1
    except ValueError:
        return None
    return (
        FIRST_DAY + timedelta(permute("date", day_offset, num_days, is_same_category))
        if 0 <= day_offset < num_days
        else None
    )


def _pseudonymise_numeric_date(text: str, permute: KeyedPermutation) -> str | None:
    separator = text.lstrip(digits)[0]
    parts = text.split(separator)
    if len(parts[0]) == 4:
        field_order = "year", "month", "day"
    elif separator == "." or int(parts[0]) > 12:
        field_order = "day", "month", "year"
    else:
        field_order = "month", "day", "year"
    fields = dict(zip(field_order, map(int, parts)))
    has_two_digit_year = max(map(len, parts)) == 2
    if has_two_digit_year:
        fields["year"] = TWO_DIGIT_YEAR_RANGE[
            (fields["year"] - TWO_DIGIT_YEAR_RANGE.start) % 100
        ]
    if (new_date := _permute_date(permute, **fields)) is None:
        return None
    formatted_parts = (
        f"{getattr(new_date, name):0{min(map(len, parts))}}" for name in field_order
    )
    return separator.join(
        part[-2:] if has_two_digit_year else part for part in formatted_parts
    )


def _pseudonymise_written_date(text: str, permute: KeyedPermutation) -> str | None:
    month_name, (day, year) = re.search("[A-Z][a-z]+", text)[0], re.findall(
        "[0-9]+[a-z]*", text
    )
    month = next(
        number
        for number, full_name in enumerate(MONTHS, start=1)
        if full_name.startswith(month_name)
    )
    if (
        new_date := _permute_date(permute, int(year), month, int(_extract_digits(day)))
    ) is None:
        return None
    ordinal_suffix = {
        1: "st",
        2: "nd",
        3: "rd",
        21: "st",
        22: "nd",
        23: "rd",
        31: "st",
    }.get(new_date.day, "th")
    replacements = {
        month_name: MONTHS[new_date.month - 1][: None if month_name in MONTHS else 3],
        day: str(new_date.day).zfill(2 if day.startswith("0") else 1)
        + ("" if day.isdigit() else ordinal_suffix),
        year: str(new_date.year),
    }
    return re.sub(r"\w+", lambda match: replacements.get(match[0], match[0]), text)


@lru_cache(maxsize=4096)
def _alphabet(character: str) -> tuple[str, int]:
    """Return the lowercase substitution alphabet for a character, and the character's index in it.

    For a non-ASCII character, this is the letters of the same Unicode category in its aligned range of 128 code points,
    which mostly belong to the same script.
    """

    def is_substitutable(letter: str) -> bool:
        has_reversible_case = (
            letter.upper() != letter
            and len(letter.upper()) == 1
            and letter.upper().lower() == letter
        )
        return unicodedata.category(letter) == category and (
            category == "Lo" or (category == "Ll" and has_reversible_case)
        )

    lowered = character.lower()
    if character.isascii():
        alphabet = digits if character.isdigit() else ascii_lowercase
    elif len(lowered) == 1 and character in (lowered, lowered.upper()):
        category = unicodedata.category(lowered)
        range_start = ord(lowered) // 128 * 128
        alphabet = "".join(
            filter(is_substitutable, map(chr, range(range_start, range_start + 128)))
        )
    else:
        alphabet = ""
    return (
        (alphabet, alphabet.index(lowered)) if lowered in alphabet else (character, 0)
    )


def _pseudonymise_email(text: str, permute: KeyedPermutation) -> str:
    """Permute the local part's letters and digits as one mixed-radix number, preserving case, punctuation and domain."""
    local_part, _, domain = text.partition("@")
    alphabets, indices = zip(*map(_alphabet, local_part))
    value = 0
    for alphabet, index in zip(reversed(alphabets), reversed(indices)):
        value = value * len(alphabet) + index
    value = permute(domain.lower(), value, math.prod(map(len, alphabets)))
    new_local_part = ""
    for alphabet, original_char in zip(alphabets, local_part):
        value, index = divmod(value, len(alphabet))
        new_local_part += (
            alphabet[index].upper() if original_char.isupper() else alphabet[index]
        )
    return f"{new_local_part}@{domain}"


# For each kind of PII: its regex, and a function that returns the pseudonym, or None if the value is invalid.
PII_FORMATS: dict[str, tuple[str, Callable[[str, KeyedPermutation], str | None]]] = {
    "email": (
        rf"(?:{_EMAIL_LOCAL_PART})@(?:(?:{_LETTER}|-){{1,63}}\.){{1,8}}(?:(?!\d){_LETTER}){{2,24}}",
        _pseudonymise_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": (
        r"[2-9]\d{3}(?:\d{12}|(?:[ -]\d{4}){3})|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "ip_address": (
        r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)",
        _pseudonymise_ip_address,
    ),
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?|\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}|\d\d?/\d\d?/\d\d",
        _pseudonymise_numeric_date,
    ),
    "written_date": (
        rf"(?:{_DAY_PATTERN}(?: of)? (?:{_MONTH_PATTERN})|(?:{_MONTH_PATTERN}) {_DAY_PATTERN}),? \d{{4}}",
        _pseudonymise_written_date,
    ),
    "social_security": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "phone": (
        r"\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymise_north_american_phone,
    ),
    "international_phone": (
        r"\+[2-9](?:[ .-]?\d){7,14}",
        _pseudonymise_international_phone,
    ),
}
_BEGINS = "(?<![A-Za-z0-9])"
_ENDS = r"(?=T\d\d:|[^A-Za-z0-9]|\Z)"
_PATTERNS_BY_KIND = {
    kind: re.compile(f"(?:{pattern}){_ENDS}", re.ASCII)
    for kind, (pattern, _) in PII_FORMATS.items()
}
_CANDIDATE_PATTERN = re.compile(
    f"{_BEGINS}(?:{'|'.join(pattern for pattern, _ in PII_FORMATS.values())}){_ENDS}",
    re.ASCII,
)


def pseudonymise_text(text: str, permute: KeyedPermutation) -> tuple[str, list[str]]:
    """Return the text with valid PII values replaced, and their kinds in order of occurrence."""
    parts, kinds, last_end, position = [], [], 0, 0
    while match := _CANDIDATE_PATTERN.search(text, position):
        position = match.start() + 1
        for kind, value in _iter_candidate_matches(text, match.start()):
            if pseudonym := PII_FORMATS[kind][1](value, permute):
                parts += text[last_end : match.start()], pseudonym
                kinds.append(kind)
                last_end = position = match.start() + len(value)
                break
    return "".join(parts) + text[last_end:], kinds


def _iter_candidate_matches(text: str, start: int) -> Iterator[tuple[str, str]]:
    """Yield each kind's matches at ``start``, longest first; a greedy match may include unrelated trailing text."""
    for kind, pattern in _PATTERNS_BY_KIND.items():
        if match := pattern.match(text, start):
            yield kind, match[0]
            prefixes = (
                match[0][: separator.start()]
                for separator in reversed(list(re.finditer("[ .-]", match[0])))
            )
            yield from ((kind, value) for value in prefixes if pattern.fullmatch(value))


def pseudonymise(documents: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """Replace valid ``PII_FORMATS`` values throughout each ``text``; with ``inverse``, restore the originals.

    Adds or replaces ``n_pseudonyms`` and ``kinds``. Every row is kept, and a null or empty text is left unchanged.
    Values round-trip exactly, but leading zeros in dates and IP addresses and month abbreviations may not. An ambiguous
    date such as 03/04/2020 is parsed month first. Anyone with the key can reverse the pseudonyms, so store it separately
    from the data. Empty input returns no rows.
    """
    permute = KeyedPermutation(key, inverse)
    temp_column = unique_column_name("rewritten", documents)
    schema = f"{temp_column} string, n_pseudonyms int, kinds array<string>"
    pseudonymised = with_text_columns(
        documents, partial(_pseudonymise_batch, permute, temp_column), schema
    )
    return pseudonymised.withColumn("text", coalesce(temp_column, "text")).drop(
        temp_column
    )


def _pseudonymise_batch(
    permute: KeyedPermutation, name: str, texts: pa.Array
) -> pa.StructArray:
    """Pseudonymise a batch, returning null for unchanged texts so that they are not sent back to the JVM."""
    rows = [(None, 0, [])] * len(texts)
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text, kinds = pseudonymise_text(texts[row_index].as_py(), permute)
        if kinds:
            rows[row_index] = text, len(kinds), kinds
    return pa.array(
        rows,
        pa.struct(
            {
                name: pa.string(),
                "n_pseudonyms": pa.int32(),
                "kinds": pa.list_(pa.string()),
            }
        ),
    )
