"""Format-preserving pseudonymization of PII using only Spark SQL functions.

Each value that passes format validation is parsed into a list of mixed-radix digits. A keyed Feistel network
encrypts the list (FFX with characterwise addition; Bellare, Rogaway and Spies, 2010), and the result is rendered
in the original format. Pseudonyms are therefore valid and length-preserving, consistent across documents
without a lookup table, and reversible by anyone who has the key.
"""

from collections.abc import Callable
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.frames import let

Cipher = Callable[[Column, Column], Column]

_FEISTEL_ROUNDS = 10
# The years 1900 to 2099 have 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy")
# Minimum value and number of possible values for IPv4 octets of one, two and three digits.
_OCTET_FLOORS = (0, 10, 100)
_OCTET_RADICES = (10, 90, 156)
# Social security numbers have an area from 1 to 899 but not 666, a group from 1 to 99 and a serial from 1 to 9999.
_SSN_RADICES = (898, 99, 9999)
_UNISSUED_AREA = 666
_NATIONAL_PHONE_DIGITS = 10


class PiiFormat(NamedTuple):
    """The regex and rewrite function for one type of PII. ``rewrite`` returns null for invalid values."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]


def pseudonymize(docs: DataFrame, key: str, restore: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text``, or reverse it if ``restore`` is set, and record the replaced ``spans``.

    Supports email local parts, IBANs, payment cards, IPv4 addresses, social security numbers, dates from 1900
    to 2099 and phone numbers. Matches that fail checksum or range validation are unchanged. Each span has a
    ``kind``, and a zero-based ``start`` and a ``length`` in characters. Null and empty texts are unchanged and have
    no spans. Rows are processed independently. An existing ``spans`` column is overwritten; others are preserved.

    The key is embedded in the query as a literal, so query plans and event logs containing it must be kept secret.
    """
    if not key:
        raise ValueError("The key is empty")
    # A match must not start or end inside a word or a longer number.
    pattern = rf"(?<![\w+])(?<!\d[./-])(?:{'|'.join(fmt.pattern for fmt in _PII_FORMATS)})(?!\w|[./-]\d)"

    def rewrite_match(value: Column) -> Column:
        cases = F
        for kind, regex, rewriter in _PII_FORMATS:
            cipher = partial(
                _feistel_permute, F.sha2(F.lit(f"{kind}:{key}"), 256), restore
            )
            result = F.struct(
                F.lit(kind).alias("kind"),
                rewriter(value, cipher).alias("new"),
                value.alias("old"),
            )
            cases = cases.when(value.rlike(f"^(?:{regex})$"), result)
        return cases

    def replace_matches(matches: Column) -> Column:
        segments = F.when(F.size(matches) > 0, F.split("text", pattern, -1)).otherwise(
            F.array("text")
        )
        return let(segments, lambda segments: _splice_replacements(segments, matches))

    matches = F.transform(
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(pattern), 0),
        rewrite_match,
    )
    # The inline generator evaluates its input once, regardless of how many fields are selected downstream.
    rewritten = docs.drop("spans").select(
        F.struct("*").alias("row"), F.inline(F.array(let(matches, replace_matches)))
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return rewritten.select(
        F.col("row").withField("text", text).alias("row"), "spans"
    ).select("row.*", "spans")


def _splice_replacements(segments: Column, matches: Column) -> Column:
    """Build the new ``text`` and its ``spans`` by interleaving unmatched text segments with rewritten matches."""

    def build_span(end: Column, value: Column) -> Column:
        length = F.length(value["new"])
        return F.struct(
            value["kind"].alias("kind"),
            (end - length).alias("start"),
            length.alias("length"),
        )

    def join_parts(parts: Column) -> Column:
        spans = F.zip_with(
            let(F.transform(parts, lambda part: F.length(part)), _prefix_sums),
            matches,
            build_span,
        )
        replaced_spans = F.filter(spans, lambda span: span["length"].isNotNull())
        return F.struct(
            F.array_join(parts, "").alias("text"), replaced_spans.alias("spans")
        )

    parts = F.zip_with(
        segments,
        matches,
        lambda text, value: F.concat_ws("", text, F.nvl(value["new"], value["old"])),
    )
    return let(parts, join_parts)


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array with a Hillis-Steele scan.

    Appending one sum at a time would copy all previous sums on every append.
    """

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda total, i: total + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    strides = F.filter(
        _array_literal(tuple(1 << bit for bit in range(31))),
        lambda stride: stride < F.size(numbers),
    )
    return F.aggregate(strides, numbers.cast("array<int>"), scan_step)


def _feistel_permute(
    key: Column, restore: bool, numbers: Column, radices: Column
) -> Column:
    """Encrypt an array of at least two numbers, each below its radix, or decrypt it if ``restore`` is set.

    The even and odd indices form the two Feistel halves.
    """
    steps = (
        F.sequence(F.lit(_FEISTEL_ROUNDS), F.lit(1))
        if restore
        else F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))
    )

    def run_round(radices: Column, state: Column, step: Column) -> Column:
        def shift_digit(seed: Column, number: Column, i: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws(":", key, seed, i), 256), 1, 15), 16, 10
            ).cast("long")
            shifted = F.pmod(
                number - shift if restore else number + shift, radices[i]
            ).cast("int")
            return F.when((i + step) % 2 == 0, shifted).otherwise(number)

        other_half = F.filter(state, lambda _, i: (i + step) % 2 == 1).cast(
            "array<string>"
        )
        seed = F.concat_ws(",", step, radices.cast("array<string>"), other_half)
        return let(
            seed,
            lambda seed: F.transform(
                state, lambda number, i: shift_digit(seed, number, i)
            ),
        )

    initial = numbers.cast("array<int>")
    return let(
        radices,
        lambda radices: F.aggregate(
            steps, initial, lambda state, step: run_round(radices, state, step)
        ),
    )


def _split_characters(value: Column) -> Column:
    return F.split(value, "")


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _array_literal(values: tuple[int, ...]) -> Column:
    return F.lit(list(values))


def _permute_digits(cipher: Cipher, numbers: Column) -> Column:
    return cipher(numbers, F.array_repeat(F.lit(10), F.size(numbers)))


def _replace_digits(value: Column, numbers: Column) -> Column:
    """Replace the digits of ``value`` with ``numbers`` in order, preserving all other characters."""
    return F.array_join(
        F.zip_with(
            F.split(value, r"\d", -1), numbers, lambda sep, n: F.concat_ws("", sep, n)
        ),
        "",
    )


def _rewrite_card(value: Column, cipher: Cipher) -> Column:
    """Rewrite a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        weighted = F.transform(
            F.reverse(payload),
            lambda n, i: F.when(i % 2 == 1, n).when(n < 5, 2 * n).otherwise(2 * n - 9),
        )
        return F.array_append(
            payload,
            F.pmod(F.aggregate(weighted, F.lit(0), lambda acc, n: acc - n), F.lit(10)),
        )

    def rewrite(numbers: Column) -> Column:
        payload = F.concat(
            F.slice(numbers, 1, 1),
            _permute_digits(cipher, F.slice(numbers, 2, F.size(numbers) - 2)),
        )
        is_valid = with_check_digit(F.slice(numbers, 1, F.size(numbers) - 1)) == numbers
        return F.when(is_valid, _replace_digits(value, let(payload, with_check_digit)))

    return let(_extract_numbers(value), rewrite)


def _rewrite_iban(value: Column, cipher: Cipher) -> Column:
    """Rewrite an IBAN, preserving its country code and letters and recomputing the check digits (ISO 7064, mod 97)."""
    country = F.left(value, F.lit(2))
    account = F.substr(value, F.lit(5))

    def with_check_digits(account: Column) -> Column:
        chars = _split_characters(
            F.concat(F.replace(account, F.lit(" ")), country, F.lit("00"))
        )
        numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    is_valid = (with_check_digits(account) == value) & (
        F.size(_extract_numbers(account)) > 1
    )
    return F.when(
        is_valid,
        let(
            _replace_digits(
                account, _permute_digits(cipher, _extract_numbers(account))
            ),
            with_check_digits,
        ),
    )


def _rewrite_ip_address(value: Column, cipher: Cipher) -> Column:
    """Rewrite an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    minimums = F.transform(
        octets, lambda octet: _array_literal(_OCTET_FLOORS)[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: _array_literal(_OCTET_RADICES)[F.length(octet) - 1]
    )
    is_valid = F.forall(
        octets, lambda octet: (octet.cast("int") < 256) & ~octet.rlike(r"^0\d")
    )
    permuted = cipher(
        F.zip_with(octets, minimums, lambda octet, low: octet.cast("int") - low),
        radices,
    )
    return F.when(
        is_valid,
        F.array_join(
            F.zip_with(permuted, minimums, lambda n, low: (n + low).cast("string")), "."
        ),
    )


def _rewrite_ssn(value: Column, cipher: Cipher) -> Column:
    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )
    is_valid = (
        area.between(1, 899) & (area != _UNISSUED_AREA) & (group > 0) & (serial > 0)
    )
    ranks = F.array(
        area - 1 - (area > _UNISSUED_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(ranks: Column) -> Column:
        new_area = ranks[0] + 1 + (ranks[0] + 1 >= _UNISSUED_AREA).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, ranks[1] + 1, ranks[2] + 1)

    return F.when(
        is_valid, let(cipher(ranks, _array_literal(_SSN_RADICES)), format_ssn)
    )


def _rewrite_date(value: Column, cipher: Cipher) -> Column:
    """Rewrite a date via its offset from ``_FIRST_DAY``, so it maps to the same date in every format."""
    epoch, (_, radix) = F.lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def apply_format(convert: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(value.contains(fmt.lstrip("yMd")[0]), convert(fmt))
                for fmt in _DATE_FORMATS
            )
        )

    def format_date(ranks: Column) -> Column:
        return apply_format(
            lambda fmt: F.date_format(
                F.date_add(epoch, ranks[0] * radix + ranks[1]), fmt
            )
        )

    def rewrite(day_offset: Column) -> Column:
        ranks = F.array(F.floor(day_offset / radix), day_offset % radix)
        return F.when(
            day_offset.isNotNull(),
            let(cipher(ranks, _array_literal(_DAY_RADICES)), format_date),
        )

    return let(
        F.datediff(apply_format(lambda fmt: F.try_to_date(value, fmt)), epoch), rewrite
    )


def _rewrite_phone(value: Column, cipher: Cipher) -> Column:
    """Rewrite the last ten digits, so a phone number maps consistently with or without its country code."""

    def rewrite(numbers: Column) -> Column:
        prefix_len = F.greatest(
            F.size(numbers) - _NATIONAL_PHONE_DIGITS, value.startswith("+").cast("int")
        )
        permuted = _permute_digits(
            cipher, F.slice(numbers, prefix_len + 1, _NATIONAL_PHONE_DIGITS)
        )
        return F.when(
            F.size(numbers).between(8, 15),
            _replace_digits(value, F.concat(F.slice(numbers, 1, prefix_len), permuted)),
        )

    return let(_extract_numbers(value), rewrite)


def _rewrite_email(value: Column, cipher: Cipher) -> Column:
    """Rewrite the letters and digits in an email's local part, preserving case, punctuation and the domain."""

    def get_alphabet(char: Column) -> Column:
        charsets = map(F.lit, (ascii_lowercase, ascii_uppercase, digits))
        return reduce(
            lambda acc, charset: acc.when(F.contains(charset, char), charset),
            charsets,
            F,
        ).otherwise(char)

    local_part = _split_characters(F.substring_index(value, "@", 1))

    def rewrite(alphabets: Column) -> Column:
        ranks = F.zip_with(
            local_part, alphabets, lambda char, alphabet: F.position(char, alphabet) - 1
        )
        permuted = cipher(
            ranks, F.transform(alphabets, lambda alphabet: F.length(alphabet))
        )
        chars = F.zip_with(
            permuted,
            alphabets,
            lambda rank, alphabet: F.substr(alphabet, rank + 1, F.lit(1)),
        )
        return F.concat(
            F.array_join(chars, ""), F.lit("@"), F.substring_index(value, "@", -1)
        )

    return let(F.transform(local_part, get_alphabet), rewrite)


# PII regex patterns, ordered from most to least specific.
_YEAR_PATTERN = r"(?:19|20)\d\d"
_GROUPED_PHONE_PATTERN = (
    r"(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
)
_PII_FORMATS = (
    PiiFormat(
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _rewrite_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: \d{4}){0,5}(?: \d{1,3})?)",
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        r"\d{4}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _rewrite_card,
    ),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ip_address),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    PiiFormat(
        "date",
        rf"{_YEAR_PATTERN}-\d\d-\d\d|\d\d/\d\d/{_YEAR_PATTERN}|\d\d\.\d\d\.{_YEAR_PATTERN}",
        _rewrite_date,
    ),
    PiiFormat(
        "phone", _GROUPED_PHONE_PATTERN + r"|\+[1-9](?:[ -]?\d){7,14}", _rewrite_phone
    ),
)
