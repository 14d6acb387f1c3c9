"""PII recognizers: the regex pattern, validator and context words for each entity type."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type.

    `pattern` finds candidate spans, `confirm` validates them, and `context` words boost `score`.
    `screen` is a prefilter: only texts that pass it are searched, so it must accept every text
    containing a valid span. A prefilter shared by several recognizers runs once per text.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    screen: Callable[[Column], Column] = lambda text: F.lit(True)


def has_at_sign(text: Column) -> Column:
    return text.contains("@")


def has_long_number(text: Column) -> Column:
    """Check for nine digits with optional separators, an IPv4-like pattern or an IBAN prefix.

    Every valid numeric PII match contains one of these, whereas years, dates and prices do not.
    """
    eight_more_digits = r"(?:[ ().-]*+[0-9]){8}"
    three_more_octets = r"(?:\.[0-9]++){3}"
    second_check_digit = r"(?<=[A-Z]{2}[0-9])[0-9]"
    return text.rlike(
        f"[0-9](?:{eight_more_digits}|{three_more_octets}|{second_check_digit})"
    )


def _digit_count(match: Column) -> Column:
    return F.regexp_count(match, F.lit("[0-9]"))


def _digit_sum(match: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum `term_fn(digit, position)` over all digits, with the rightmost digit at position 0."""
    digits = F.reverse(F.regexp_extract_all(match, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    return F.aggregate(F.transform(digits, term_fn), F.lit(0), lambda acc, x: acc + x)


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, pos: Column) -> Column:
        return (
            F.when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_count(match).between(12, 19) & (
        _digit_sum(match, luhn_term) % 10 == 0
    )


def is_routing_number(match: Column) -> Column:
    """Validate the 3-7-1 checksum of a US ABA routing number."""
    checksum = _digit_sum(match, lambda digit, pos: digit * F.lit([1, 7, 3])[pos % 3])
    return checksum % 10 == 0


def is_iban(match: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum.

    After moving the first four characters to the end and mapping A-Z to 10-35, the number must
    equal 1 modulo 97.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(match, F.lit(5)), F.left(match, F.lit(4)))
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return F.size(chars).between(15, 34) & (
        F.aggregate(chars, F.lit(0), update_remainder) == 1
    )


def is_ip_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_phone_number(match: Column) -> Column:
    return _digit_count(match).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that no SSN segment is all zeros and the area number is neither 666 nor above 899."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")

# Possessive quantifiers keep Java's regex engine from recursing on long runs, and lookbehinds keep
# it from rescanning a run from every position. Neither changes what is matched.
# These four base scores keep a validated span above the threshold regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.9,
        ("email", "mail", "contact", "write"),
        has_at_sign,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_ip_address,
        0.75,
        ("ip", "address", "host", "server", "login"),
        has_long_number,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.8,
        ("card", "credit", "debit", "visa", "mastercard", "amex", "payment"),
        has_long_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        0.75,
        _PHONE_CONTEXT_WORDS,
        has_long_number,
    ),
)

# Except for IBANs, these formats are ambiguous and need a context word to reach the threshold.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}"
        r"(?: ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?\b",
        is_iban,
        0.8,
        ("iban", "account", "bank", "transfer"),
        has_long_number,
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        is_routing_number,
        0.35,
        ("routing", "aba", "bank"),
        has_long_number,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        0.4,
        ("ssn", "social security", "taxpayer"),
        has_long_number,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+().-].)(?<![0-9)] .)[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}+(?!\w)",
        is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
        has_long_number,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS

# Context words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
)
