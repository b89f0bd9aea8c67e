"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelmart.llm.frames import bind, total
from barrelmart.llm.spans import find_match_spans

KINDS = ("email", "ip", "card", "phone")

# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic
# run time and stack overflows on long runs of letters or digits.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"


def find_identifier_spans(text: Column) -> Column:
    """Return each identifier's ``kind``, ``start``, ``end`` and ``value``, by kind and then start.

    IP octets must be at most 255, card numbers need 16 to 19 digits and a valid Luhn checksum, and
    phone numbers need 8 to 15 digits. Invalid matches are dropped without retrying any substring.
    """

    def find_valid_spans(
        kind: str, pattern: str, required_substring: str, is_valid
    ) -> Column:
        def add_kind(span: Column) -> Column:
            fields = (span[name].alias(name) for name in ("start", "end", "value"))
            return F.struct(F.lit(kind).alias("kind"), *fields)

        valid = F.filter(
            find_match_spans(text, F.lit(pattern)), lambda span: is_valid(span["value"])
        )
        return F.when(
            text.contains(required_substring), F.transform(valid, add_kind)
        ).otherwise(F.array())

    spans = F.concat(
        find_valid_spans("email", _EMAIL, "@", lambda _: F.lit(True)),
        find_valid_spans("ip", _IP, ".", _is_ip),
        find_valid_spans(
            "card", _CARD, "", lambda value: bind(_extract_digits(value), _is_card)
        ),
        find_valid_spans(
            "phone",
            _PHONE,
            "+",
            lambda value: F.length(_extract_digits(value)).between(8, 15),
        ),
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def normalise_identifier(span: Column) -> Column:
    """Hash a span's kind and value, ignoring case and card or phone number formatting."""
    value = F.when(span["kind"].isin("card", "phone"), _extract_digits(span["value"]))
    return F.xxhash64(span["kind"], value.otherwise(F.lower(span["value"])))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = total(F.transform(F.split(F.reverse(digits), ""), to_luhn_value))
    return F.length(digits).between(16, 19) & (checksum % 10 == 0)
