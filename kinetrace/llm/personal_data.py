"""Finding email addresses, IP addresses, card numbers and phone numbers with built-in expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
)

from kinetrace.llm.spans import find_matches, let

ENTITY_KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds leave the matches as they are, but keep the search linear and
# its stack flat on very long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_IPV4_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def may_contain_entities(text: Column) -> Column:
    """A quick test that every text with an entity passes."""
    return text.rlike("[0-9@]")


def find_entities(text: Column) -> Column:
    """Structs of ``kind``, ``start``, ``end`` and a normalised ``entity``, by kind and then by start.

    Each kind is searched on its own, and a match that fails its check is dropped without a retry.
    """

    def of_kind(kind: str) -> Column:
        def describe(match: Column) -> Column:
            value = (
                lower(match.value)
                if kind in ("email", "ip")
                else _extract_digits(match.value)
            )
            entity = concat(lit(f"{kind}:"), value)
            return struct(
                lit(kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                entity.alias("entity"),
            )

        valid = F.filter(
            find_matches(text, _PATTERNS[kind]),
            lambda match: _is_valid(kind, match.value),
        )
        return transform(valid, describe)

    return concat(*map(of_kind, ENTITY_KINDS))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(
            split(value, r"\."), lambda part: part.rlike(f"^{_IPV4_OCTET_PATTERN}$")
        )
    if kind == "card":
        return length(_extract_digits(value)).between(16, 19) & let(
            reverse(_extract_digits(value)), _passes_luhn
        )
    if kind == "phone":
        return length(_extract_digits(value)).between(8, 15)
    return lit(True)


def _passes_luhn(backwards: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        weighted = backwards.substr(place, lit(1)).cast("int") * (2 - place % 2)
        return total + when(weighted > 9, weighted - 9).otherwise(weighted)

    return aggregate(sequence(lit(1), length(backwards)), lit(0), add) % 10 == 0
