"""Extract PII spans: validated strict matches, and loose candidates with features for the boosted trees to score.

Every pattern runs in time linear in the text length. Groups use only possessive or bounded quantifiers, because
the JVM regex engine would otherwise overflow the stack on a long run of digits.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from martkit.llm.expressions import let, prefix_scan

EMAIL, IP, CARD, PHONE = KINDS = ("email", "ip", "card", "phone")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

# The standard format of each PII kind. A match that passes its kind's validator is always treated as PII.
STRICT_PATTERNS = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    CARD: r"[0-9](?:[ -]?[0-9]){15,}+",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}

NAME, LABEL = r"[\w%+-]{1,64}+", r"[\w-]{1,63}+"
YEAR = "(?:19|20)[0-9]{2}"
DAY_OR_MONTH = "[0-3]?[0-9]"
AT_PATTERN = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?| (?i:at) )"
DOT_PATTERN = r"(?:\.| ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) )"

# Loose patterns, whose matches may overlap each other and the strict matches.
CANDIDATE_PATTERNS = (
    (
        EMAIL,
        rf"(?<![\w.%+-]){NAME}(?:{DOT_PATTERN}{NAME}){{0,3}}{AT_PATTERN}{LABEL}(?:{DOT_PATTERN}{LABEL}){{1,4}}",
    ),
    (IP, rf"(?<![\w.])[0-9]{{1,3}}(?:{DOT_PATTERN}[0-9]{{1,3}}){{3}}(?!\w)"),
    (IP, r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    (
        CARD,
        r"(?<![\w.])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5})(?!\w)",
    ),
    (PHONE, r"(?<![\w+.-])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)"),
    (
        PHONE,
        r"(?<![\w+.-])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
    ),
)

# Keywords before a span that suggest its PII kind or a false positive, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    EMAIL: "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    IP: "ip|ipv4|ipv6|host|server|client|address|login|adresse|serveur|servidor",
    CARD: "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    PHONE: "phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|handy|téléphone|portable|teléfono|móvil",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "order|invoice|isbn|ean|sku|serial|part|ref|tracking|version|build|id|timestamp|total|price|visit|available|hosted"
    "|bestellung|rechnung|commande|facture|pedido|factura"
)
UNITS = "%|€|eur|usd|euros?|dollars?|km|kg|bytes|people|views"

# Features that count the matches of a pattern in the span.
FORMAT_FEATURE_PATTERNS = {
    "characters": ".",
    "digits": "[0-9]",
    "digit groups": "[0-9]+",
    "long digit groups": "[0-9]{5,}",
    "spaces": " ",
    "dots": r"\.",
    "dashes": "-",
    "colons": ":",
    "double colon": "::",
    "full hex groups": r"\b[0-9A-Fa-f]{4}\b",
    "brackets": r"[\[({]",
    "at sign": "@",
    "spelled dots": r"(?i)\bdot\b",
    "common ending": r"(?i)\b(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)$",
    "leading plus": r"^\+",
    "leading zero": r"^\(?0",
    "card issuer": "^(?:4|5[1-5]|3[04678]|6)",
    "three, three, four": "(?:^|[^0-9])[2-9][0-9]{2}[^0-9]{1,2}[0-9]{3}[^0-9][0-9]{4}$",
    "date": rf"^(?:{YEAR}(?:[./-]{DAY_OR_MONTH}){{2}}|(?:{DAY_OR_MONTH}[./-]){{2}}{YEAR})\b",
    "years": r"\b(?:1[89]|20)[0-9]{2}\b",
    "thousands": "^[1-9][0-9]{0,2}(?:[ .][0-9]{3})+$",
    "decimals": r"(?:^|[ +(])[0-9]+\.[0-9]+(?: |$)",
    "parts above 255": "25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}",
}


def find_validated_spans(text: Column) -> Column:
    """Return the `kind`, `start` and `end` of valid strict matches, leftmost and non-overlapping within each kind."""

    def find_spans(kind: str) -> Column:
        valid_matches = F.filter(
            _find_matches(text, kind, STRICT_PATTERNS[kind]),
            lambda match: VALIDATORS[kind](match["value"]),
        )
        return transform(
            valid_matches, lambda match: match.dropFields("value", "before", "after")
        )

    return when(text.rlike("[0-9@]"), concat(*map(find_spans, KINDS))).otherwise(
        array()
    )


def proposals(text: Column) -> Column:
    """Return the `kind`, `start`, `end` and integer `features` of every candidate pattern match."""

    def add_features(match: Column) -> Column:
        return match.withField("features", _extract_features(match)).dropFields(
            "value", "before", "after"
        )

    def find_candidates(text_with_digits: Column) -> Column:
        return concat(
            *[
                _find_matches(
                    text if kind == EMAIL else text_with_digits, kind, pattern
                )
                for kind, pattern in CANDIDATE_PATTERNS
            ]
        )

    return transform(
        let(when(text.rlike("[0-9]"), text).otherwise(""), find_candidates),
        add_features,
    )


def luhn_remainder(value: Column) -> Column:
    """Compute the Luhn sum of the digits in `value`, modulo 10. A valid number yields 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return (
        aggregate(
            transform(digits, weight_digit), lit(0), lambda acc, digit: acc + digit
        )
        % 10
    )


def _count_matches(value: Column, pattern: str) -> Column:
    return size(regexp_extract_all(value, lit(pattern), 0))


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


VALIDATORS: dict[str, Callable[[Column], Column]] = {
    EMAIL: lambda value: lit(True),
    IP: _has_valid_octets,
    CARD: lambda value: _count_matches(value, "[0-9]").between(16, 19)
    & (luhn_remainder(value) == 0),
    PHONE: lambda value: _count_matches(value, "[0-9]").between(8, 15),
}


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return each match with its context and code point offsets, computed from cumulative match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(CONTEXT_BEFORE)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_AFTER)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(prefix_scan(segment_lengths, add), build_match)

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(
            split(text, pattern, -1), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty)


def _extract_features(match: Column) -> Column:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )
    flags = [
        *(kind == name for name in KINDS),
        (kind == CARD) & (luhn_remainder(value) == 0),
        coalesce(
            *[
                when(kind == name, before.rlike(rf"(?iU)\b(?:{keywords})\b"))
                for name, keywords in CONTEXT_KEYWORDS.items()
            ]
        ),
        before.rlike(rf"(?iU)\b(?:{NEGATIVE_CONTEXT_KEYWORDS})\b|[$€£] ?$"),
        after.rlike(rf"(?iU)^ ?(?:{UNITS})(?!\w)"),
        before.rlike("[0-9][ ./:-]?$") | after.rlike("^[./:-][0-9]"),
    ]
    counts = [
        _count_matches(value, pattern) for pattern in FORMAT_FEATURE_PATTERNS.values()
    ]
    return array(*[flag.cast("int") for flag in flags], *counts)
