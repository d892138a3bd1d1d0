"""Proposing spans that may be personal data, and describing each by its format and its context, in built-in SQL.

The patterns begin only where a run of their characters begins and never give back what they took. That keeps them
linear, and off the stack, on a text that is one endless number or word.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.llm.expressions import let, index_range, prefix_scan

# PII types that have a strict format, followed by all PII types.
STRUCTURED_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*STRUCTURED_PII_TYPES, "secret")
CONTEXT_CHARS = 32

# Context keywords that precede PII, a secret or a non-PII number, and units that follow a quantity.
_PII_KEYWORDS = (
    "call|phone|telephone|téléphone|telefon|teléfono|tel|fax|mobile|cell|contact|reach|write|mail|email|e-mail|"
    "card|visa|mastercard|amex|carte|karte|tarjeta|paid|ip|address|host|client|login"
)
_SECRET_KEYWORDS = "key|token|secret|password|passwd|bearer|auth|credentials?"
_NON_PII_KEYWORDS = (
    "version|release|build|firmware|section|order|invoice|tracking|serial|isbn|sku|ticket|ref|reference|id|"
    "total|price|population|timestamp|date|dated|checksum|commit|hash"
)
_UNITS = "eur|euros?|usd|dollars?|km|kg|bytes|ms|units|people|items|views"
# API key prefixes of widely used services.
_KEY_PREFIXES = "AKIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"
_COMMON_DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|uk"

_AT_PATTERN = r"(?:\x20?[\[({](?i:at)[\])}]\x20?|\x20(?i:at|@)\x20)"
_DOT_PATTERN = r"(?:\x20?[\[({](?i:dot|\.)[\])}]\x20?|\x20(?i:dot)\x20|\.)"
_DATE_PATTERN = r"^((19|20)\d\d[-./]?[01]\d[-./]?[0-3]\d|[0-3]?\d[-./][0-3]?\d[-./](19|20)\d\d|(19|20)\d\d-(19|20)\d\d$)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates candidate spans of one kind. Matches that pass ``is_certain`` bypass the model.

    ``hint`` is a cheaper regex used as a prefilter: texts that do not match it are skipped.
    """

    kind: str
    hint: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: F.lit(False)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    return (F.size(octets) == 4) & F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, index: Column) -> Column:
            weighted = F.substring(reversed_digits, index + 1, 1).cast("int") * (
                1 + index % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            index_range(F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(reversed_digits).between(14, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(F.reverse(_extract_digits(value)), passes_luhn)


CANDIDATE_GENERATORS = (
    # Strict formats. An email address may start in the middle of a run only where the previous match ended.
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    # Internationalized email addresses, and addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        "@",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    ),
    CandidateGenerator(
        "email",
        rf"{_AT_PATTERN}[\w-]++{_DOT_PATTERN}\w",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
    ),
    # IPv6, and defanged IPv4 (bracketed dots).
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?+\p{XDigit}{1,4}+){2,7}+(?![\w:])",
    ),
    CandidateGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]{1,3}+(?:\[\.\][0-9]{1,3}+){3}"),
    # Card and national phone number formats, regardless of check digit or adjacent numbers.
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<!\d)\d{4}([\x20.-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<!\d)(?:\+1\x20?)?(?:\(\d{3}\)\x20?|\d{3}[\x20.-]?)\d{3}[\x20.-]?\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<!\d)(?:\(\d{2,5}\)|\d{2,5}+)(?:[\x20./-]\d{2,8}+){1,5}+(?!\d)",
    ),
    # Keys and tokens: long strings containing both letters and digits.
    CandidateGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
    ),
)


def extract_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators. Spans may overlap.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, ``is_certain``, the matched ``value``, and the
    context immediately ``before`` and ``after`` it.
    """
    hints = sorted({generator.hint for generator in CANDIDATE_GENERATORS})

    def find_candidates(text: Column) -> Column:
        def run_generators(hint_matches: Column) -> Column:
            matches = (
                F.when(
                    hint_matches[hints.index(generator.hint)], _matches(text, generator)
                )
                for generator in CANDIDATE_GENERATORS
            )
            return F.flatten(F.array_compact(F.array(*matches)))

        return let(F.array(*(text.rlike(hint) for hint in hints)), run_generators)

    return let(text, find_candidates)


def features(span: Column) -> dict[str, Column]:
    """Return the numeric model features for a candidate span, keyed by name."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    group_lengths = F.transform(
        F.regexp_extract_all(value, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda group: F.length(group),
    )
    char_patterns = {
        "digits": "[0-9]",
        "letters": r"\p{L}",
        "dots": r"\.",
        "dashes": "-",
        "spaces": " ",
        "colons": ":",
    }
    feature_cols = {
        **{f"is_{kind}": span["kind"] == kind for kind in PII_TYPES},
        **{
            f"n_{name}": F.regexp_count(value, F.lit(pattern))
            for name, pattern in char_patterns.items()
        },
        "n_groups": F.size(group_lengths),
        "longest_group": F.array_max(group_lengths),
        "first_group": F.get(group_lengths, 0),
        "last_group": F.try_element_at(group_lengths, F.lit(-1)),
        "has_brackets": value.rlike(r"[\[({]"),
        "has_at_sign": value.contains("@"),
        "spells_dot": value.rlike(r"(?i)\bdot\b"),
        "has_dialling_prefix": value.rlike(r"^\(?[0+]"),
        "is_card_number": _is_card_number(value),
        "is_ip_address": _is_ip_address(value),
        "is_date": value.rlike(_DATE_PATTERN),
        "has_common_domain": value.rlike(rf"(?i)\b({_COMMON_DOMAINS})$"),
        "follows_personal_cue": before.rlike(rf"(?iU)\b({_PII_KEYWORDS})\b"),
        "has_key_prefix": value.rlike(f"^({_KEY_PREFIXES})"),
        "follows_secret_cue": before.rlike(rf"(?i)({_SECRET_KEYWORDS})\W+(is\W+)?\z"),
        "follows_other_cue": before.rlike(
            rf"(?iU)\b({_NON_PII_KEYWORDS})\W+(\w+\W+)?$"
        ),
        "precedes_unit": after.rlike(rf"(?i)^\s?({_UNITS})\b"),
        "is_inside_word": before.rlike(r"\p{L}\z") | after.rlike(r"^\p{L}"),
        "is_beside_number": before.rlike(r"[0-9]\x20\z") | after.rlike(r"^\x20[0-9]"),
        "is_inside_number": before.rlike(r"[0-9][.,:/-]\z")
        | after.rlike("^[.,:/-][0-9]"),
    }
    return {
        name: F.coalesce(feature.cast("double"), F.lit(0.0))
        for name, feature in feature_cols.items()
    }


def _matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's leftmost, non-overlapping matches. Offsets are computed from the gap and match lengths."""
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0).alias("values"),
        F.split(text, generator.pattern).alias("gaps"),
    )

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                generator.is_certain(values[index]).alias("is_certain"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)

    return let(parts, build_spans)
