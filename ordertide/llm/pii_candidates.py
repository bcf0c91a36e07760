"""Candidate span generation and feature extraction for PII detection.

The generators favor recall, and their matches may overlap. A base candidate passes strict format
validation and is always treated as PII; all other candidates are classified by the model.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from ordertide.llm.columns import let, text_or_empty
from ordertide.llm.spans import Match, find_matches


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    def validate_digits(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), validate_digits)


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_ipv6(value: Column) -> Column:
    return value.contains("::") | (size(split(value, ":")) == 8)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: rotated by four, with letters as 10 to 35, it must be 1 mod 97."""

    def accumulate_mod97(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), accumulate_mod97) == 1


def _is_social_security(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _always_valid(_: Column) -> Column:
    return lit(True)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one kind of PII, with a `check` that validates the matched value's format."""

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    hint: str


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and stack depth constant on very long runs of letters or digits.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        "@",
    ),
    CandidateGenerator("ip", r"(?<!\d)\d++(?:\.\d++){3}", _is_ip, r"\d\.\d"),
    CandidateGenerator("card", r"\d(?:[ -]?\d)++", _is_card, r"\d"),
    CandidateGenerator("phone", r"\+\d[ ().\d-]+\d", _is_phone, r"\+\d"),
)
BROAD_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _always_valid,
        r"[\[(][aA][tT]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        _is_ipv6,
        r":\w",
    ),
    CandidateGenerator(
        "card", r"(?<!\d)\d{4}([ .-]?)\d{4}\1\d{4}\1\d{4}(?!\d)", _is_card, r"\d{4}"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)"
        r"\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w|\.\d)",
        _is_phone,
        r"\d\d",
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b",
        _is_iban,
        r"\d\d",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        _is_social_security,
        r"-\d",
    ),
    CandidateGenerator(
        "birth_date",
        r"\b(?:\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)\b",
        _always_valid,
        r"\d[./-]\d",
    ),
)
GENERATORS = BASE_GENERATORS + BROAD_GENERATORS
KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))
_ANY_HINT = r"[\d@:\[(]"

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
_PERSONAL_CUES = {
    "email": "e?-?mail|write|contact|kontakt|courriel|correo",
    "ip": "ip|address|adresse|client|login|logged|connect|host",
    "card": "card|visa|mastercard|amex|credit|karte|kredit|carte|tarjeta",
    "phone": "call|phone|t[eé]l|mobil|cell|fax|whatsapp|reach|ruf|appel|llam",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|taxpayer|insurance",
    "birth_date": "born|birth|dob|geb|née? le|naissance|naci",
}
# Preceding keywords and trailing units that indicate a number is not PII.
_IMPERSONAL_CUES = (
    "order|invoice|version|build|release|isbn|sku|part|serial|tracking|ticket|section|total|price"
    "|page|timestamp|published|updated|bestell|rechnung|commande|factur|pedido"
)
_UNITS = r"%|€|\$|(?:usd|eur|kg|km|ms|[kmg]b|bytes|units|items|people|views|points)\b"


def _generate_candidates(
    text: Column, generator_index: int, generator: CandidateGenerator
) -> Column:
    def build_candidate(match: Match, is_valid: Column) -> Column:
        return struct(
            match.start.alias("start"),
            lit(generator_index).alias("generator"),
            match.end.alias("end"),
            lit(generator.kind).alias("kind"),
            (is_valid & (generator in BASE_GENERATORS)).alias("base"),
            is_valid.alias("valid"),
            match.value.alias("value"),
            match.before.alias("before"),
            match.after.alias("after"),
        )

    def match_to_candidate(match: Match) -> Column:
        return let(
            generator.check(match.value),
            lambda is_valid: build_candidate(match, is_valid),
        )

    return find_matches(text, generator.pattern, match_to_candidate, generator.hint)


def find_pii_candidates(text: Column | str) -> Column:
    """Return the candidates from all generators, each with its value and surrounding context."""

    def run_generators(full_text: Column) -> Column:
        candidates = concat(
            *(
                _generate_candidates(full_text, *entry)
                for entry in enumerate(GENERATORS)
            )
        )
        return when(full_text.rlike(_ANY_HINT), candidates).otherwise(array())

    return let(text_or_empty(text), run_generators)


def candidate_features(candidate: Column) -> Column:
    """Return a numeric feature array describing a candidate's format and context."""
    value, before, after = (candidate[name] for name in ("value", "before", "after"))

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(rf"(?iu)\b(?:{cues})[^\d]*$")

    cue_matches = [
        when(candidate["kind"] == k, is_preceded_by(v))
        for k, v in _PERSONAL_CUES.items()
    ]
    features = (
        *(candidate["kind"] == kind for kind in KINDS),
        candidate["generator"],
        candidate["valid"],
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit(r"\W+")),
        *(value.contains(char) for char in "(-. "),
        value.startswith("0"),
        value.rlike(r"\d{3}\W{1,2}\d{3}\W\d{4}$"),
        coalesce(*cue_matches),
        is_preceded_by(_IMPERSONAL_CUES),
        before.rlike(r"(?:[\w#$€/=+(]|\d[.,:-])\z"),
        before.rlike(r"[\d)] \z"),
        after.rlike(r"^ [\d(]"),
        after.rlike(r"^(?:\w|[.,:/)-]\d)"),
        after.rlike(rf"(?i)^ ?(?:{_UNITS})"),
    )
    return array(*(feature.cast("double") for feature in features))
