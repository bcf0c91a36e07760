"""Synthetic labelled sentences to bootstrap the PII model until real annotations are available.

All values are randomly generated and contain no real personal data. The same number formats appear
both as PII and as order numbers, versions and amounts, so the model must learn from context.
"""

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

ValueGenerator = Callable[[Random], str]

_ALPHABETS = {
    "#": "0123456789",
    "N": "2345",
    "~": ascii_lowercase,
    "^": "0123456789abcdef",
}


def _mask_generator(*masks: str) -> ValueGenerator:
    """Return a generator that fills a random mask (#: digit, N: 2-5, ~: letter, ^: hex digit)."""
    return lambda random: "".join(
        random.choice(_ALPHABETS.get(c, c)) for c in random.choice(masks)
    )


def _card_generator(luhn_valid: bool) -> ValueGenerator:
    def generate(random: Random) -> str:
        payload = _mask_generator("N##############")(random)
        luhn_sum = sum(
            sum(divmod(int(d) * (2 - i % 2), 10))
            for i, d in enumerate(reversed(payload))
        )
        digits = payload + str(
            (-luhn_sum + (0 if luhn_valid else random.randint(1, 9))) % 10
        )
        return random.choice(["", " ", "-", "."]).join(
            digits[i : i + 4] for i in (0, 4, 8, 12)
        )

    return generate


def _generate_iban(random: Random) -> str:
    country, length = random.choice([("DE", 18), ("ES", 20), ("FR", 23), ("AT", 16)])
    account = _mask_generator("#" * length)(random)
    numeric_iban = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    iban = f"{country}{98 - numeric_iban % 97:02d}{account}"
    return random.choice(["", " "]).join(
        iban[i : i + 4] for i in range(0, len(iban), 4)
    )


_UNAMBIGUOUS_PHONE = _mask_generator(
    "(N##) N##-####", "N##-N##-####", "N##.N##.####", "+N (N##) ###-####"
)
_AMBIGUOUS_PHONE = _mask_generator(
    "N#########", "0## ### ####", "0# ## ## ## ##", "0###/######", "N##-####"
)
_SHORT_PHONE = _mask_generator("+N## ### ###", "+N# #### ###")
_DATE = _mask_generator("1#.0N.19##", "0N/1#/19##", "19##-0N-1#", "N/N/20N#")
_ID = _mask_generator("N##-N#-N###")
_NEUTRAL_CUES = ("", "", "see", "and", "is")
_COMMERCE_CUES = (
    "Order",
    "invoice no.",
    "Tracking number:",
    "serial",
    "SKU",
    "ticket #",
    "Part",
    "pedido",
)

# Each case is (PII kind or None for a hard negative, value generator, preceding context cues).
_CASES: tuple[tuple[str | None, ValueGenerator, tuple[str, ...]], ...] = (
    (
        "email",
        _mask_generator("~~~~ [at] ~~~~~ [dot] ~~~", "~~.~~~~(at)~~~~~~.~~"),
        (*_NEUTRAL_CUES, "Mail:"),
    ),
    (
        "ip",
        _mask_generator("2^^^:^^^::^^", "2^^^:^^^:^^:^^^^:^:^^^^:^^^:^^"),
        (*_NEUTRAL_CUES, "client IP"),
    ),
    ("card", _card_generator(True), (*_NEUTRAL_CUES, "Visa", "no. 417")),
    (
        "card",
        _card_generator(False),
        ("my card number is", "Credit card:", "Visa", "Karte", "tarjeta"),
    ),
    ("phone", _UNAMBIGUOUS_PHONE, (*_NEUTRAL_CUES, "Call", "phone:")),
    (
        "phone",
        _AMBIGUOUS_PHONE,
        ("call me at", "Phone:", "Tel.", "mobile", "fax", "appelez le"),
    ),
    ("phone", _SHORT_PHONE, ("call", "Phone:", "Tel.", "WhatsApp")),
    ("iban", _generate_iban, (*_NEUTRAL_CUES, "IBAN:", "transfer to")),
    ("national_id", _ID, (*_NEUTRAL_CUES, "SSN:", "social security number")),
    ("birth_date", _DATE, ("born on", "Date of birth:", "DOB", "geboren am", "née le")),
    (None, _card_generator(False), (*_NEUTRAL_CUES, *_NEUTRAL_CUES, *_COMMERCE_CUES)),
    (
        None,
        _mask_generator("N#########", "N####", "N#######", "19##-20##", "N# N# N# N#"),
        _NEUTRAL_CUES,
    ),
    (None, _AMBIGUOUS_PHONE, _COMMERCE_CUES),
    (
        None,
        _mask_generator("N##-N##-####", "N##-N#-N###", "978-#-###-#####-#"),
        (*_COMMERCE_CUES, "ISBN"),
    ),
    (None, _DATE, (*_NEUTRAL_CUES, "on", "Published", "updated", "until")),
    (
        None,
        _mask_generator("#.#.N###.##", "N#.#.N####.#", "9##.9##.#.#"),
        (*_NEUTRAL_CUES, "version", "IP"),
    ),
    (
        None,
        _mask_generator("1#:N#:N#", "#:N#:N#", "^^:^^:^^:^^"),
        (*_NEUTRAL_CUES, "at", "logged at"),
    ),
    (
        None,
        _mask_generator("AB## #### #### ####", "XK##############"),
        (*_NEUTRAL_CUES, *_COMMERCE_CUES),
    ),
    (
        None,
        _mask_generator("N# ### ### EUR", "N## ### ### ### bytes", "+N.## %"),
        (*_NEUTRAL_CUES, "total"),
    ),
    (
        None,
        _mask_generator("N#", "N##", "20N#", "+N.#"),
        (*_NEUTRAL_CUES, "card", "call", "born", "page"),
    ),
    (
        None,
        _mask_generator("^" * 40, "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^"),
        (*_NEUTRAL_CUES, "id ="),
    ),
)


def _generate_filler(random: Random) -> str:
    return " ".join(
        _mask_generator("~~", "~~~~", "~~~~~~,")(random)
        for _ in range(random.randint(0, 6))
    )


def generate_seed_sentences(count: int, seed: int = 0) -> Iterator[dict]:
    """Yield sentences with one generated value each, labelled with its span if it is PII."""
    random = Random(seed)
    for _ in range(count):
        kind, generate_value, cues = random.choice(_CASES)
        cue, value = random.choice(cues), generate_value(random)
        prefix = "".join(f"{part} " for part in (_generate_filler(random), cue) if part)
        suffix = _mask_generator(" ", " ", ". ", ", ", "\n", f" {'#' * 20} ")(
            random
        ) + _generate_filler(random)
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        yield {"text": prefix + value + suffix, "spans": [span] if kind else []}


def create_seed_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Build a training DataFrame from `generate_seed_sentences`."""
    sentences = pa.Table.from_pylist(list(generate_seed_sentences(count, seed)))
    return spark.createDataFrame(sentences, ANNOTATED_SCHEMA)
