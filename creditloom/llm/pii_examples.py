"""Made-up sentences with annotated personal data, to train on where no annotated documents are at hand.

Each sentence holds one value in one of the formats below, after a fitting cue or after ordinary words. Now and
then a second value follows at once, so that spans across two values are seen too.
"""

import json
import random
import re
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLE_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


@dataclass(frozen=True)
class _ExampleTemplate:
    """A template for values of one ``kind``, or for hard negatives if ``kind`` is None.

    ``formats``, ``cues`` and ``endings`` are ``|``-separated alternatives. In a format, ``#`` is a digit, ``%`` a
    hexadecimal digit and ``<name>`` a key of ``_PLACEHOLDER_VALUES``. An empty cue or ending puts the value directly
    next to filler words. ``passes_luhn`` forces a valid or invalid check digit; None leaves it unconstrained.
    """

    kind: str | None
    formats: str
    cues: str = ""
    endings: str = "||.|,|!"
    passes_luhn: bool | None = None


_PLACEHOLDER_VALUES = {
    "word": "river table green over under maybe seven house quick paper stone light winter garden often".split(),
    "name": "anna.lee j.smith42 marco_b kim office li.wei7".split(),
    "accented": "zoé.martin jürgen muñoz.12 rené françois.9".split(),
    "domain": "com org net de fr es edu".split(),
    "byte": [str(number) for number in range(256)],
    "large": [str(number) for number in range(256, 9999, 7)],
    "any": list(string.ascii_letters + string.digits),
    "lead": list("23456789"),
    "year": [str(year) for year in range(1950, 2030)],
    "month": [f"{month:02}" for month in range(1, 13)],
    "day": [f"{day:02}" for day in range(1, 29)],
}
_LONG_NUMBER_FORMATS = "################|################|#### #### #### ####|####-####-####-####|###############"
_CARD_NUMBER_FORMATS = f"{_LONG_NUMBER_FORMATS}|####.####.####.####|#### ###### #####"
_RANDOM_STRING_FORMATS = "|".join(
    ["%" * 32, "%" * 40, "%" * 64, "<any>" * 24, "<any>" * 44]
)
_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "secret",
        _RANDOM_STRING_FORMATS,
        'token = "|api_key:|secret|Bearer|the password is|ACCESS_KEY=',
    ),
    _ExampleTemplate(
        "secret",
        f"AKIA{'%' * 16}|ghp_{'<any>' * 36}|sk-{'<any>' * 32}|xoxb-##########-{'<any>' * 24}",
    ),
    _ExampleTemplate(None, _RANDOM_STRING_FORMATS, "||commit|checksum|hash:|id"),
    _ExampleTemplate(
        "email",
        "<accented>@<word>.<domain>|<name> at <word> dot <domain>|<name> [at] <word> [dot] <domain>|"
        "<name>(at)<word>.<domain>|<name> @ <word>.<domain>|<name> AT <word> DOT <word> DOT <domain>",
        "||write to|email:|contact",
    ),
    _ExampleTemplate("email", "<name> at <word>.<domain>", "email|write to|e-mail:"),
    _ExampleTemplate(
        None,
        "<word> at <word>.<word>|<word> at <word>.<domain>|<word> at ##.##|<word> at <word> dot <word>",
    ),
    _ExampleTemplate(
        "ip",
        "2001:%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%|2a0%:%%%%::%%%%:%%|fe80::%%%%:%%%%:%%%%:%%%%|"
        "<byte>[.]<byte>[.]<byte>[.]<byte>|<byte>.<byte>.<byte>.<byte>",
        "||from host|client address|ip",
    ),
    _ExampleTemplate(
        None,
        "<month>:<day>:<day>|#:##:##|#.#.<large>.<large>|##.#.<large>.##",
        "||version|build|after",
    ),
    _ExampleTemplate(
        "card",
        _CARD_NUMBER_FORMATS,
        "|||card|visa|paid with|card number",
        passes_luhn=True,
    ),
    _ExampleTemplate(
        "card",
        _CARD_NUMBER_FORMATS,
        "card|visa|paid with|card number",
        passes_luhn=False,
    ),
    _ExampleTemplate(None, _CARD_NUMBER_FORMATS, passes_luhn=False),
    _ExampleTemplate(None, _CARD_NUMBER_FORMATS, "12|2048|7", passes_luhn=False),
    _ExampleTemplate(
        None,
        _LONG_NUMBER_FORMATS,
        "order|tracking number|invoice no.|serial|ref:|ticket|id",
    ),
    _ExampleTemplate(
        None,
        "0.################|<word>################<word>|%%%%a##########f%%%%|%%%%%%%%%%%%%%%%%%%%%%%%",
    ),
    _ExampleTemplate(
        "phone",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0#.##.##.##.##|0## #### ####|0###/#######|"
        "(0###) ######|00## ## #######|+1 (###) ###-####|+## ## #### ####",
        "||call|phone:|tel.|fax|reach me on",
    ),
    _ExampleTemplate(
        "phone", "##########|### ### ####|<lead>## ## ## ##", "call|phone:|tel.|mobile"
    ),
    _ExampleTemplate(
        None,
        "##########|###-###-####|978-#-##-######-#",
        "order|invoice|isbn|sku|timestamp|serial no.",
    ),
    _ExampleTemplate(
        None,
        "<year>-<month>-<day>|<day>.<month>.<year>|<day>/<month>/<year>|<year>-<year>",
        "||dated|on",
    ),
    _ExampleTemplate(
        None,
        "<lead># ### ###|<lead>##.###.###|<lead>#.##|<lead>## ### ### ###",
        "|total|price",
        "| EUR| people",
    ),
    _ExampleTemplate(
        None,
        "##|####|######|########|##########|#############|##-##|###-###|## ## ##|+#.##|+## ###",
    ),
    _ExampleTemplate(
        None,
        "#" * 20
        + "|"
        + "#" * 24
        + "|## ## ## ## ## ## ## ##|### ### ### ### ###|# ## ### #### # ##",
    ),
)
_CONTEXT_FREE_TEMPLATES = [
    template
    for template in _EXAMPLE_TEMPLATES
    if template.kind and "" in template.cues.split("|")
]
_NEIGHBOUR_PROBABILITY = 0.2


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 8_000, seed: int = 42
) -> DataFrame:
    """``size`` rows of ``text`` and the ``spans`` of personal data in it."""
    rng = random.Random(seed)
    examples = [
        _generate_example(_EXAMPLE_TEMPLATES[i % len(_EXAMPLE_TEMPLATES)], rng)
        for i in range(num_examples)
    ]
    rows = F.from_json(F.lit(json.dumps(examples)), f"array<{EXAMPLE_SCHEMA}>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _generate_example(template: _ExampleTemplate, rng: random.Random) -> dict:
    def choose_option(options: str) -> str:
        return rng.choice(options.split("|"))

    def fill_placeholder(match: re.Match) -> str:
        return rng.choice(
            _PLACEHOLDER_VALUES[match[1]]
            if match[1]
            else "0123456789" if match[0] == "#" else "0123456789abcdef"
        )

    def sample_words(min_count: int) -> list[str]:
        return rng.choices(_PLACEHOLDER_VALUES["word"], k=rng.randint(min_count, 5))

    has_neighbour = template.kind and rng.random() < _NEIGHBOUR_PROBABILITY
    parts = [*sample_words(0), *choose_option(template.cues).split()]
    spans = []
    for value_template in (
        [template, rng.choice(_CONTEXT_FREE_TEMPLATES)] if has_neighbour else [template]
    ):
        start = len(" ".join([*parts, ""]))
        value = re.sub(
            r"<(\w+)>|#|%", fill_placeholder, choose_option(value_template.formats)
        )
        if value_template.passes_luhn is not None:
            value = f"{value[:-1]}{(_luhn_check_digit(value[:-1]) + (0 if value_template.passes_luhn else rng.randint(1, 9))) % 10}"
        parts.append(value)
        if value_template.kind:
            spans.append(
                {
                    "kind": value_template.kind,
                    "start": start,
                    "end": start + len(parts[-1]),
                }
            )
    return {
        "text": " ".join(
            [" ".join(parts) + choose_option(template.endings), *sample_words(1)]
        ),
        "spans": spans,
    }


def _luhn_check_digit(number: str) -> int:
    """Return the Luhn check digit to append to ``number``."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        -sum(
            sum(divmod(digit * (2 - index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
    )
