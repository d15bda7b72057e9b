"""Synthetic annotated sentences for training when no labelled data is available. All values are randomly generated.

In a template, `#` is a digit, `%` a digit from 2 to 9, `^` a hexadecimal digit and `~` a letter. A trailing `!` is
a valid Luhn check digit and a trailing `?` an invalid one.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from martkit.llm.expressions import let
from martkit.llm.pii.candidates import CARD, EMAIL, IP, PHONE, luhn_remainder
from martkit.operators.frames import literal_structs

PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "%": digits[2:],
    "^": digits + "abcdef",
    "~": ascii_lowercase,
}

# Templates that are PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    EMAIL: (
        "~~~~.~~~@~~~~~.com",
        "~~~~~ [at] ~~~~~~ [dot] org",
        "~~~~##[at]~~~~.net",
        "~~~(at)~~~~~~~(dot)~~",
        "~~~~.~~~~~ (at) ~~~~ (dot) ~~~~~~~ (dot) com",
        "~~~~~ {at} ~~~~~~.~~~",
        "~~~~ at ~~~~~~~ dot com",
        "~~~ dot ~~~~~ AT ~~~~ DOT edu",
        "~~~~~~ @ ~~~~~.de",
        "~~~~@~~~~~~[.]com",
    ),
    IP: (
        "1##.%#.1##.%",
        "%#.1##.%#.1##",
        "1##[.]%#[.]#[.]1##",
        "%#.1##.%#[.]2#",
        "1## dot %# dot # dot %#",
        "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^:^^:0:^^^^:^^:^^^^:^",
        "2^^^:^^^::^",
        "fe80::^^^^:^^^:^^^^:^^^^",
        "2^^^:^^^:^^^^::^^^^:^^^:^^^^",
    ),
    CARD: (
        "4##############!",
        "4### #### #### ###!",
        "52##-####-####-###!",
        "4###.####.####.###!",
        "6011 #### #### ###!",
        "37############!",
        "34## ###### ####!",
        "36##-######-###!",
    ),
    PHONE: (
        "(%##) %##-####",
        "(%##)%##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "+1 (%##) %##-####",
        "+%# ## #### ####",
        "+%#/###/#######",
        "+%##########",
        "00%# ### #######",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%.##.##.##.##",
        "(0%#) #### ####",
        "0%##/#######",
    ),
}

# Templates that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    EMAIL: ("~~~~ at ~~~~~~.com", "~~~~~~~ at ~~~.~~~~~.org"),
    CARD: ("4###########!",),
    PHONE: (
        "%##-####",
        "%#########",
        "0%########",
        "%## %## ####",
        "%## ### ###",
        "%### ####",
        "%## ## ## ##",
    ),
}

# Hard negatives: templates that resemble PII but are not.
NEGATIVE_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "0%/1#/20##",
        "0%.0%.20##",
        "20##-0%-1# 1#:3#:2#",
        "19##-20##",
        "(19##-19##)",
    ),
    *(
        "20## 20## 20##",
        "#.#######",
        "%#.###### %#.####",
        "+#.######",
        "0.########",
        "% ### ###",
        "%#.###.###.###",
    ),
    *(
        "# # # # # # # #",
        "1# %# 1# %# #",
        "1#########",
        "1############",
        "#######",
        "978##########",
    ),
    *(
        "4##############?",
        "4### #### #### ###?",
        "52##-####-####-###?",
        "37############?",
        "4#################?",
    ),
    *(
        "#### #### #### #### #### ####",
        "+% ### ###",
        "+%# #### #### #### ####",
        "#####-####",
        "978-#-###-#####-#",
    ),
    *(
        "9##.%#.1##.%",
        "1#.#.7##.1#",
        "1##.1##.%#.4##",
        "1#:3#:2#",
        "^^:^^:^^:^^:^^:^^",
        "#:#:#",
        "a::b#",
        "#::#",
    ),
    *(
        "~~~~ at ~~~~~.~~~~~",
        "~~~~~~ at #.##",
        "~~~ @ ##.##",
        "~~~~~ at ~~~ dot ~~~~~~",
        "~~~~ at ~.~",
    ),
)

POSITIVE_PREFIXES = {
    EMAIL: (
        "Email: ",
        "Please write to ",
        "contact ",
        "Kontakt: ",
        "Courriel : ",
        "Correo: ",
    ),
    IP: ("IP ", "the server at ", "last login from ", "client address: "),
    CARD: ("Card number: ", "paid with Visa ", "Kreditkarte ", "carte ", "tarjeta: "),
    PHONE: (
        "Phone: ",
        "Call us on ",
        "Tel. ",
        "my mobile is ",
        "Telefon ",
        "Téléphone : ",
        "teléfono ",
        "Fax ",
    ),
}
NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "It was ",
    "see below:\n",
    "und der ",
    "pour les ",
    "con el ",
    "| ",
)
NEGATIVE_PREFIXES = (
    "Order ",
    "invoice no. ",
    "ISBN ",
    "Serial: ",
    "version ",
    "Total: $",
    "ref ",
    "Rechnung ",
    "Visit ",
)
NEUTRAL_SUFFIXES = ("", ".", " and so on", ", thanks", "\nNext line", " oder", " |")
UNIT_SUFFIXES = (" euros", " people", " bytes", " km", " views")


def generate_annotated_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate `count` sentences as `text`, each annotated with its PII `spans`. The output is deterministic."""
    cases = [
        (
            None,
            template,
            NEUTRAL_PREFIXES + NEGATIVE_PREFIXES,
            NEUTRAL_SUFFIXES + UNIT_SUFFIXES,
        )
        for template in NEGATIVE_TEMPLATES
    ]
    cases += [
        (None, template, POSITIVE_PREFIXES[CARD], NEUTRAL_SUFFIXES)
        for template in NEGATIVE_TEMPLATES
        if template.endswith("?")
    ]
    punctuated_templates = [
        template for template in NEGATIVE_TEMPLATES if set(template) & set(".:-")
    ]
    cases += [
        (
            None,
            template,
            POSITIVE_PREFIXES[PHONE] + POSITIVE_PREFIXES[IP],
            NEUTRAL_SUFFIXES,
        )
        for template in punctuated_templates
    ]
    for kind, templates in UNAMBIGUOUS_TEMPLATES.items():
        for prefixes in (NEUTRAL_PREFIXES, POSITIVE_PREFIXES[kind]):
            cases += [
                (kind, template, prefixes, NEUTRAL_SUFFIXES) for template in templates
            ]
    for kind, templates in AMBIGUOUS_TEMPLATES.items():
        cases += [
            (kind, template, POSITIVE_PREFIXES[kind], NEUTRAL_SUFFIXES)
            for template in templates
        ]
        cases += [
            (
                None,
                template,
                NEUTRAL_PREFIXES + NEGATIVE_PREFIXES,
                NEUTRAL_SUFFIXES + UNIT_SUFFIXES,
            )
            for template in templates
        ]

    schema = {
        "kind": "string",
        "format": "string",
        "openings": "array<string>",
        "closings": "array<string>",
    }
    case = literal_structs(schema, cases)[(col("id") % len(cases)).cast("int")]
    examples_df = (
        spark.range(count)
        .select("id", inline(array(case)))
        .select(
            "kind",
            _choose_by_hash(col("openings"), lit(-1)).alias("opening"),
            _fill_template(col("format")).alias("value"),
            _choose_by_hash(col("closings"), lit(-2)).alias("closing"),
        )
    )
    start = length("opening")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = when(col("kind").isNotNull(), array(span)).otherwise(array())
    return examples_df.select(
        concat("opening", "value", "closing").alias("text"), spans.alias("spans")
    )


def _choose_by_hash(choices: Column | Sequence[str], salt: Column) -> Column:
    choices = choices if isinstance(choices, Column) else split(lit(choices), "")
    return choices[pmod(F.hash("id", salt), size(choices))]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = [
            when(char == placeholder, _choose_by_hash(alphabet, index))
            for placeholder, alphabet in PLACEHOLDER_ALPHABETS.items()
        ]
        return coalesce(*replacements, char)

    def fill_check_digit(value: Column) -> Column:
        checksum_error = when(value.endswith("?"), 1 + col("id") % 9).otherwise(0)
        check_digit = (
            10 - luhn_remainder(concat(value, lit("0"))) + checksum_error
        ) % 10
        return regexp_replace(value, lit("[!?]$"), check_digit.cast("string"))

    return let(
        array_join(transform(split(template, ""), fill_placeholder), ""),
        fill_check_digit,
    )
