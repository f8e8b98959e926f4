"""Synthetic labelled sentences for training the PII model when no annotated data is available.

Each sentence consists of a prefix, a value generated from a mask, and a suffix. In a mask, ``#`` is a digit, ``~`` an
optional digit, ``%`` a hex digit, ``&`` a hex letter, ``?`` a letter, ``*`` a letter or digit, ``!`` a Luhn check
digit, and ``^^`` the IBAN check digits. All values are fictitious.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixverdict.llm.pii_candidates import extract_digits, iban_remainder, passes_luhn
from pixverdict.operators.partitioning import compute_once

N_SENTENCES = 8_000

_EMPTY_PLACEHOLDER = "∅"
_ALPHABETS = {
    "#": string.digits,
    "~": string.digits + 10 * _EMPTY_PLACEHOLDER,
    "%": string.hexdigits,
    "&": "abcdef",
    "?": string.ascii_letters,
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_PREFIXES = ("", "It was ", "They wrote down ", "See ", "und dann ", "Notes:\n")
_NON_PII_PREFIXES = (
    "Order ",
    "Invoice no. ",
    "Tracking number: ",
    "Serial ",
    "Ticket #",
    "ISBN ",
    "Part ",
    "Ref: ",
)
_CARD_PREFIXES = (
    "Card number: ",
    "Paid with Visa ",
    "my credit card is ",
    "Kreditkarte ",
)
_PHONE_PREFIXES = ("Call ", "Phone: ", "Tel. ", "My mobile is ", "Teléfono: ", "Fax ")
_QUOTED_SECRET_PREFIXES = ('secret = "', "api_key: '", '"password": "', 'AUTH_TOKEN="')
_SECRET_ASSIGNMENT_PREFIXES = (
    *_QUOTED_SECRET_PREFIXES,
    "password=",
    "Passwort: ",
    "export SECRET_KEY=",
    "Token: ",
)
_SUFFIXES = ("", ".", ", thanks.", " and so on", "\nMore below.", "!")

_AMBIGUOUS_CARD_MASKS = (
    "4###############",
    "5### #### #### ####",
    "################",
    "####-####-####-####",
)
_AMBIGUOUS_PHONE_MASKS = (
    "##########",
    "### ### ###",
    "###-####",
    "### ###~ ####",
    "0##~ #######",
    "0##/#######",
)
_UNAMBIGUOUS_PHONE_MASKS = ("###-###-####", "###.###.####", "0# ## ## ## ##")
_OPAQUE_TOKEN_MASKS = (
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "*#" + "*" * 22,
    "#" + "*" * 20 + "+" + "*" * 20 + "==",
    "%%%%%%%%-" * 3 + "%%%%",
)
_PASSWORD_MASKS = ("??????#~~~", "****#***$", "????-????-##", "**#*********")
_IBAN_MASKS = (
    "DE^^" + "#" * 18,
    "DE^^" + " ####" * 4 + " ##",
    "GB^^ BANK #### #### #### ##",
    "NL^^BANK##########",
)
_UNAMBIGUOUS_MASKS = {
    "email": (
        "????.##@?????.com",
        "???? [at] ????? [dot] org",
        "???(at)????.de",
        "???? at ???? dot com",
        "??é@?ü?.fr",
    ),
    "ip": (
        "1~~.1~~.#~.1~~",
        "2001:db8:%%%%:%%~~:%%%%:%~~~:%%%~:%%%%",
        "fe80::%%%%:%%~~",
        "2###:%%%~:%%~~::%%~~:#~~~",
    ),
    "card": (
        "4##############!",
        "5##############!",
        "37############!",
        "4### #### #### ###!",
        "6###.####.####.###!",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "+1-###-###-####",
        "(###) ###-####",
        *_UNAMBIGUOUS_PHONE_MASKS,
    ),
    "ssn": ("###-##-####",),
    "iban": (*_IBAN_MASKS, "FR^^" + " ####" * 5 + " ###", "NO^^" + "#" * 11),
    "secret": (
        "AKIA#" + "*" * 15,
        "ghp_#" + "*" * 35,
        "sk-#" + "*" * 31,
        "eyJ#" + ".".join(["*" * 24] * 3),
    ),
}
_NON_PII_MASKS = (
    *(
        "20##-0#-1#",
        "1#.0#.19##",
        "0#/2#/20##",
        "19##-20##",
        "1#:3#:5#",
        "#.#.##",
        "##.##",
        "###.###",
        "## ###",
    ),
    *(
        "##.###.###",
        "###-###",
        "##-##",
        "## ## ##",
        "978##########",
        "16###########",
        "3##.4##.##.##",
        "#####-####",
    ),
    *("%%:%%:%%:%%:%%:%%", "look at ??????.com", "## @ #.##", "?????? at ????.???"),
    *(
        "#~~.#~~.#~~.4##",
        "5##.#~~.#~~.#~~",
        "##~~ ##~~ ##~~",
        "##~~-##~~-##~",
        "#~~~.##~~~~~~~~~~~~~",
        "##~/##~~/##~",
    ),
)

# Each case is (PII kind or None, value masks, prefixes for which that label applies).
CASES = (
    *((kind, masks, _NEUTRAL_PREFIXES) for kind, masks in _UNAMBIGUOUS_MASKS.items()),
    ("card", _AMBIGUOUS_CARD_MASKS + _UNAMBIGUOUS_MASKS["card"], _CARD_PREFIXES),
    ("phone", _AMBIGUOUS_PHONE_MASKS + _UNAMBIGUOUS_MASKS["phone"], _PHONE_PREFIXES),
    (
        "ssn",
        ("#########", "### ## ####", "###-##-####"),
        ("SSN: ", "Social security number "),
    ),
    (
        None,
        _AMBIGUOUS_CARD_MASKS + _AMBIGUOUS_PHONE_MASKS + ("#########",),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        _AMBIGUOUS_CARD_MASKS
        + _AMBIGUOUS_PHONE_MASKS
        + _UNAMBIGUOUS_PHONE_MASKS
        + ("#########", "###-##-####"),
        _NON_PII_PREFIXES,
    ),
    (
        "secret",
        _OPAQUE_TOKEN_MASKS,
        (*_SECRET_ASSIGNMENT_PREFIXES, "Authorization: Bearer ", "The access key is "),
    ),
    ("secret", _PASSWORD_MASKS, _SECRET_ASSIGNMENT_PREFIXES),
    ("secret", ("????????", "????_??????", *_PASSWORD_MASKS), _QUOTED_SECRET_PREFIXES),
    (
        None,
        _OPAQUE_TOKEN_MASKS,
        (*_NEUTRAL_PREFIXES, "commit ", "Checksum: ", 'id = "', '"digest": "'),
    ),
    (
        None,
        ("??????", "?????????", "??.???????", "???_?????()"),
        ("The key: ", "password = ", "Token: "),
    ),
    (
        None,
        (
            "&&::&&&::&&&",
            "&&&&::&&:&&&",
            "???/20##/??????-??????-????",
            "AB##" + "#" * 14,
            "RX## #### ####",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (None, _NON_PII_MASKS, _NEUTRAL_PREFIXES),
    (None, _NON_PII_MASKS, _NON_PII_PREFIXES),
    (
        None,
        _NON_PII_MASKS[:7],
        ("Call on ", "Card valid until ", "The server runs ", "Phone bill: "),
    ),
)


def _choose_option(options: Column, *salt: Column | int) -> Column:
    """Choose an option deterministically by hashing the sentence's ``id`` with the salt."""
    return options[F.pmod(F.xxhash64("id", *map(F.lit, salt)), F.size(options))]


def _fill_mask(mask: Column, salt: int) -> Column:
    def fill_symbol(symbol: Column, i: Column) -> Column:
        charsets = {
            key: F.split(F.lit(alphabet), "") for key, alphabet in _ALPHABETS.items()
        }
        return F.coalesce(
            *(
                F.when(symbol == key, _choose_option(chars, salt, i))
                for key, chars in charsets.items()
            ),
            symbol,
        )

    return F.array_join(
        F.array_remove(F.transform(F.split(mask, ""), fill_symbol), _EMPTY_PLACEHOLDER),
        "",
    )


def _with_check_digit(value: Column) -> Column:
    candidates = F.transform(
        F.lit(list(string.digits)), lambda digit: F.replace(value, F.lit("!"), digit)
    )
    luhn_valid = F.filter(
        candidates, lambda candidate: passes_luhn(extract_digits(candidate))
    )
    iban_digits = F.format_string(
        "%02d", 98 - iban_remainder(F.replace(value, F.lit("^^"), F.lit("00")))
    )
    iban = F.replace(value, F.lit("^^"), iban_digits)
    return (
        F.when(value.contains("!"), luhn_valid[0])
        .when(value.contains("^^"), iban)
        .otherwise(value)
    )


def generate_example_sentences(
    spark: SparkSession, n_sentences: int = N_SENTENCES
) -> DataFrame:
    """Generate rows of ``text`` and ``spans`` of ``(kind, start, end)``. Some sentences contain a second value."""
    kinds, masks, prefixes = zip(*CASES)
    kinds = F.lit(list(kinds))
    masks = F.lit(list(map(list, masks)))
    prefixes = F.lit(list(map(list, prefixes)))
    case = F.col("id") % len(CASES)
    next_case = _choose_option(
        F.lit([*range(len(_UNAMBIGUOUS_MASKS)), *[None] * 3 * len(_UNAMBIGUOUS_MASKS)]),
        0,
    )
    examples = compute_once(
        spark.range(n_sentences, numPartitions=1),
        lead_in=_choose_option(prefixes[case], 1),
        kind=kinds[case],
        value=_fill_mask(_choose_option(masks[case], 2), 3),
        next_kind=kinds[next_case],
        next_value=_fill_mask(_choose_option(masks[next_case], 4), 5),
    )
    examples = compute_once(
        examples,
        **{name: _with_check_digit(F.col(name)) for name in ("value", "next_value")},
    )

    def build_span(kind_col: str, start: Column, value_col: str) -> Column:
        return F.struct(
            F.col(kind_col).alias("kind"),
            start.alias("start"),
            (start + F.length(value_col)).alias("end"),
        )

    first_span = build_span("kind", F.length("lead_in"), "value")
    first_text = F.concat(
        "lead_in", "value", F.regexp_extract("lead_in", r"[\"']\z", 0)
    )
    second_span = build_span("next_kind", F.length(first_text) + 1, "next_value")
    spans = F.filter(
        F.array(first_span, second_span), lambda span: span["kind"].isNotNull()
    )
    text = F.concat(
        F.concat_ws(" ", first_text, "next_value"),
        _choose_option(F.lit(list(_SUFFIXES)), 6),
    )
    return examples.select(text.alias("text"), spans.alias("spans"))
