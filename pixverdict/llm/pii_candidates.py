"""Spark expressions that extract candidate PII spans and the features used to classify them.

The patterns run in linear time and constant stack space on any text: repeated groups are possessive or bounded, and a
pattern that begins with an unbounded run can only match from the start of that run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixverdict.functions.columns import let

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 96
# Maximum number of characters between a cue word and the value, or list of values, that follows it.
MAX_CUE_DISTANCE = 28
# No PII value is shorter than "a@b.c". This avoids scoring most numbers in ordinary prose.
MIN_SPAN_CHARS = 5

# Cue words that precede each kind of PII, and cue words that precede non-PII numbers.
CUE_PATTERNS = {
    "email": "e-?mail|mail|contact|write to|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|server|client",
    "card": "card|visa|mastercard|amex|credit|debit|carte|kreditkarte|karte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|whatsapp|téléphone|tél|telefon|handy|teléfono|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|secret|key|apikey|bearer|password|passwd|pwd|passwort|mot de passe|contraseña",
}
NON_PII_CUE_PATTERN = "order|invoice|isbn|version|build|serial|sku|part|ticket|tracking|ref|reference|total|date|checksum|commit"
# Separators between list items.
LIST_SEPARATOR = r"(?:,? ?(?:or|and|oder|und|ou|et|o|y)\s|[,;/]\s?)"
# Prefixes of common access keys and JSON Web Tokens.
SECRET_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk[-_]|xox[abpr]-|eyJ"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def _is_card_number(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def iban_remainder(value: Column) -> Column:
    """Return the ISO 7064 remainder of an uppercase alphanumeric account number, which is 1 for a valid IBAN."""
    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
        lambda c: F.conv(c, 36, 10).cast("int"),
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost matches of a pattern. A match that passes ``rule`` is confirmed PII.

    ``sign`` is a much cheaper prefilter regex that every match contains, so texts without it skip the full pattern.
    """

    kind: str
    pattern: str
    rule: Callable[[Column], Column] | None = None
    sign: str = "[0-9]"


_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at | ?@ ?)"
_AT_PREFILTER = r"@|[ \[(]at[ \])]"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_SECRET_NAME_PATTERN = rf"(?iu:{CUE_PATTERNS['secret']})[\"']? ?"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        sign="@",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."),
            lambda octet: F.coalesce(octet.try_cast("int"), F.lit(256)) < 256,
        ),
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
    # Obfuscated or non-ASCII email addresses.
    CandidateGenerator(
        "email",
        rf"(?<![\pL0-9._+-])[\pL0-9._+-]++{_AT_PATTERN}[\pL0-9-]++(?:{_DOT_PATTERN}[\pL0-9-]++)++",
        sign=_AT_PREFILTER,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)",
        sign=":",
    ),
    # Standalone numbers, which the patterns above would merge with adjacent numbers.
    CandidateGenerator("card", r"(?<!\w)[0-9]{12,19}+(?!\w)"),
    CandidateGenerator(
        "card",
        r"(?<![\w-])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone", r"(?<![\w+])[0-9]{2,5}+(?:[ ./-][0-9]{2,8}+){1,4}(?!\w)"
    ),
    CandidateGenerator("ssn", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3}|[A-Z0-9]{1,3})?(?!\w)",
    ),
    # Long opaque tokens containing a digit, and values assigned to a name such as "password" or "token".
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}={0,2}",
    ),
    CandidateGenerator(
        "secret",
        rf"(?<=[=: \"'])(?<={_SECRET_NAME_PATTERN}[=:] ?[\"']?)[^\s\"']{{5,}}[^\s\"'.,;]",
        sign=f"[=:](?<={_SECRET_NAME_PATTERN}[=:])",
    ),
)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum, in O(log n) passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    strides = F.lit([1 << bit for bit in range(31)])
    return let(
        values,
        lambda array: F.aggregate(
            F.filter(strides, lambda n: n < F.size(array)), array, scan_step
        ),
    )


def _locate_matches(found: Column, generator: Column) -> Column:
    """Compute offsets for a generator's matches from the lengths of the matches and the gaps between them.

    All values in a list, regardless of its length, share the first value's ``lead_in`` context.
    """
    values, gaps = found["values"], found["gaps"]

    def init_state(value: Column, i: Column) -> Column:
        continues_list = (i > 0) & F.left(gaps[i], F.lit(MAX_CUE_DISTANCE)).rlike(
            rf"^ ?{LIST_SEPARATOR}\z"
        )
        return F.array(
            F.length(gaps[i]) + F.length(value), F.when(continues_list, 0).otherwise(i)
        )

    def merge_states(left: Column, right: Column) -> Column:
        return F.array(left[0] + right[0], F.greatest(left[1], right[1]))

    def build_candidate(state: Column, i: Column, contexts: Column) -> Column:
        end, list_start_index = state[0], state[1]
        return F.struct(
            generator.alias("generator"),
            F.lit([PII_KINDS.index(gen.kind) for gen in CANDIDATE_GENERATORS])[
                generator
            ].alias("kind"),
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            contexts[list_start_index].alias("lead_in"),
            contexts[i].alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    def build_candidates(contexts: Column) -> Column:
        return F.transform(
            running(F.transform(values, init_state), merge_states),
            lambda state, i: build_candidate(state, i, contexts),
        )

    left_contexts = F.transform(
        values, lambda _, i: F.right(gaps[i], F.lit(CONTEXT_CHARS))
    )
    return F.when(F.size(values) > 0, let(left_contexts, build_candidates)).otherwise(
        F.array()
    )


def find_candidates(text: Column) -> Column:
    """Return candidate spans from all generators for a non-null text. ``kind`` is an index into ``PII_KINDS``."""
    prefilters = sorted({generator.sign for generator in CANDIDATE_GENERATORS})

    def search(pattern: str, passes_prefilter: Column) -> Column:
        def with_gaps(values: Column) -> Column:
            return F.struct(
                values.alias("values"),
                F.when(F.size(values) > 0, F.split(text, pattern)).alias("gaps"),
            )

        return let(
            F.when(passes_prefilter, F.regexp_extract_all(text, F.lit(pattern), 0)),
            with_gaps,
        )

    def search_all(prefilter_hits: Column) -> Column:
        return F.array(
            [
                search(
                    generator.pattern, prefilter_hits[prefilters.index(generator.sign)]
                )
                for generator in CANDIDATE_GENERATORS
            ]
        )

    candidates = F.flatten(
        F.transform(
            let(
                F.array([text.rlike(prefilter) for prefilter in prefilters]), search_all
            ),
            _locate_matches,
        )
    )
    return F.filter(
        candidates, lambda span: span["end"] - span["start"] >= MIN_SPAN_CHARS
    )


def is_confirmed_by_rule(candidate: Column) -> Column:
    rules = (
        (i, generator.rule)
        for i, generator in enumerate(CANDIDATE_GENERATORS)
        if generator.rule
    )
    rule_results = (
        F.when(candidate["generator"] == i, rule(candidate["value"]))
        for i, rule in rules
    )
    return F.coalesce(*rule_results, F.lit(False))


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]

    def has_preceding_cue(cues: str) -> Column:
        earlier_values = rf"(?:[0-9][0-9 ().-]{{4,}}+{LIST_SEPARATOR}[+(]?)*+"
        return candidate["lead_in"].rlike(
            rf"(?iu)(?<!\pL)(?:{cues})s?(?!\pL)[^0-9]{{0,{MAX_CUE_DISTANCE}}}+{earlier_values}\z"
        )

    format_features = [
        candidate["generator"],
        candidate["kind"],
        F.length(value),
        F.length(extract_digits(value)),
        F.regexp_count(value, F.lit(r"[\pL0-9]+")),
        F.array_max(
            F.transform(F.split(value, r"[^\pL0-9]"), lambda group: F.length(group))
        ),
        F.length(F.regexp_extract(value, r"^[0-9]*", 0)),
        F.length(F.regexp_extract(F.reverse(value), r"^[0-9]*", 0)),
        _is_card_number(value),
        (candidate["kind"] == PII_KINDS.index("iban")) & (iban_remainder(value) == 1),
        value.rlike(f"^(?:{SECRET_PREFIXES})"),
        value.rlike(r"^[+(]"),
        value.startswith("0"),
        value.rlike(r"^[3-6]"),
        value.rlike(r"^(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}\z"),
        value.rlike(r"\S@\S|[\[(]at[\])]| dot "),
        *(value.contains(separator) for separator in (" ", "-", ".", "::")),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(candidate["kind"] == i, has_preceding_cue(CUE_PATTERNS[kind]))
                for i, kind in enumerate(PII_KINDS)
            )
        ),
        before.rlike(r"[=:] ?[\"']\z"),
        has_preceding_cue(NON_PII_CUE_PATTERN),
        before.rlike(r"[0-9][.,:/-]\z"),
        after.rlike(r"^[.,:/-][0-9]"),
    ]
    return F.array(
        [feature.cast("double") for feature in format_features + context_features]
    )
