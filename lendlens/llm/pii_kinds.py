"""PII kind definitions: candidate patterns and the rules used by the labeling functions.

Patterns are Java regular expressions, written to match in linear time without stack growth:
quantifiers are possessive or bounded, and a match cannot start inside a run that already failed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    `pattern` extracts candidates from texts containing any of the space-separated substrings in
    `needs`. `is_sound` validates a candidate's format, `known` and `harmless` are positive and
    negative gazetteers matched at its start, and `cues` are context words that precede it. A valid
    candidate of a `base` kind is always PII; the classifier decides all others.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    is_sound: Callable[[Column], Column] | None = None
    known: str | None = None
    harmless: str | None = None
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    reversed_digits = F.reverse(F.split(_extract_digits(value), "").cast("array<int>"))
    terms = F.transform(
        reversed_digits, lambda d, i: d + i % 2 * (d - 9 * (d > 4).cast("int"))
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: rotate by four, map A-Z to 10-35, and expect 1 modulo 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


def _match_or_abstain(pattern: str) -> Callable[[Column], Column]:
    """Build a format validator that returns true on a match and null (abstain) otherwise."""
    return lambda value: F.when(value.rlike(pattern), True)


_DIGIT = "0 1 2 3 4 5 6 7 8 9"
_PHONE_CUES = "call|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = (
    "Alice|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|"
    "François|Hans|Isabel|Jacques|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|"
    "Klaus|Laura|Linda|Luis|Manuel|Maria|María|Marie|Mary|Michael|Michel|Monika|Nathalie|"
    "Patricia|Paul|Peter|Pierre|Richard|Robert|Sabine|Sarah|Sophie|Stefan|Susan|Thomas|William"
)
# Context words indicating that the following number or code is not PII.
NEGATIVE_CUES = (
    "build|checksum|commit|invoice|isbn|order|release|serial|sku|tracking|version"
)
# Words allowed between a cue and the candidate, as in "call me at".
LINK_WORDS = "address|am|at|est|id|is|ist|me|no|number|on|us|was"

# This order breaks ties between spans with the same start offset.
KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact|correo|courriel|e-?mail|mailto|write to",
        is_sound=lambda value: F.lit(True),
        known=r"(?i).*\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
        harmless="(?i)(?:info|no-?reply|support)@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        needs=_DIGIT,
        cues="address|client|host|ip|server",
        is_sound=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        harmless=r"(?:0|127|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        needs=_DIGIT,
        cues="amex|card|carte|kreditkarte|mastercard|tarjeta|visa",
        is_sound=_is_card_number,
        known=r"(?:3[47][0-9]{2}|4[0-9]{3}|5[1-5][0-9]{2}|6011)[ -]",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        cues=_PHONE_CUES,
        is_sound=lambda value: F.length(_extract_digits(value)).between(10, 15),
        known=r"\+(?:1|33|34|44|49)[ (.-].{9}",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![+0-9(][ .-]?.)[0-9]{2,4}+(?:\) ?|[ ./-])"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}+(?![ -]?[0-9])",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        is_sound=_match_or_abstain(
            r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}$"
        ),
        harmless=r"\(?8(?:00|77|88)\b",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs=_DIGIT,
        cues="social security|ssn|taxpayer",
        is_sound=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=_DIGIT,
        cues="account|compte|cuenta|iban|konto",
        is_sound=_is_iban,
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![0-9.].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-9]{1,2}[./][0-9]{4})\b",
        needs=_DIGIT,
        cues="birth|birthday|born|dob|geboren|nacid[ao]|née? le",
    ),
    PiiKind(
        "address",
        r"[0-9](?<!\w.)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        needs=_DIGIT,
        cues="address|lives? at|resides? at|ship to",
        known=r".* (?:Ave|Avenue|Boulevard|Drive|Lane|Rd|Road|St|Street)\b",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Dr|Frau|Herr|Madame|Mr|Mrs|Ms)"
        r"(?: \p{Lu}\p{Ll}++){1,3}+",
        needs="",
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name is|señora?|signed",
        known=rf"(?:\p{{L}}+ )?(?:{_GIVEN_NAMES}) ",
        harmless=r".*\b(?:Airport|Avenue|Company|Foundation|Licen[cs]e|Road|Street|University)\b",
    ),
    PiiKind(
        "credential",
        r"""[\w/+-](?<=[=:"'].|[=:] .)(?=[\w/+-]{7})(?<=[0-9]|(?=[A-Za-z_/+-]*+[0-9]))[\w/+-]++""",
        needs="= :",
        cues="api.?key|passphrase|passwd|password|passwort|secret|token",
    ),
    PiiKind(
        "access_key",
        r"AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{20,}+",
        needs="AKIA ghp_ xox",
        cues="credentials?|key|token",
        is_sound=lambda value: F.lit(True),
        harmless=".*(?:EXAMPLE|XXXXXX)",
    ),
)
