"""Patterns for candidate PII spans, and the weak labelers that vote on them.

The patterns use possessive quantifiers, and lookbehinds that stop a search from restarting inside a run of characters.
This does not change the matches, but keeps runtime linear and stack depth constant on input such as a million digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.spans import SpanPattern, dispatch_by_kind

# Gazetteers: common given names, titles, street suffixes, and markers of non-personal mailboxes, IP addresses and names.
GIVEN_NAMES = (
    "Alice|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|Hans|Isabel|"
    "James|Jane|Jean|Jennifer|Jessica|John|Joseph|Juan|Julia|Karen|Klaus|Laura|Linda|Lucas|Maria|Marie|Mary|Michael|"
    "Miguel|Monika|Olivia|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|William"
)
TITLES = r"(?:Mrs?|Ms|Dr|Prof|Sra?)\.|Herr|Frau|Madame|Monsieur"
STREET_WORDS = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Place"
ROLE_MAILBOXES = "abuse|admin|contact|info|no-?reply|postmaster|sales|support|webmaster"
RESERVED_NETWORKS = r"0|10|127|169\.254|192\.168|255"
INSTITUTIONS = (
    "Airport|Church|College|Foundation|GmbH|Hospital|Inc|Ltd|Museum|School|University"
)

# Known components of each kind, such as top-level domains, card issuer prefixes, calling codes and IBAN country codes.
KNOWN_PART_PATTERNS = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|de|es|fr|uk)$",
    "spelled_email": r"(?i)\W(?:com|org|net|edu|gov|io|de|es|fr|uk)$",
    "card": r"^(?:2[2-7]|3[04-8]|4|5[1-5]|6[0245])",
    "phone": r"^\+(?:1|7|3[0-49]|4[13-9]|5[1-8]|6[0-6]|8[1246]|9[0-5])",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FR|GB|IE|IT|NL|NO|PL|PT|SE)",
    "street": rf" (?:{STREET_WORDS})$",
    "name": rf"\b(?:{GIVEN_NAMES})\b|^(?:{TITLES})",
}

# Preceding words that make a span more (positive) or less (negative) likely to be PII.
POSITIVE_CONTEXT_PATTERN = (
    r"(?i)\b(?:account|address|call|card|contact|dear|e-?mail|fax|iban|ip|lives?|mobile|name|phone|reach|signed|"
    r"social security|ssn|tel|visa)\b"
)
NEGATIVE_CONTEXT_PATTERN = r"(?i)\b(?:build|invoice|isbn|item|model|order|part|release|serial|sku|tracking|version)\b[^.!?\n]*$"

BASE_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    SpanPattern("ip", r"(?<!\d)\d++\.\d++\.\d++\.\d++", needs=r"\d"),
    SpanPattern("card", r"\d(?:[\x20-]?\d)++", needs=r"\d"),
    SpanPattern("phone", r"\+\d[\x20().\d-]+\d", needs=r"\d"),
)
BASE_KINDS = tuple(pattern.kind for pattern in BASE_PATTERNS)
EXTENDED_PATTERNS = (
    SpanPattern(
        "local_phone",
        r"(?<![\d+])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        needs=r"\d",
    ),
    SpanPattern("ssn", r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)", needs=r"\d"),
    SpanPattern(
        "iban", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?", needs=r"\d"
    ),
    SpanPattern("ipv6", r"\p{XDigit}{1,4}(?::\p{XDigit}{1,4}){7}", needs=r"\d"),
    SpanPattern(
        "street",
        rf"\d{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{STREET_WORDS})\b",
        needs=r"\d",
    ),
    SpanPattern(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?\[at\] ?[\w-]++(?:(?: ?\[dot\] ?|\.)[\w-]++)++",
        needs=r"\[at\]",
    ),
    SpanPattern(
        "name",
        rf"(?=[A-Z])(?<!\p{{L}})(?:(?:{TITLES}|{GIVEN_NAMES}) ){{1,3}}\p{{Lu}}\p{{Ll}}++",
    ),
)
PATTERNS = BASE_PATTERNS + EXTENDED_PATTERNS

# Typical formatting for each kind.
COMMON_FORMATS = {
    "email": r"^[A-Za-z][\w.+-]*@",
    "ip": r"^(?:[1-9]\d{0,2}\.)(?:\d{1,3}\.){2}\d{1,3}$",
    "card": r"^(?:\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5})$",
    "phone": r"^\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}$",
    "local_phone": r"^(?:\(\d{3}\) |\d{3}-)\d{3}-\d{4}$",
}


def is_candidate(span: Column) -> Column:
    """Check whether a match should be labelled. Most digit runs are too short or long for a card or phone number."""
    num_digits = F.length(_extract_digits(span))
    return dispatch_by_kind(
        span,
        {"card": num_digits.between(12, 19), "phone": num_digits.between(7, 15)},
        True,
    )


def is_well_formed(span: Column) -> Column:
    """Check whether a candidate passes the range or checksum validation for its kind."""
    match = span["match"]
    digits = _extract_digits(span)
    rules = {
        "ip": F.forall(
            F.split(match, r"\."),
            lambda octet: octet.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)$"),
        ),
        "card": _passes_luhn(digits),
        "phone": F.length(digits) >= 9,
        "local_phone": digits.rlike("^[2-9]"),
        "ssn": ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        "iban": _passes_mod_97(F.replace(match, F.lit(" "))),
    }
    return dispatch_by_kind(span, rules, True)


def labeler_votes(span: Column) -> dict[str, Column]:
    """Return each labeler's vote: 1 for PII, -1 for non-PII, and 0 to abstain."""
    match = span["match"]
    before = span["before"]
    after = span["after"]
    non_personal_rules = {
        "email": match.rlike(f"(?i)^(?:{ROLE_MAILBOXES})@"),
        "ip": match.rlike(rf"^(?:{RESERVED_NETWORKS})\."),
        "name": F.concat(match, after).rlike(
            rf"^(?:\S+ ){{1,3}}(?:{INSTITUTIONS}|{STREET_WORDS})\b"
        ),
    }

    def vote_on_match(patterns: dict[str, str]) -> Column:
        return dispatch_by_kind(
            span, {kind: match.rlike(regex) for kind, regex in patterns.items()}, False
        ).cast("int")

    return {
        "regex_well_formed": F.when(is_well_formed(span), 1).otherwise(-1),
        "regex_usual_layout": vote_on_match(COMMON_FORMATS),
        "regex_filler_digits": -_extract_digits(span)
        .rlike(r"^(\d)\1{6,}+$|^0?123456789")
        .cast("int"),
        "gazetteer_known_part": vote_on_match(KNOWN_PART_PATTERNS),
        "gazetteer_impersonal": -dispatch_by_kind(span, non_personal_rules, False).cast(
            "int"
        ),
        "context_cue": before.rlike(POSITIVE_CONTEXT_PATTERN).cast("int"),
        "context_counter_cue": -before.rlike(NEGATIVE_CONTEXT_PATTERN).cast("int"),
        "context_inside_word": -(
            before.rlike(r"(?:\w|\d\.)\z") | after.rlike(r"^(?:\w|\.\d)")
        ).cast("int"),
    }


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span["match"], r"\D", "")


def _passes_luhn(digits: Column) -> Column:
    doubled_digit_sums = F.lit(
        [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    )  # Digit sum of 2 * d, indexed by d
    reversed_digits = F.reverse(F.split(digits, "")).cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled_digit_sums[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(iban: Column) -> Column:
    rotated = F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), "")
    values = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda remainder, n: (remainder * F.when(n > 9, 100).otherwise(10) + n)
            % 97,
        )
        == 1
    )
