"""Text canonicalisation that makes all copies of a licence compare equal."""

import re

LINE_START = r"^[^\w(©\n]*+"
# A copyright notice ends after the holder's name: at the end of a sentence or line, or before a licensing keyword.
COPYRIGHT_HOLDER_END = (
    r"(?<=[^\W\d]{2})[.;](?=\s)|$|(?=\b(?:all rights|licen[cs]ed?|released|distributed|available|permission"
    r"|spdx|use|(?:non-?)?commercial|not?|only|may|must|this)\b)"
)
COPYRIGHT_NOTICE = re.compile(
    rf"{LINE_START}(?:copyright[ \t]*+(?:\(c\)|©|\d{{4}})|©|\(c\)[ \t]*+\d{{4}}).*?(?:{COPYRIGHT_HOLDER_END})"
    r"(?:[ \t]+(?:(?:ltd|inc|kg)\b\.?|<\S+>))*",
    re.MULTILINE,
)
LIST_MARKER = re.compile(rf"{LINE_START}\(?(?:\d\d?|[a-z])[.)](?=[ \t])", re.MULTILINE)
# Normalise "Version 2.0", "v2" and "2" to the same value.
VERSION_WORD = re.compile(r"v(?:ersion)?(?=\W*+\d)")
VERSION_ZERO = re.compile(r"\.(?<=\d\.)0(?!\d)")
SPDX_TAG = "spdx-license-identifier:"
SPDX_LINE = re.compile(f"{SPDX_TAG}.*")
SPDX_OPERATOR = re.compile(r"\s(?:or|and|with)\s")
NON_WORD_PATTERN = re.compile(r"[^\w\n]+")
ASCII_NON_WORD_BYTES = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and chr(byte) != "\n"
)
RIGHTS_RESERVED = "allrightsreserved"
# Phrases before and after the copyright holder's name in BSD- and MIT-style licences.
HOLDER_DELIMITERS = [
    ("neither the name of", "nor the names"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
]
HOLDER_PATTERNS = [
    re.compile(rf"(?s)({start})\W.{{1,200}}?(\W{end})".replace(" ", r"\W+"))
    for start, end in HOLDER_DELIMITERS
]
# Maps equivalent spellings in licence texts to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}


def canonicalise_lines(text: str) -> list[str]:
    """Return lowercased lines without copyright notices, holder names, list markers, punctuation or whitespace.

    Spelling variants are normalised, and SPDX expressions are split into one line per licence.
    """
    text = text.lower().replace("&", "and")
    if "copyright" in text or "(c)" in text or "©" in text:
        text = COPYRIGHT_NOTICE.sub("", text)
    if "liable" in text:
        for pattern in HOLDER_PATTERNS:
            text = pattern.sub(r"\1\2", text)
    text = SPDX_LINE.sub(
        lambda match: SPDX_OPERATOR.sub(f"\n{SPDX_TAG}", match[0]), text
    )
    text = VERSION_ZERO.sub("", VERSION_WORD.sub("", LIST_MARKER.sub("", text)))
    canonical_text = NON_WORD_PATTERN.sub(
        "", text.encode().translate(None, ASCII_NON_WORD_BYTES).decode()
    )
    for variant, replacement in SPELLING_VARIANTS.items():
        canonical_text = canonical_text.replace(variant, replacement)
    return canonical_text.split("\n")


def join_canonical_lines(lines: list[str]) -> str:
    """Concatenate canonical lines into one string.

    "All rights reserved" is dropped as part of the copyright notice, unless it is the only content.
    """
    return "".join(line.replace(RIGHTS_RESERVED, "") for line in lines) or "".join(
        lines
    )
