"""Text normalisation, lowercasing and splitting that match the Unicode versions used by the ``tokenizers`` library.

Release 0.23 uses Unicode 9 for NFC, Unicode 16 for letter and number categories, and Unicode 17 for lowercasing. The
tables below list the differences from Python 3.13 and ``regex``. Only text with these characters takes the slow path.
"""

from __future__ import annotations

import re
import unicodedata

import regex

# Characters added after Unicode 9 that NFC would reorder, compose or decompose.
_NEWER_UNICODE_MARKS = """
    7FD 898-89F 8CA-8D3 9FE C3C D3B-D3C EBA 1715 1ABF-1ACE 1DF6-1DFA A82C 10D24-10D27 10EAB-10EAC 10EFD-10EFF
    10F46-10F50 10F82-10F85 11070 1133B 1145E 11839-1183A 11930 11938 1193D-1193E 11943 119E0 11A34 11A47 11A99 11D42
    11D44-11D45 11D97 11F41-11F42 16FF0-16FF1 1E08F 1E130-1E136 1E2AE 1E2EC-1E2EF 1E4EC-1E4EF
"""
# Letters and numbers added after Unicode 16.
_NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
# Uppercase-to-lowercase mappings added in Unicode 16 and 17.
_NEWER_UNICODE_LOWERCASE_MAP = {
    **{upper: upper + 1 for upper in (0x1C89, 0xA7CC, 0xA7CE, 0xA7D2, 0xA7D4, 0xA7DA)},
    0xA7CB: 0x264,
    0xA7DC: 0x19B,
    **{upper: upper + 32 for upper in range(0x10D50, 0x10D66)},
    **{upper: upper + 27 for upper in range(0x16EA0, 0x16EB9)},
}


def _to_char_class(ranges: str) -> str:
    """Convert hexadecimal code point ranges to the body of a regex character class."""
    return "".join(
        "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
        for hex_range in ranges.split()
    )


def _compile_char_class(char_class: str) -> re.Pattern:
    """Compile a pattern capturing one character of a sorted class. One comparison rejects code points below it."""
    return re.compile(f"([{char_class[0]}-\U0010ffff])(?<=[{char_class}])")


_NEWER_MARK_PATTERN = _compile_char_class(_to_char_class(_NEWER_UNICODE_MARKS))
_NEWER_LETTER_PATTERN = _compile_char_class(_to_char_class(_NEWER_UNICODE_LETTERS))
_NEWER_UPPERCASE_PATTERN = _compile_char_class(
    "".join(map(chr, sorted(_NEWER_UNICODE_LOWERCASE_MAP)))
)


def normalise_nfc(text: str) -> str:
    """Normalise text to NFC, except that marks added after Unicode 9 stay in place and block composition."""
    if unicodedata.is_normalized("NFC", text):
        return text
    return "".join(
        unicodedata.normalize("NFC", part) for part in _NEWER_MARK_PATTERN.split(text)
    )


def lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, so a capital sigma never becomes a final sigma."""
    text = text.replace("Σ", "σ").lower()
    return (
        text.translate(_NEWER_UNICODE_LOWERCASE_MAP)
        if _has_match(text, _NEWER_UPPERCASE_PATTERN)
        else text
    )


class WordPattern:
    """A word-splitting regex whose letter and number classes exclude characters added after Unicode 16."""

    def __init__(self, pattern: str) -> None:
        narrowed = re.sub(
            r"\\p\{[LN]\}",
            lambda match: f"[{match[0]}--[{_to_char_class(_NEWER_UNICODE_LETTERS)}]]",
            pattern,
        )
        self._plain = regex.compile(pattern)
        self._narrowed = regex.compile(narrowed, regex.V1)

    def findall(self, text: str) -> list[str]:
        """Split the text into words."""
        return (
            self._narrowed if _has_match(text, _NEWER_LETTER_PATTERN) else self._plain
        ).findall(text)


def _has_match(text: str, pattern: re.Pattern) -> bool:
    return not text.isascii() and pattern.search(text) is not None
