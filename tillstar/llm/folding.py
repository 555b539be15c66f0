"""Normalise obfuscated words, so that ``1d10t``, ``ＩＤＩＯＴ`` and Cyrillic ``іdіоt`` all fold to ``idiot``.

Accented letters are preserved, because an accent is often the only difference between an insult and a harmless word.
"""

from __future__ import annotations

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs of Latin letters. The upper- and lower-case forms of a character may map to
# different letters.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВβΒь",
    "c": "сСϲϹ",
    "d": "ԁđĐ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏłŁ",
    "m": "мМΜ",
    "n": "ηΝп",
    "o": "оОοΟσøØ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols that replace letters in leetspeak.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3€",
    "g": "9",
    "i": "1",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_LOOKALIKE_TO_LETTER = {
    lookalike: letter
    for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
    for letter in table
    for lookalike in table[letter]
}
# "!" and "|" are treated as letters only inside a word.
_IN_WORD_STROKE_PATTERN = re.compile(r"[!|](?<=\w.)(?=\w)")
_FORMAT_CHAR_CATEGORY = "Cf"
# Combining marks that remain after NFC composition are decorative, such as strikethrough.
_COMBINING_MARKS = range(0x300, 0x370)


class _LazyFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        normalised = unicodedata.normalize("NFKC", character)
        if normalised == character:
            normalised = character.casefold()
        category = unicodedata.category(character)
        if character in _LOOKALIKE_TO_LETTER:
            folded = _LOOKALIKE_TO_LETTER[character]
        elif category == _FORMAT_CHAR_CATEGORY or code_point in _COMBINING_MARKS:
            folded = ""
        elif normalised != character:
            folded = normalised.translate(self)
        else:
            folded = character if category[0] in "LMN" else " "
        self[code_point] = folded
        return folded


_FOLDING_TABLE = _LazyFoldingTable()


def fold_and_tokenize(text: str) -> list[str]:
    """Split text into lower-case words, removing invisible characters and mapping look-alikes to Latin letters."""
    return (
        _IN_WORD_STROKE_PATTERN.sub("i", unicodedata.normalize("NFC", text))
        .translate(_FOLDING_TABLE)
        .split()
    )
