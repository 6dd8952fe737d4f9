"""Normalize obfuscated spellings used to evade word filters, such as homoglyphs and leetspeak."""

from __future__ import annotations

import re
import unicodedata

# Maps each Latin letter to the lowercase Cyrillic, Greek and phonetic letters that resemble it
# in either lowercase or uppercase form.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεё",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}

# Soft hyphen, zero-width space, non-joiner and joiner, word joiner and byte order mark.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Combining marks, such as strokes and underlines. Marks that form a letter like "ñ" are composed
# by NFKC first and therefore preserved, since they distinguish words.
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

# Maps each letter to the digits and symbols substituted for it. "1" is used for both "i" and
# "l", so those two letters are treated as equivalent.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!|l",
    "o": "0",
    "s": "5$",
    "t": "7+",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_OBFUSCATION_PATTERN = re.compile(
    f"[{''.join(_HOMOGLYPH_TO_LATIN)}{INVISIBLE_CHARS}{COMBINING_MARKS}]"
)
_LEET_TRANSLATION_TABLE = bytes.maketrans(
    "".join(LEET_SUBSTITUTIONS.values()).encode(),
    "".join(
        letter * len(substitutes) for letter, substitutes in LEET_SUBSTITUTIONS.items()
    ).encode(),
)


def normalize_homoglyphs(text: str) -> str:
    """Lowercase the text, map styled letters and homoglyphs to Latin, and collapse whitespace."""
    normalized = unicodedata.normalize("NFKC", text).lower()
    if not normalized.isascii():
        normalized = _OBFUSCATION_PATTERN.sub(
            lambda match: _HOMOGLYPH_TO_LATIN.get(match[0], ""), normalized
        )
    return " ".join(normalized.split())


def normalize_leetspeak(text: str) -> str:
    """Replace leetspeak digits and symbols with letters, preserving the text's length."""
    return text.encode().translate(_LEET_TRANSLATION_TABLE).decode()


def fold(text: str) -> str:
    """Return the canonical form in which obfuscated variants of a term compare equal."""
    return normalize_leetspeak(normalize_homoglyphs(text))
