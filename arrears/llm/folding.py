"""Normalise text to a skeleton form in which obfuscated spellings of a word compare equal."""

import re
import unicodedata

# Maps each Latin letter to the digits, symbols and Cyrillic, Greek or phonetic letters that
# resemble it. "l" and "i" are treated as one letter because "1" can represent either.
HOMOGLYPHS = {
    "a": "4аαɑᴀ",
    "b": "8вьβʙ",
    "c": "¢сϲᴄ",
    "d": "ԁđᴅ",
    "e": "3€еєεᴇ",
    "g": "69ɡɢ",
    "h": "нһʜ",
    "i": "1lіӏιıɩɪłʟ",
    "j": "јϳ",
    "k": "кκᴋ",
    "m": "мΜᴍ",
    "n": "пηΝɴ",
    "o": "0оοσøօᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "5ѕꜱ",
    "t": "7тτᴛ",
    "u": "υμսᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уүγΥʏ",
    "z": "2Ζᴢ",
}
# Symbols that may be letters or punctuation. Their markers are the only upper case in a skeleton.
AMBIGUOUS_SYMBOLS = {"!": "I", "|": "I", "@": "A", "$": "S"}
AMBIGUITY_MARKERS = "".join(dict.fromkeys(AMBIGUOUS_SYMBOLS.values()))

_CHAR_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | AMBIGUOUS_SYMBOLS
_TRAILING_MARKERS = re.compile(
    f"[{AMBIGUITY_MARKERS}](?<![{AMBIGUITY_MARKERS}]{{2}})[{AMBIGUITY_MARKERS}]*+(?= )"
)


class _SkeletonTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._skeleton, unicodedata.normalize("NFKD", chr(code_point)))
        )
        return self[code_point]

    @staticmethod
    def _skeleton(character: str) -> str:
        if letter := _CHAR_TO_LETTER.get(character) or _CHAR_TO_LETTER.get(
            character.lower()
        ):
            return letter
        if unicodedata.category(character) in ("Mn", "Me", "Cf"):
            return ""
        return (
            character.casefold() if unicodedata.category(character)[0] in "LMN" else " "
        )


_SKELETON_TABLE = _SkeletonTable()


def skeleton(text: str) -> str:
    """Return the case-folded words, padded with spaces, without accents or invisible characters.

    Homoglyphs are replaced with their Latin letters, and ambiguous symbols with their markers.
    """
    return " ".join(["", *text.translate(_SKELETON_TABLE).split(), ""])


def markers_to_letters(skeleton_text: str) -> str:
    """Replace every ambiguity marker in a skeleton with its lower-case letter."""
    for marker in AMBIGUITY_MARKERS:
        skeleton_text = skeleton_text.replace(marker, marker.lower())
    return skeleton_text


def spans_without_trailing_markers(skeleton_text: str) -> list[tuple[int, int]]:
    """Return the skeleton spans that remain after dropping word-final markers as punctuation."""
    spans, start = [], 0
    for match in (
        _TRAILING_MARKERS.finditer(skeleton_text)
        if any(m in skeleton_text for m in AMBIGUITY_MARKERS)
        else ()
    ):
        spans.append((start, match.start() - (skeleton_text[match.start() - 1] == " ")))
        start = match.end()
    return [*spans, (start, len(skeleton_text))]


def folded_words(text: str) -> list[str]:
    """Split text into skeleton words, treating ambiguous symbols as letters unless word-final."""
    skeleton_text = skeleton(text)
    return markers_to_letters(
        "".join(
            skeleton_text[start:end]
            for start, end in spans_without_trailing_markers(skeleton_text)
        )
    ).split()
