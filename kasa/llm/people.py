"""Candidates for names of people and for postal addresses in texts.

Neither follows a fixed pattern, so the patterns here are wide: capitalised words
in a row, and a number beside capitalised words.  Three labelers vote on each
candidate; who is right is decided over the whole corpus (``personal_data``).
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

#: Common given names of several languages.
GIVEN_NAMES = frozenset("""Adam Ahmet Aisha Alexander Ali Alice Amina Amy Ana Andrea Andrew Angela Anna Antonio Anthony
    Arthur Ayşe Barbara Ben Benjamin Brian Carlos Carmen Caroline Catherine Charles Charlotte Chen Chloe Christian
    Christine Christopher Claire Clara Daniel David Deborah Diana Diego Dmitri Edward Elena Elif Elizabeth Ella Emily
    Emma Eric Eva Fatima Fatma Felix Fernando Francesca Francisco Frank Franz George Giulia Giuseppe Grace Greta Hannah
    Hans Harry Helen Henry Hiroshi Hugo Ibrahim Igor Ines Ingrid Isabel Ivan Jack James Jan Jane Javier Jean Jennifer
    Jessica Joan Johann John Jonas Jose José Joseph Juan Julia Julie Karen Karl Kate Katharina Kevin Klaus Laura Lea Leon
    Linda Lisa Louis Lucas Lucia Luis Luke Marco Margaret Maria María Marie Mark Markus Martin Mary Matthew Max Mehmet
    Michael Michelle Miguel Mohammed Monika Mustafa Nancy Natalia Nicolas Nina Noah Olga Oliver Olivia Omar Oscar Pablo
    Patricia Patrick Paul Pedro Peter Petra Philip Pierre Priya Rachel Raj Rebecca Richard Robert Rosa Ruth Samuel Sandra
    Sara Sarah Simon Sofia Sophie Stefan Stephen Susan Thomas Ursula Victor Wei William Yusuf Zeynep""".split())
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Professor|Sir|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Signor|Signora|Bay|Bayan"
#: Words before a name, and words after one.
NAME_CUES = frozenset("""attn author by called contact customer dear employee from kind mein moi name named nom nombre
    patient regards signed sincerely tenant wife husband soy ich bin""".split())
NAME_VERBS = frozenset("""born called died lived lives married says said signed told works worked writes wrote wohnt sagte
    habite dijo vive""".split())
#: Words that end or begin the name of a street, and endings of such words.
STREET_WORDS = frozenset("""alley allee avenida ave avenue blvd boulevard caddesi calle chaussée close court crescent drive
    gasse lane paseo piazza place platz plaza quai rd road rue ruelle sokak square st street strasse straße terrace via
    viale way weg""".split())
STREET_ENDINGS = ("allee", "gasse", "platz", "strasse", "straße", "weg")
ADDRESS_CUES = frozenset("""address adresse adres dirección indirizzo live lives living located office resides residing
    ship visit wohnhaft wohnt habite vive deliver delivered""".split())

_CAPITAL = r"[A-ZÀ-ÖØ-ÞĆČĞİŁŃŐŘŚŞŠŰŹŻŽ]"
_WORD = rf"{_CAPITAL}(?:['’-]?[^\W\d_A-ZÀ-ÖØ-Þ]|['’-]?{_CAPITAL}(?=[^\W\d_A-ZÀ-ÖØ-Þ]))++(?!\w)"
_LINK = r"(?: (?:al|bin|da|de|del|den|der|di|du|la|van|von)\b)*+ "
_NEXT = rf"{_LINK}(?:{_WORD}|{_CAPITAL}\.)"
_NAME = re.compile(rf"(?<![\w'’-])(?:(?:{TITLES})\.? {_WORD}(?:{_NEXT})*+|(?:{_WORD}|{_CAPITAL}\.)(?:{_NEXT})++)")
_TITLE = re.compile(rf"(?:{TITLES})\.? ")
_STREET = rf"(?:(?:rue|calle|via|avenue|avenida){_LINK})?{_WORD}\.?(?:{_LINK}{_WORD}){{0,3}}+"
_TOWN = rf"(?:,? {_WORD}(?: {_WORD})?+)?+(?:,? [A-Z]{{2}})?+,? [0-9]{{4,6}}(?![0-9])(?: {_WORD})?+"
_ADDRESS = re.compile(rf"(?<![\w.,'’-])(?:[0-9]{{1,5}}[A-Za-z]?,? {_STREET}|{_STREET} [0-9]{{1,5}}[a-z]?(?!\w|\.[0-9]))(?P<town>{_TOWN})?+")
_LAST_WORDS = re.compile(r"[^\W\d_]+")
_NEAR = 60
_MOST_WORDS = 4


def _words_before(text: str, start: int, many: int) -> list[str]:
    """The last words of the same line before ``start``, in lower case."""
    line = text[max(0, start - 40):start].rpartition("\n")[2]
    return [w.lower() for w in _LAST_WORDS.findall(line)[-many:]]


def _signs(votes: tuple[bool, bool, bool], words: int) -> int:
    """Three votes and a class of length, packed as ``personal_data.train`` reads them."""
    return sum(bool(v) << k for k, v in enumerate(votes)) + 8 * min(words, 7)


def addresses(text: str) -> list[tuple[int, int, int]]:
    """(start, end, signs) of numbers beside capitalised words, with the town that follows.

    The labelers: a word for streets, a word before it that announces an address,
    and a post code with it."""
    found = []
    for m in _ADDRESS.finditer(text):
        street = text[m.start():m.start("town") if m["town"] else m.end()]
        words = [w.lower() for w in _LAST_WORDS.findall(street)]
        votes = (any(w in STREET_WORDS or w.endswith(STREET_ENDINGS) for w in words),
                 not ADDRESS_CUES.isdisjoint(_words_before(text, m.start(), 3)), m["town"] is not None)
        found.append((m.start(), m.end(), _signs(votes, len(words))))
    return found


def names(text: str, contacts: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, signs) of two to four capitalised words, or of fewer after a title.

    Words before the first given name don't belong to it ("Yesterday Jane Doe");
    longer rows of capitalised words are headings or lists.  The labelers: a known
    given name, a title or a word before it that announces a name, and a verb for
    people after it or one of the ``contacts`` (start, end), in order, close by."""
    starts, ends = [a for a, _ in contacts], sorted(b for _, b in contacts)
    found = []
    for m in _NAME.finditer(text):
        start, end = m.span()
        title = _TITLE.match(text, start)
        if title:
            start = title.end()
        words = text[start:end].split(" ")
        given = next((k for k, word in enumerate(words) if word in GIVEN_NAMES), None)
        if given:
            start += sum(len(word) + 1 for word in words[:given])
            words = words[given:]
        if not (title or len(words) > 1) or sum(not word.islower() for word in words) > _MOST_WORDS:
            continue
        after = _LAST_WORDS.match(text, end + 1)
        close = (bisect_left(starts, end) < bisect_right(starts, end + _NEAR)
                 or bisect_left(ends, start - _NEAR) < bisect_right(ends, start))
        votes = (given is not None, title or not NAME_CUES.isdisjoint(_words_before(text, start, 2)),
                 close or after and after[0] in NAME_VERBS)
        found.append((start, end, _signs(votes, len(words))))
    return found
