"""Transducers that deobfuscate text while tracking offsets into the original."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

# A transducer yields (start, end, replacement) edits in left-to-right order.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic letters, Greek letters and punctuation, paired with their ASCII lookalikes.
_HOMOGLYPHS = (
    ("АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ", "ABEKMHOPCTYXSIJaeopcyxsijhdqw"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ", "ABEZHIKMNOPTYXaikvopu"),
    ("‐‑‒–−。", "-----."),
)

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS["oh"] = "0"

# The words for "@" and "." in the same languages.
_AT = "at|ät|arobase|arroba"
_DOT = "dot|punkt|point|punto"


def _build_ascii_forms() -> dict[str, str]:
    """Build the ASCII folding table for the first two Unicode planes.

    Covers fullwidth and styled characters, non-ASCII digits, invisible characters and homoglyphs.
    """
    ascii_forms = {}
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        if category == "Cf":
            ascii_forms[character] = ""
        elif category == "Nd":
            ascii_forms[character] = str(unicodedata.decimal(character))
        elif (nfkc_form := unicodedata.normalize("NFKC", character)).isascii():
            ascii_forms[character] = nfkc_form
    for confusables, ascii_chars in _HOMOGLYPHS:
        ascii_forms.update(zip(confusables, ascii_chars, strict=True))
    return ascii_forms


_ASCII_FORMS = _build_ascii_forms()
_MAY_HAVE_ASCII_FORM = re.compile(r"[^\x00-\x7F\xC0-\xFF]")

_DIGIT_NAME = re.compile(rf"\b(?:{'|'.join(_DIGITS)})\b")
_DIGIT_SEPARATOR = re.compile(r",?\x20{1,3}|-")
# These are also an article and an exclamation, so they only count near another number word.
_AMBIGUOUS_DIGIT_WORDS = {"un", "oh"}
_NUMBER_WORDS = {*_DIGITS, *_DOT.split("|"), "plus"} - _AMBIGUOUS_DIGIT_WORDS
_WORD = re.compile(r"\w+")
_PLUS = re.compile(r"plus(?<!\wplus)\x20?(?=[0-9])")

_BRACKETED = re.compile(
    rf"[\[({{<]\x20?(?:(?P<at>@|{_AT})|\.|{_DOT})\x20?[\])}}>]\x20?"
)
_BARE_DOT = rf"\x20(?:{_DOT})\x20"
_BARE_AT = re.compile(rf"(?: (?:{_AT}) | @ ?|@ ?)(?=[a-z0-9-]++(?:\.\w|{_BARE_DOT}))")
_DOMAIN = re.compile(rf"(?:[a-z0-9-]++(?:\.|{_BARE_DOT})){{1,8}}[a-z]{{2,}}\b")
_SPELLED_DOT = re.compile(_BARE_DOT)
_SPELLED_DOT_IN_NUMBER = re.compile(rf"{_BARE_DOT}(?=[0-9])")
_USERNAME = re.compile(r"[a-z][._0-9][a-z0-9._]*(?<![._])\Z")
_DOTTED_NAME = re.compile(rf"(?<=[a-z0-9])(?:{_BARE_DOT}[a-z0-9._+-]++)++\Z")
# How many characters before an "at" to search for the local part of an email address.
_MAX_LOCAL_PART_LENGTH = 64
# Common top-level domains, excluding those that are also ordinary words.
_COMMON_TLD = re.compile(r"\b(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|ch|nl)\Z")


def homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that fold homoglyphs to ASCII and remove invisible characters."""
    if text.isascii():
        return
    for match in _MAY_HAVE_ASCII_FORM.finditer(text):
        if (ascii_form := _ASCII_FORMS.get(match[0])) is not None:
            yield *match.span(), ascii_form


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits to numerals ("four one five" -> "415")."""
    text = _lower_preserving_offsets(text)
    previous_end = None
    for match in _DIGIT_NAME.finditer(text):
        context = text[max(0, match.start() - 24) : match.end() + 24]
        if match[0] in _AMBIGUOUS_DIGIT_WORDS and _NUMBER_WORDS.isdisjoint(
            _WORD.findall(context)
        ):
            continue
        if previous_end and _DIGIT_SEPARATOR.fullmatch(
            text, previous_end, match.start()
        ):
            yield previous_end, match.start(), ""
        yield *match.span(), _DIGITS[match[0]]
        previous_end = match.end()


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Yield edits that restore bracketed symbols (" [at] " -> "@", "(dot)" -> ".")."""
    previous_end = 0
    for match in _BRACKETED.finditer(_lower_preserving_offsets(text)):
        start = match.start() - text.endswith(" ", previous_end, match.start())
        previous_end = match.end()
        yield start, previous_end, "@" if match["at"] else "."


def spelled_addresses(text: str) -> Iterator[Edit]:
    """Yield edits that restore spelled-out email addresses such as "jo dot li at example dot org".

    A bare "at" becomes "@" only after a username such as "jo.81", or before a spelled-out domain
    with a common TLD, so prose like "look at example.org" is unchanged.
    """
    text = _lower_preserving_offsets(text)
    previous_end = 0
    for at_match in _BARE_AT.finditer(text):
        domain = (
            _DOMAIN.match(text, at_match.end())
            if at_match.start() >= previous_end
            else None
        )
        if not domain:
            continue
        domain_dots = list(_SPELLED_DOT.finditer(text, *domain.span()))
        min_start = max(0, at_match.start() - _MAX_LOCAL_PART_LENGTH)
        username_match = _USERNAME.search(text, min_start, at_match.start())
        if (
            "@" in at_match[0]
            or username_match
            or (domain_dots and _COMMON_TLD.search(domain[0]))
        ):
            if local_part := _DOTTED_NAME.search(
                text, max(previous_end, min_start), at_match.start()
            ):
                # Words like "point" are common in prose, so require the domain to use them too.
                spellings = {" dot ", *(dot[0] for dot in domain_dots)}
                local_dots = _SPELLED_DOT.finditer(text, *local_part.span())
                yield from (
                    (*dot.span(), ".") for dot in local_dots if dot[0] in spellings
                )
            if at_match[0] != "@":
                yield *at_match.span(), "@"
            yield from ((*dot.span(), ".") for dot in domain_dots)
            previous_end = domain.end()


def signs_in_numbers(text: str) -> list[Edit]:
    """Return edits that restore symbols in numbers ("plus 44" -> "+44", "10 dot 0" -> "10.0")."""
    text = _lower_preserving_offsets(text)
    plus_edits = [(*match.span(), "+") for match in _PLUS.finditer(text)]
    dots = (match.span() for match in _SPELLED_DOT_IN_NUMBER.finditer(text, 1))
    return sorted(
        plus_edits
        + [(start, end, ".") for start, end in dots if text[start - 1].isdigit()]
    )


TRANSDUCERS = (
    homoglyphs,
    spelled_digits,
    bracketed_signs,
    spelled_addresses,
    signs_in_numbers,
)


class NormalisedText:
    """The `text` produced by a chain of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Iterable[Transducer] = TRANSDUCERS):
        self.text = source
        # One list of (new start, new end, start, end) per transducer that produced edits.
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span corresponding to `text[start:end]`."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        segments = []
        alignment = []
        read_offset = 0
        write_offset = 0
        for start, end, replacement in edits:
            segments += [self.text[read_offset:start], replacement]
            new_start = write_offset + start - read_offset
            read_offset = end
            write_offset = new_start + len(replacement)
            alignment.append((new_start, write_offset, start, end))
        if alignment:
            self.text = "".join([*segments, self.text[read_offset:]])
            self._alignments.append(alignment)


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map the character at `position` in the edited text to its span before the edits."""
    if edits_before := bisect_right(alignment, position, key=lambda edit: edit[0]):
        _, new_end, start, end = alignment[edits_before - 1]
        if position < new_end:
            return start, end
        position += end - new_end
    return position, position + 1


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase `text`, preserving offsets. Only dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()
