"""Detect PII in text and generate a format-preserving surrogate for each value."""

import re
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address
from itertools import takewhile, zip_longest
from random import Random

# Common given names, grouped by script and gender. A name's surrogate comes from the same group.
GIVEN_NAMES = {
    "Latin, female": """Alice Barbara Camille Carmen Claire Elizabeth Emily Emma Fatima Greta Jane
        Jennifer Julia Laura Linda Lucía Maria Mary Olivia Patricia Priya Sarah Sophie Susan""",
    "Latin, male": """Ahmed Carlos Charles Daniel David Diego François George Hans James John José
        Joseph Juan Klaus Louis Michael Paul Peter Pierre Richard Robert Thomas William""",
    "Cyrillic, female": "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    "Cyrillic, male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    "Greek, female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    "Greek, male": "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
}
# Honorifics. A capitalised word that follows one is treated as a surname.
TITLES = (
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Miss",
    "Mme",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Sr",
    "Sra",
)
# Self-introduction phrases that precede a name.
INTRODUCTIONS = ("my name is", "full name:", "ich heiße", "je m'appelle", "me llamo")
# Street suffixes. These are not replaced.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace".split()
# Particles between the parts of a name. These are not replaced.
PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "den",
    "der",
    "di",
    "du",
    "la",
    "van",
    "von",
)
# Gendered surname suffixes, which surrogates preserve.
SURNAME_ENDINGS = """
    ova ov eva ev ska ski ová son dóttir ова ов ева ев ина ин ская ский ος ου ης ας
""".split()
# Each letter or digit is replaced from its own character class, so surrogates stay pronounceable.
ALPHABETS = (
    string.digits,
    *("aeiouy", "bcdfghjklmnpqrstvwxz"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "βγδζθκλμνξπρστφχψ"),
)
_HEX_DIGIT = "#"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
# One pattern per PII kind, in order of precedence. The group named for the kind captures the value.
PII_PATTERNS = (
    r"(?<![\w.%+-])(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++)+)",
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
    r"(?P<credential>(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,})",
    r"(?<![\w:-])(?P<mac>(?:[0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2})(?![:-]?\w)",
    r"(?<![\w:])(?P<ipv6>[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7})(?![:.]?\w)",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
    r"(?<![\w+])(?<![0-9]\.)(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
    r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
    r"\b(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})\b",
    rf"(?<!\w)(?<![0-9]\.)(?P<ip>(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN})(?!\w|\.[0-9])",
    r"(?<![\w+])(?P<phone>(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3}(?:[ .-]?\(?[0-9]\)?){7,12})\b",
    r"(?<![\w.,])(?P<street>[1-9][0-9]{0,4}+[A-Za-z]?(?: [A-Z][^\W\d_]++){1,3})"
    rf"(?= (?:{'|'.join(STREET_TYPES)})\b)",
)
_NAME_GROUPS = [names.split() for names in GIVEN_NAMES.values()]
_GIVEN_NAME_SET = frozenset(name for group in _NAME_GROUPS for name in group)
_NAME_PREFIXES = (*TITLES, *INTRODUCTIONS, *map(str.capitalize, INTRODUCTIONS))
_NAME_CUE_PATTERN = "|".join([*sorted(_GIVEN_NAME_SET), *_NAME_PREFIXES])
_PII_REGEX = re.compile("|".join(PII_PATTERNS))
_NAME_WORD_PATTERN = r"[^\W\d_]+(?:-[^\W\d_]+|['’][A-Z][^\W\d_]+)*"
_PARTICLES_PATTERN = f"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_NAME_PART_PATTERN = _PARTICLES_PATTERN + _NAME_WORD_PATTERN
_NAME_REGEX = re.compile(
    rf"\b({_NAME_CUE_PATTERN})(\.?) (?:[A-Z]\. )?(?=({_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN}){{0,2}}))"
)

# Prefilter with no false negatives, which RE2 evaluates in linear time.
PII_PREFILTER_PATTERN = rf"[0-9@]|[A-Fa-f][:-][A-Fa-f]|(?:{_NAME_CUE_PATTERN})\.? {_PARTICLES_PATTERN}\p{{Lu}}"

# After this many collisions, IP addresses may use any octets and variable-length values get longer.
_FORMAT_PRESERVING_ATTEMPTS = 4


@dataclass(frozen=True)
class Mention:
    """One occurrence of a PII value. All formatting variants share the same ``canonical`` text."""

    kind: str
    start: int
    written: str

    @property
    def canonical(self) -> str:
        """The value with case and separators normalised. Phone numbers keep the last ten digits."""
        if self.kind == "ip":
            return ".".join(str(int(octet)) for octet in self.written.split("."))
        if self.kind == "ipv6":
            return IPv6Address(self.written).compressed
        if self.kind == "phone":
            return re.sub(r"^\+[0-9]{1,3}\b|[^0-9]", "", self.written)[-10:]
        if self.kind in ("iban", "card", "ssn", "mac"):
            return re.sub("[ :-]", "", self.written).lower()
        return self.written.lower()

    @property
    def form(self) -> str:
        """The format a surrogate preserves: kind, prefix, class of each character, and suffix."""
        value = self.canonical
        prefix = value[: {"card": 1, "iban": 2}.get(self.kind, 0)]
        suffix = ""
        if self.kind == "email":
            suffix = value[value.rindex(".") :]
        elif self.kind == "surname":
            suffix = max(
                (e for e in SURNAME_ENDINGS if value[2:].endswith(e)),
                key=len,
                default="",
            )
        body = value[len(prefix) : len(value) - len(suffix)]
        if self.kind in ("credential", "mac", "ipv6") and not body.strip(
            string.hexdigits + ":"
        ):
            shape = re.sub("[^:]", _HEX_DIGIT, body)
        else:
            shape = "".join(_get_replacement_alphabet(c)[0] for c in body)
        return "\t".join((self.kind, prefix, shape, suffix))

    def rewritten(self, surrogate: str) -> str:
        """Format a canonical surrogate with this mention's separators and case."""
        if self.kind in ("iban", "card", "ssn", "phone"):
            stack = list(surrogate.upper())
            reversed_chars = [
                stack.pop() if stack and c.isalnum() else c
                for c in reversed(self.written)
            ]
            return "".join(reversed(reversed_chars))
        if self.kind == "mac":
            surrogate = self.written[2].join(re.findall("..", surrogate))
        elif (
            self.kind == "ipv6"
            and self.written.lower() == IPv6Address(self.written).exploded
        ):
            surrogate = IPv6Address(surrogate).exploded
        if self.written.isupper():
            return surrogate.upper()
        pairs = zip_longest(surrogate, self.written, fillvalue="")
        return "".join(new.upper() if old.isupper() else new for new, old in pairs)


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in ``text``, ordered by position.

    A name is up to three capitalised words after a known given name, title or introduction. Once
    detected, its parts are matched throughout the text. A street address is a house number and up
    to three capitalised words before one of ``STREET_TYPES``. A 16-digit number counts as a card
    even if it fails the Luhn check, because a mistyped number is still sensitive.
    """
    mentions, end = [], 0
    candidates = [*_values(text), *_find_name_mentions(text)]
    for mention in sorted(candidates, key=lambda m: (m.start, -len(m.written))):
        if mention.start >= end:
            mentions.append(mention)
            end = mention.start + len(mention.written)
    return mentions


def generate_surrogate(form: str, rng: Random, attempt: int) -> str:
    """Generate a canonical value for a ``Mention.form``, with valid check digits if applicable."""
    kind, prefix, shape, suffix = form.split("\t")
    n_expansions = attempt // _FORMAT_PRESERVING_ATTEMPTS
    if kind == "ip":
        ranges = [
            (0, 256) if n_expansions else _octet_range(len(digits))
            for digits in shape.split(".")
        ]
        return ".".join(str(rng.randrange(*bounds)) for bounds in ranges)
    if kind == "ipv6":
        # No group starts with 0, so the generated address is already in compressed form.
        def generate_hextet(match: re.Match) -> str:
            n_digits = 4 if n_expansions else len(match[0])
            return f"{rng.randrange(16 ** (n_digits - 1), 16**n_digits):x}"

        return re.sub("[^:]+", generate_hextet, shape)
    if kind in ("email", "credential", "surname"):
        padding = "".join(filter(str.isalnum, shape)) or "a"
        shape = (padding * n_expansions)[:n_expansions] + shape
    if kind == "street":
        shape += (shape[-2:] * n_expansions)[:n_expansions]
        prefix, shape = rng.choice(string.digits[1:]), shape[1:]
    value = (
        prefix
        + "".join(rng.choice(_get_replacement_alphabet(c)) for c in shape)
        + suffix
    )
    if kind == "card":
        return value[:-1] + str(-_luhn_sum(value[:-1] + "0") % 10)
    if kind == "iban":
        return (
            f"{prefix}{98 - _iban_remainder(prefix + '00' + value[4:]):02}{value[4:]}"
        )
    return value


def build_given_name_mapping(rng: Random) -> dict[str, str]:
    """Map each given name to its neighbour in its shuffled group, so surrogates are unique."""
    shuffled = [rng.sample(group, len(group)) for group in _NAME_GROUPS]
    return {name: group[i - 1] for group in shuffled for i, name in enumerate(group)}


def _values(text: str) -> Iterator[Mention]:
    pos = 0
    while match := _PII_REGEX.search(text, pos):
        kind = match.lastgroup
        mention = Mention(kind, match.start(kind), match[kind])
        if _is_false_positive(mention):
            pos = match.start() + 1
        else:
            pos = match.end()
            yield mention


def _is_false_positive(mention: Mention) -> bool:
    """Return whether a match is not PII, such as a long number, code, number list or time."""
    try:
        value = mention.canonical
    except AddressValueError:
        return True
    if mention.kind == "card":
        return len(value) != 16 and _luhn_sum(value) % 10 != 0
    if mention.kind == "iban":
        return _iban_remainder(value) != 1
    return mention.kind == "mac" and value.isdigit() and "-" in mention.written


def _find_name_mentions(text: str) -> Iterator[Mention]:
    def is_name(word: str) -> bool:
        return word[0].isupper() and len(word) > 1 and word not in TITLES

    kind_by_name = {}
    for cue, period, following in _NAME_REGEX.findall(text):
        parts = set(
            takewhile(is_name, (w for w in following.split(" ") if w not in PARTICLES))
        )
        if parts and not (period and cue in _GIVEN_NAME_SET):
            for part in {cue, *parts}.difference(_NAME_PREFIXES):
                kind = "given_name" if part.title() in _GIVEN_NAME_SET else "surname"
                kind_by_name |= dict.fromkeys((part, part.upper()), kind)
    for match in re.finditer(_NAME_WORD_PATTERN, text) if kind_by_name else ():
        if match[0] in kind_by_name:
            yield Mention(kind_by_name[match[0]], match.start(), match[0])


def _get_replacement_alphabet(character: str) -> str:
    """Return the allowed replacements for a character. Unlisted scripts use nearby code points."""
    if character == _HEX_DIGIT:
        return string.hexdigits[:16]
    if not character.isalnum():
        return character
    base_char = unicodedata.normalize("NFD", character)[0]
    if known_alphabet := next(
        (alphabet for alphabet in ALPHABETS if base_char in alphabet), None
    ):
        return known_alphabet
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(c for c in block if unicodedata.category(c) == category)


def _octet_range(n_digits: int) -> tuple[int, int]:
    return 10 ** (n_digits - 1), min(10**n_digits, 256)


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )
