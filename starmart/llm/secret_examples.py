"""Synthetic training examples for the secret tagger, for when no labelled data is available.

Random strings in common credential formats are inserted into ordinary text, along with hard
negatives (harmless strings that resemble secrets). None of them is a real credential.
"""

import string
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

_ALPHANUMERIC = string.ascii_letters + string.digits
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_HEX = string.digits + "abcdef"

_SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_key secret_key private_key "
    "client_secret auth_token auth credentials db_password session_key"
).split()
_PLAIN_NAMES = (
    "name host port user path version id timeout region title email url mode".split()
)
_PLAIN_WORDS = (
    "the a of and to in is for with on your we this that page server build update request file "
    "token password secret key is required expired see Please Thanks International configuration"
).split()
_ASSIGNMENTS = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name}={value}",
    "{name} = {value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    'connect({name}="{value}")',
    "https://example.com/api?{name}={value}&page=2",
)
_SECRET_PHRASES = (
    "Authorization: Bearer {value}",
    "the password is {value}",
    "postgres://admin:{value}@db.example.com/main",
)
_CODE_LINES = (
    "{name} = {a}.{b}({c})",
    "{name} = {a}_{b}",
    '{a}_{b} = {c}.get("{name}", "{a}_{c}")',
    "def {a}({name}: {B}, {a}_{c}: {B}) -> {B}:",
    'if {a}["{B}"] == "n_{b}":',
    'print(f"{{{name}}} {{{a}:%Y%m%d}}")',
    "the {name}'s {a} isn't {B}",
)
_DIGEST_PHRASES = (
    "commit {value}",
    "sha256: {value}",
    "checksum = {value}",
    "md5 {value}",
)


class LabelledExample(NamedTuple):
    """A text and the ``[start, end)`` code point offsets of each secret in it."""

    text: str
    secrets: Sequence[tuple[int, int]] = ()


def generate_synthetic_examples(
    lines: Sequence[str], count: int, seed: int = 0
) -> list[LabelledExample]:
    """Generate short files ranging from prose to config. ``lines`` is secret-free filler text."""
    generator = _ExampleGenerator(lines, Random(seed))
    return [generator.file() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, lines: Sequence[str], rng: Random) -> None:
        self._lines = lines
        self._random = rng

    def file(self) -> LabelledExample:
        text, secret_spans = "", []
        is_prose = self._random.random() < 0.6
        for _ in range(self._random.randint(2, 5)):
            draw = self._random.random()
            if is_prose and draw < 0.4:
                text += f"{self._prose(24)}\n"
                continue
            is_secret = draw > 0.65
            template, value = (
                self._secret_statement() if is_secret else self._plain_statement()
            )
            prefix, suffix = template.split("{value}")
            if is_prose:
                prefix = f"{self._prose(6)} {prefix}"
                suffix = f"{suffix} {self._prose(6)}"
            if is_secret:
                secret_spans.append((len(text + prefix), len(text + prefix + value)))
            text += f"{prefix}{value}{suffix}\n"
        return LabelledExample(text, secret_spans)

    def _secret_statement(self) -> tuple[str, str]:
        draw = self._random.random()
        choice = self._random.choice
        if draw < 0.25:
            return (
                choice(["{value}", '"{value}"', "{value}.", "{value},"]),
                self._marked_key(),
            )
        value = choice([self._marked_key, self._random_key, self._password])()
        return (
            choice(_SECRET_PHRASES) if draw < 0.4 else self._assignment(_SECRET_NAMES)
        ), value

    def _plain_statement(self) -> tuple[str, str]:
        draw = self._random.random()
        choice = self._random.choice
        if draw < 0.1:
            return choice(_DIGEST_PHRASES), self._string(_HEX, choice([7, 32, 40, 64]))
        if draw < 0.2:
            placeholder = choice(["", "null", "${SECRET}", "<key>", "***", "[SECRET]"])
            return self._assignment(_SECRET_NAMES), placeholder
        if draw < 0.4:
            return "{value}", self._code()
        return (
            "{value}" if draw < 0.75 else self._assignment(_PLAIN_NAMES)
        ), self._look_alike()

    def _code(self) -> str:
        a, b, c = self._random.choices([*_PLAIN_NAMES, *_PLAIN_WORDS, *"fFiknx"], k=3)
        template = self._random.choice(_CODE_LINES)
        name = self._random.choice(_SECRET_NAMES)
        return template.format(name=name, a=a, b=b, c=c, B=b.title() + c.title())

    def _assignment(self, names: Sequence[str]) -> str:
        name = self._random.choice(names)
        cased_name = name.upper() if self._random.random() < 0.3 else name
        return self._random.choice(_ASSIGNMENTS).replace("{name}", cased_name)

    def _marked_key(self) -> str:
        """Generate a key in a well-known format with an identifying prefix."""
        rand = self._string
        candidates = [
            f"AKIA{rand(_UPPER_ALPHANUMERIC, 16)}",
            f"ghp_{rand(_ALPHANUMERIC, 36)}",
            f"sk_live_{rand(_ALPHANUMERIC, 24)}",
            f"sk-{rand(_ALPHANUMERIC, 48)}",
            f"AIza{rand(_ALPHANUMERIC + '-_', 35)}",
            f"xoxb-{rand(string.digits, 12)}-{rand(_ALPHANUMERIC, 24)}",
            f"eyJ{rand(_ALPHANUMERIC, 33)}.eyJ{rand(_ALPHANUMERIC, 50)}.{rand(_ALPHANUMERIC, 43)}",
        ]
        return self._random.choice(candidates)

    def _random_key(self) -> str:
        alphabet = self._random.choice(
            [_HEX, _HEX.upper(), _ALPHANUMERIC, _ALPHANUMERIC + "+/"]
        )
        padding = self._random.choice(["", "=", "=="]) if "+" in alphabet else ""
        return (
            self._string(alphabet, self._random.choice([16, 20, 24, 32, 40, 64]))
            + padding
        )

    def _password(self) -> str:
        if self._random.random() < 0.3:
            return self._string(string.ascii_lowercase, 7).title() + self._string(
                string.digits, 3
            )
        return self._string(_ALPHANUMERIC + "!#$%*", self._random.randint(8, 18))

    def _look_alike(self) -> str:
        word = self._prose(1).strip(".,") or "item"
        rand = self._random.randrange
        candidates = [
            word,
            self._string(string.digits, rand(1, 20)),
            ".".join(str(rand(256)) for _ in range(rand(2, 5))),
            f"{word}.{rand(100)}@mail{rand(10)}.example.com",
            f"+1 ({rand(100, 1000)}) 555-{rand(1000, 10000)}",
            f"{rand(1990, 2030)}-{rand(1, 13):02}-{rand(1, 29):02}T{rand(24):02}:00:00Z",
            "-".join(self._string(_HEX, size) for size in (8, 4, 4, 4, 12)),
            f"https://www.example.org/{word}/{rand(10000)}.html",
            " ".join(
                f"{self._string(string.ascii_letters, 1)}{rand(12)}" for _ in range(6)
            ),
            f"/usr/lib/{word}_{rand(100)}/main.py",
            f"get{word.title()}ByName{self._random.choice(['', 'V2', 'Utf8'])}",
            f"{self._string(string.ascii_uppercase, 2)}-{word.upper()} {rand(10)}.{rand(10)}",
        ]
        return self._random.choice(candidates)

    def _prose(self, max_words: int) -> str:
        count = self._random.randint(max_words // 4, max_words)
        if not self._lines or self._random.random() < 0.15:
            return " ".join(self._random.choices(_PLAIN_WORDS, k=count))
        words = self._random.choice(self._lines).split()
        start = self._random.randint(0, max(len(words) - count, 0))
        return " ".join(words[start : start + count])

    def _string(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))
