"""Labelled training data for the secret tagger: real text with synthetic credentials and hard negatives injected.

Corpora do not include these labels, and real credentials must not be stored as training data. All values are
randomly generated in publicly known formats.
"""

import random
import re
import string
import uuid
from collections.abc import Sequence

Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"

# Config keys that typically hold credentials, and keys for non-sensitive settings.
_SECRET_NAMES = (
    "password passwd pwd passphrase secret client_secret token auth_token api_key apikey access_key private_key "
    "credentials"
).split()
_NON_SECRET_NAMES = "id name user host version path url date title request_id encoding email phone count".split()

# API key prefixes used by well-known services.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
)

_CONFIG_TEMPLATES = (
    "{name} = {}",
    "{name}={}",
    '{name} = "{}"',
    "{name}: {}",
    '"{name}": "{}",',
    "{name} => '{}'",
    "--{name} {}",
)
_INLINE_TEMPLATES = (
    "the {name} is {}",
    "Authorization: Bearer {}",
    "https://{word}:{}@{word}.example.org/",
)
_PLACEHOLDERS = ("None", "null", "true", "${{{name}}}", "<{word}>", "****", "{word}")


def generate_examples(
    base_examples: Sequence[Example], count: int, seed: int
) -> list[Example]:
    """Generate ``count`` examples, each a synthetic line between two base examples or a small config file."""
    rng = random.Random(seed)
    base_examples = base_examples or [("", [])]
    words = [
        word
        for text, _ in base_examples
        for word in re.findall(r"\b[^\W\d_]{1,24}\b", text)
    ] + _NON_SECRET_NAMES
    examples = []
    for i in range(count):
        if i % 5:
            parts = [
                rng.choice(base_examples),
                _generate_line(rng, words),
                rng.choice(base_examples),
            ]
            separator = " "
        else:
            parts = [_generate_line(rng, words) for _ in range(rng.randint(1, 6))]
            separator = "\n"
        text, spans = "", []
        for part, part_spans in parts:
            spans += [(len(text) + start, len(text) + end) for start, end in part_spans]
            text += part + separator
        examples.append(
            (text.upper() if text.isascii() and rng.random() < 0.05 else text, spans)
        )
    return examples


def _generate_line(rng: random.Random, words: Sequence[str]) -> Example:
    selector, name = rng.random(), rng.choice(_SECRET_NAMES)
    if selector < 0.15:
        template, value = "{}", _generate_key(rng)
    elif selector < 0.45:
        template, value = rng.choice(_CONFIG_TEMPLATES + _INLINE_TEMPLATES), rng.choice(
            [_generate_key(rng), _generate_password(rng, words)]
        )
    elif selector < 0.55:
        template = rng.choice((*_CONFIG_TEMPLATES, "the {name} is {}", "{name} {}"))
        value = rng.choice(_PLACEHOLDERS).format(
            name=name.upper(), word=rng.choice(words)
        )
    else:
        template, name = rng.choice(["{}", rng.choice(_CONFIG_TEMPLATES)]), rng.choice(
            _NON_SECRET_NAMES
        )
        value = _generate_hard_negative(rng, words)
    name = rng.choice([name, name, name.upper(), f"{rng.choice(words)}_{name}"])
    prefix, suffix = (
        part.format(name=name, word=rng.choice(words)) for part in template.split("{}")
    )
    return prefix + value + suffix, (
        [(len(prefix), len(prefix) + len(value))] if selector < 0.45 else []
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _generate_key(rng: random.Random) -> str:
    """Generate a credential that is identifiable by its format, regardless of context."""
    url_safe_alphabet = _ALPHANUMERIC + "-_"
    return rng.choice(
        [
            lambda: rng.choice(_KEY_PREFIXES)
            + _random_string(rng, _ALPHANUMERIC, 20, 48),
            lambda: rng.choice(["AKIA", "ASIA"])
            + _random_string(rng, string.ascii_uppercase + string.digits, 16),
            lambda: _random_string(rng, _ALPHANUMERIC, 24, 64),
            lambda: _random_string(rng, _ALPHANUMERIC + "+/", 32, 88)
            + rng.choice(["", "=", "=="]),
            lambda: ".".join(
                prefix + _random_string(rng, url_safe_alphabet, 16, 60)
                for prefix in ("eyJ", "eyJ", "")
            ),
            lambda: _random_string(rng, _HEX, rng.choice([32, 40, 64])),
        ]
    )()


def _generate_password(rng: random.Random, words: Sequence[str]) -> str:
    """Generate a credential that is identifiable only from its context."""
    return rng.choice(
        [
            lambda: _random_string(rng, _ALPHANUMERIC, 8, 20),
            lambda: _random_string(rng, _HEX, 12, 24),
            lambda: rng.choice("!#$%&*").join(
                _random_string(rng, _ALPHANUMERIC, 4, 9) for _ in range(2)
            ),
            lambda: rng.choice(words).title()
            + rng.choice(words)
            + _random_string(rng, string.digits, 2, 4),
        ]
    )()


def _generate_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    """Generate a value that is unusual in prose but is not a credential."""
    word1, word2, word3 = (rng.choice(words) for _ in range(3))

    def digits(min_length: int, max_length: int | None = None) -> str:
        return _random_string(rng, string.digits, min_length, max_length)

    return rng.choice(
        [
            lambda: str(uuid.UUID(int=rng.getrandbits(128))),
            lambda: f"{word1}.{digits(1, 3)}@{word2}{digits(0, 1)}.example.com",
            lambda: ".".join(digits(1, 3) for _ in range(rng.randint(2, 4))),
            lambda: f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: digits(6, 19),
            lambda: f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
            lambda: f"https://{word1}.example.org/{word2}/{word3}-{digits(1, 6)}?page={digits(1, 3)}",
            lambda: f"/{word1}/{word2.title()}{digits(0, 2)}/{word3}_{digits(1, 8)}.txt",
            lambda: word1
            + "".join(rng.choice(words).title() for _ in range(rng.randint(1, 4)))
            + digits(0, 2),
            lambda: rng.choice("_-").join([word1, word2, word3]),
            lambda: word1 + word2 + word3,
            lambda: rng.choice([word1[:4], word1[:4].upper()])
            + rng.choice(["", "-"])
            + digits(1, 4),
        ]
    )()
