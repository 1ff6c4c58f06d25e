"""Synthetic training examples for the secret tagger, for corpora without hand-labelled secrets.

Corpus documents provide the background text. Randomly generated credentials are injected into them, along with
similar-looking non-secret values as hard negatives. Nothing here is a real credential.
"""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from askalike.llm.documents import sample_texts
from askalike.llm.kernels.crf import Example, rule_spans
from askalike.llm.secret_scan import RULES

MAX_EXAMPLES = 4000
MAX_CHARS = 1_000_000

_SETTINGS_SHARE = 0.3
_MIN_WORDS_PER_INSERTION = 16
_ALPHANUMERIC = ascii_letters + digits
_HEX = digits + "abcdef"
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "",
)
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey auth credential "
    "client_secret access_token private_key db_password"
).split()
_NON_SECRET_NAMES = "name host port version path id title timeout url user email date mode label color format".split()
_PLACEHOLDERS = (
    "null",
    "None",
    "true",
    "false",
    "${VALUE}",
    "<your-key>",
    "********",
    "os.environ[NAME]",
)
_ASSIGNMENTS = (
    "{name}={}",
    "{name} = {}",
    '{name} = "{}"',
    "{name}: {}",
    "{name}: '{}'",
    '"{name}": "{}",',
    "--{name} {}",
)
_SECRET_PHRASES = (
    "the {name} is {}",
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com/main",
)
_NON_SECRET_PHRASES = ("the {name} is {}", "{name} {}", "({})", "{}", "{}", "{}")


def generate_synthetic_examples(
    documents: DataFrame,
    count: int = MAX_EXAMPLES,
    max_chars: int = MAX_CHARS,
    seed: int = 0,
) -> list[Example]:
    """Generate up to ``count`` texts with labelled secret spans: config files and documents with injected values.

    Documents are sampled by hash, up to ``max_chars`` characters in total. They are never truncated, so the tagger
    learns its file-level features on the kind of text it will scan. Documents are reused if the corpus is small.
    """
    n_files = round(_SETTINGS_SHARE * count)
    random = Random(seed)
    sample = sample_texts(documents, count - n_files, max_chars)
    clean_texts = [text for text in sample if not rule_spans(text, RULES)] or [
        "some plain words"
    ]
    base_texts = (
        clean_texts * min(count, max(1, max_chars // sum(map(len, clean_texts))))
    )[: count - n_files]
    examples = [_with_insertions(random, text.split(" ")) for text in base_texts]
    examples += [
        _settings_file(random, random.choice(clean_texts).split(" "))
        for _ in range(n_files)
    ]
    return random.sample(examples, len(examples))


def _with_insertions(random: Random, words: list[str]) -> Example:
    parts = [(word, "", "") for word in words]
    for _ in range(random.randint(0, max(3, len(words) // _MIN_WORDS_PER_INSERTION))):
        parts.insert(random.randint(0, len(parts)), _random_insertion(random, words))
    return _join_with_spans(parts, " ")


def _settings_file(random: Random, words: list[str]) -> Example:
    return _join_with_spans(
        [_random_insertion(random, words) for _ in range(random.randint(1, 8))], "\n"
    )


def _join_with_spans(parts: list[tuple[str, str, str]], separator: str) -> Example:
    text, spans = "", []
    for prefix, secret, suffix in parts:
        if secret:
            spans.append((len(text) + len(prefix), len(text) + len(prefix + secret)))
        text += prefix + secret + suffix + separator
    return text, spans


def _random_insertion(random: Random, words: list[str]) -> tuple[str, str, str]:
    """Return a random ``(prefix, secret, suffix)``. The secret is empty for negative examples."""
    draw = random.random()
    if draw < 0.12:
        return "", _key(random), random.choice(["", "", ".", ","])
    if draw < 0.15:
        body = "\n".join(
            _random_string(random, _ALPHANUMERIC + "+/", 64, 64)
            for _ in range(random.randint(1, 4))
        )
        return "-----BEGIN PRIVATE KEY-----\n", body, "\n-----END PRIVATE KEY-----"
    if draw < 0.45:
        prefix, suffix = _random_template(
            random, _ASSIGNMENTS + _SECRET_PHRASES, _SECRET_NAMES
        )
        return prefix, random.choice([_key, _random_password])(random), suffix
    if draw < 0.52:
        return (
            random.choice(_PLACEHOLDERS).join(
                _random_template(random, _ASSIGNMENTS, _SECRET_NAMES)
            ),
            "",
            "",
        )
    if draw < 0.6:
        return (
            f"the {random.choice(_SECRET_NAMES)} {random.choice(['is ', ''])}{random.choice(words)}",
            "",
            "",
        )
    return (
        _random_non_secret(random, words).join(
            _random_template(
                random, _ASSIGNMENTS + _NON_SECRET_PHRASES, _NON_SECRET_NAMES
            )
        ),
        "",
        "",
    )


def _random_template(
    random: Random, templates: tuple[str, ...], names: list[str]
) -> list[str]:
    name = random.choice([str.lower, str.lower, str.upper, str.title])(
        random.choice(names)
    )
    return random.choice(templates).replace("{name}", name).split("{}")


def _key(random: Random) -> str:
    """Generate a key or token that is identifiable as a secret from its format alone."""
    generators = (
        lambda: random.choice(_TOKEN_PREFIXES)
        + _random_string(random, _ALPHANUMERIC, 20, 48),
        lambda: random.choice(_TOKEN_PREFIXES)
        + _random_string(random, _ALPHANUMERIC + "_-", 24, 40),
        lambda: _random_string(random, _ALPHANUMERIC + "+/", 24, 60)
        + "=" * random.randrange(3),
        lambda: "eyJ"
        + ".".join(
            _random_string(random, _ALPHANUMERIC + "_-", 18, 50) for _ in range(3)
        ),
        lambda: random.choice(["AKIA", "ASIA"])
        + _random_string(random, ascii_uppercase + digits, 16, 16),
        lambda: random.choice([str.lower, str.upper])(
            _random_string(random, _HEX, 32, 64)
        ),
    )
    return random.choice(generators)()


def _random_password(random: Random) -> str:
    """Generate a password that is identifiable as a secret only from its context."""
    word = random.choice([str.lower, str.title])(
        _random_string(random, ascii_lowercase, 4, 9)
    ) + _random_string(random, digits, 1, 4)
    suffix = random.choice("!#$%&*") + _random_string(random, _ALPHANUMERIC, 2, 6)
    return random.choice(
        [word, word + suffix, _random_string(random, _ALPHANUMERIC, 8, 16)]
    )


def _random_non_secret(random: Random, words: list[str]) -> str:
    def word() -> str:
        return random.choice(
            [
                random.choice(words).strip(".,\n"),
                _random_string(random, ascii_lowercase, 3, 9),
            ]
        )

    def number(size: int) -> str:
        return _random_string(random, digits, size, size)

    generators = (
        word,
        *[
            lambda: random.choice([str.lower, str.title])(word())
            + number(random.randint(1, 4))
        ]
        * 3,
        lambda: number(random.randint(1, 16)),
        lambda: f"{word()}.{number(2)}@mail{number(1)}.example.com",
        lambda: f"https://www.example.org/{word()}/{word()}-{word()}/{number(4)}?page={number(1)}",
        lambda: f"/usr/{word()}/{word()}{number(1)}/{word().title()}.txt",
        lambda: ".".join(
            str(random.randrange(256)) for _ in range(random.randint(2, 4))
        ),
        lambda: f"+{number(1)}-{number(3)}-{number(3)}-{number(4)}",
        lambda: f"20{number(2)}-0{number(1)}-1{number(1)}T1{number(1)}:2{number(1)}:3{number(1)}Z",
        lambda: "-".join(
            _random_string(random, _HEX, size, size) for size in (8, 4, 4, 4, 12)
        ),
        lambda: word() + "".join(word().title() for _ in range(random.randint(1, 3))),
        lambda: random.choice([str.lower, str.upper, str.title])(
            random.choice("_-").join(word() for _ in range(3))
        ),
    )
    return random.choice(generators)()


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))
