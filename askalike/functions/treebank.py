"""Penn Treebank tokenization, for taggers and parsers trained on that corpus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import transform

from askalike.functions.strings import pad, apply_replacements, apply_regex_replacements
from askalike.functions.tokens import split_clitics

# Abbreviations that keep their trailing period, except at the end of the text.
ABBREVIATIONS = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "St",
    "Jr",
    "Sr",
    "Inc",
    "Ltd",
    "Co",
    "Corp",
    "vs",
    "etc",
)

# Brackets and their Treebank escape tokens.
BRACKETS = (
    ("(", "-LRB-"),
    (")", "-RRB-"),
    ("[", "-LSB-"),
    ("]", "-RSB-"),
    ("{", "-LCB-"),
    ("}", "-RCB-"),
)

_CLOSERS = r"""[)\]}>"']*+"""
_AT_WORD_START = r"(?<![^ (\[{<])"
_NOT_AFTER_ABBREVIATION = rf"(?<![ .]\p{{L}})(?<! (?:{'|'.join(ABBREVIATIONS)}))"

# Each rule puts spaces around one kind of token. The text is padded with a space at both ends.
_TYPOGRAPHY = (
    (r"\p{IsWhite_Space}+", " "),
    ("[“„«]", " `` "),
    ("[”»]", '" '),
    ("‘", " ` "),
    ("’", "'"),
    (r"…|\.{3,}", " ... "),
    ("[—–]|-{2,}", " -- "),
)
_OPENING_QUOTES = (
    (f'{_AT_WORD_START}"(?! )', " `` "),
    (rf"(?i){_AT_WORD_START}'(?!(?:s|m|d|re|ve|ll|em|tis|twas)\b)(?=\p{{L}})", " ` "),
)
_PUNCTUATION = (
    (r"[(\[{<]", " $0 "),
    (rf"(?<!\.)\.(?={_CLOSERS} *$)", " . "),
    (rf"(?<!\.){_NOT_AFTER_ABBREVIATION}\.(?={_CLOSERS} )", " . "),
    (r"[)\]}>;@#$%&*?!]|[,:](?![0-9])|(?<![0-9])[,:]", " $0 "),
    ('"', " '' "),
    (r"(?<=[^ '])'(?= )", " '"),
)
_RARE_CONTRACTIONS = (
    (r"(?i)(?<= )('t(?=is |was )|d'(?=ye )|more(?='n ))", "$1 "),
    (r"(?i)(?<=n't|'d|'ll)'ve(?= )", " $0"),
)


def treebank_tokenize(text: Column | str) -> Column:
    """Tokenize raw text using Penn Treebank conventions.

    Quotes become directional, sentence-final periods are split off while abbreviations and numbers
    keep theirs, dashes and ellipses are single tokens, and contractions are split into their parts.
    """
    return split_clitics(
        apply_regex_replacements(
            pad(text),
            [*_TYPOGRAPHY, *_OPENING_QUOTES, *_PUNCTUATION, *_RARE_CONTRACTIONS],
        )
    )


def escape_brackets(tokens: Column | str) -> Column:
    """Replace brackets with their Treebank escape tokens, as required by bracketed parse trees."""
    return transform(tokens, lambda token: apply_replacements(token, BRACKETS))
