"""Jobs that clean and tokenise questions and load the language resources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askalike.functions import tokens
from askalike.functions.treebank import escape_brackets, treebank_tokenize
from askalike.operators import synonyms
from askalike.operators.inflections import lemmatize_unknown_words
from askalike.operators.texts import clean_texts
from askalike.plans.steps import main_texts, prepared_texts
from askalike.runtime.parallel import spread
from askalike.sources.dataset import Dataset
from askalike.sources.resources import decode_lexicon, unit_vectors

__all__ = [
    "normalize_text",
    "normalize_text_corrected",
    "remove_stopwords",
    "remove_stopwords_corrected",
    "tokenize",
    "treebank_tokens",
    "lexicon_load",
    "word_vectors_unit",
    "word_synonyms",
    "unlisted_inflections",
]


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise both questions of each pair with the legacy rules, preserving their known quirks."""
    return clean_texts(spread(Dataset(spark, data_dir).pairs)).select(
        "id", "clean1", "clean2"
    )


def normalize_text_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise both questions of each pair, expanding contractions and replacing whole words only."""
    return clean_texts(spread(Dataset(spark, data_dir).pairs), corrected=True).select(
        "id", "clean1", "clean2"
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words with the legacy algorithm, which skips the word after each removal."""
    return prepared_texts(Dataset(spark, data_dir)).select(
        "id", "stripped1", "stripped2"
    )


def remove_stopwords_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all stop words from text normalised with the corrected rules."""
    return prepared_texts(Dataset(spark, data_dir), corrected=True).select(
        "id", "stripped1", "stripped2"
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each question into words, clitics and punctuation, with and without question marks."""
    tokenized = main_texts(Dataset(spark, data_dir)).select(
        "qid", tokens.tokenize("text").alias("tokens")
    )
    return tokenized.withColumn("kept_tokens", tokens.drop_tokens("tokens"))


def treebank_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each question using the full Treebank conventions, for taggers trained on external corpora.

    ``parser_tokens`` holds the same tokens with brackets replaced by their Treebank escapes.
    """
    tokenized = main_texts(Dataset(spark, data_dir)).select(
        "qid", treebank_tokenize("text").alias("tokens")
    )
    return tokenized.withColumn("parser_tokens", escape_brackets("tokens"))


def lexicon_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw positive and negative word lists into one sentiment lexicon."""
    return decode_lexicon(Dataset(spark, data_dir).table("lexicon_lines"))


def word_vectors_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every non-zero pretrained word vector to unit length."""
    return unit_vectors(spread(Dataset(spark, data_dir).table("word_vectors")))


def word_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the thesaurus synonyms of every word used in the questions."""
    data = Dataset(spark, data_dir)
    thesaurus = synonyms.thesaurus(data.table("synsets"), data.table("word_forms"))
    return synonyms.word_synonyms(prepared_texts(data), thesaurus)


def unlisted_inflections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatise question words missing from ``word_forms`` using suffix rules, and look up their synonyms."""
    data = Dataset(spark, data_dir)
    return lemmatize_unknown_words(
        synonyms.distinct_words(prepared_texts(data)),
        data.table("synsets"),
        data.table("word_forms"),
    )
