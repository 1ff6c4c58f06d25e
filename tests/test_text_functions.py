import random

from pyspark.sql.functions import col, lit

from askalike.functions import tokens
from askalike.functions.cleaning import normalize, normalize_corrected
from askalike.functions.lengths import length_ratio, mean_token_length
from askalike.functions.stopwords import strip_all, strip_alternating
from askalike.functions.treebank import escape_brackets, treebank_tokenize
from askalike.plans.text import treebank_tokens
from tests.support.tables import collect_rows, run_spec_query

STOP_WORDS = (
    "a an and are can do how i in is it no not of or the to we what why isn't (".split()
)


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(col("text"))).collect()]


def test_original_and_corrected_normalization(spark):
    texts, expected_original, expected_corrected = zip(
        ("What's your e-mail?", "What s your e minAmerica mail", "What is your email"),
        (
            "How do I earn 50k in USA?",
            "How can I earn 50000 in AmericaA",
            "How can I earn 50000 in America",
        ),
        (
            "How do you run a business?",
            "How do I run a bAmericainess",
            "How do I run a business",
        ),
        ("1/2+3=x", "1 divide 2 plAmerica 3equalx", "1 divide 2 plus 3 equal x"),
        ("5km for nothing", "5000m f hing", "5km for nothing"),
        ("Which are the reasons?", "Why", "Why"),
        (
            "US US us, Why  is",
            "America America America Why is",
            "America America us Why is",
        ),
        ("café", "caf", "caf"),
        ("???", "", ""),
        (None, "nan", ""),
    )
    assert apply_to_texts(spark, normalize, texts) == list(expected_original)
    assert apply_to_texts(spark, normalize_corrected, texts) == list(expected_corrected)


def test_alternating_and_full_stop_word_removal(spark):
    texts = [
        "What is the best way",
        "is the cat the dog",
        "film is not good",
        "the",
        "",
    ]
    alternating = apply_to_texts(
        spark, lambda text: strip_alternating(text, STOP_WORDS), texts
    )
    assert alternating == ["is best way", "cat the dog", "film not good", "", ""]
    assert apply_to_texts(spark, lambda text: strip_all(text, STOP_WORDS), texts) == [
        "best way",
        "cat dog",
        "film good",
        "",
        "",
    ]


def test_empty_stop_word_list_only_lowercases(spark):
    for strip_fn in (strip_all, strip_alternating):
        assert apply_to_texts(spark, lambda text: strip_fn(text, []), ["The Cat"]) == [
            "the cat"
        ]


def test_strip_alternating_matches_reference_on_random_texts(spark):
    def strip_alternating_reference(words):
        remaining_words, run_length = list(words), 0
        for word in words:
            run_length = run_length + 1 if word in STOP_WORDS else 0
            if run_length % 2:
                remaining_words.remove(word)
        return " ".join(remaining_words)

    rng = random.Random(1)
    word_lists = [
        rng.choices(["a", "an", "and", "the", "then", "cat"], k=size)
        for size in [*range(20)] * 25 + [5000]
    ]
    stripped = apply_to_texts(
        spark,
        lambda text: strip_alternating(text, STOP_WORDS),
        map(" ".join, word_lists),
    )
    assert stripped == [strip_alternating_reference(words) for words in word_lists]


def test_tokenize_splits_clitics_but_not_numbers(spark):
    cases = {
        "I can't, she's GONNA win!": "I ca n't , she 's GON NA win !",
        "3.5 or 1,000 at 12:30.": "3.5 or 1,000 at 12:30 .",
        "well-made a--b 's they'd've cannot's": "well-made a - - b ' s they'd 've cannot 's",
        "  \t": "",
    }
    assert apply_to_texts(spark, tokens.tokenize, cases) == [
        expected.split() for expected in cases.values()
    ]


def test_long_word_does_not_cause_regex_stack_overflow(spark):
    word = "a-" * 50_000 + "a"
    assert apply_to_texts(spark, tokens.tokenize, [word]) == [[word]]


def test_length_ratio_and_mean_token_length(spark):
    assert apply_to_texts(
        spark, lambda text: length_ratio(lit("cat dog"), text), ["", "go"]
    ) == [7, 3.5]
    assert apply_to_texts(
        spark,
        lambda text: mean_token_length(tokens.clean_tokens(text)),
        ["cannot go", ""],
    ) == [8 / 3, 0]


def test_treebank_conventions(spark):
    cases = {
        'He said, "It costs $3.88 in the U.S. now."': "He said , `` It costs $ 3.88 in the U.S. now . ''",
        "Ask Dr. Lee. They'll know (or not)...": "Ask Dr. Lee . They 'll know ( or not ) ...",
        "The kids' toys -- 1,000 at 12:30; 50% off?": "The kids ' toys -- 1,000 at 12:30 ; 50 % off ?",
        "“Don’t” 'go' d'ye 'tis more'n I cannot": "`` Do n't '' ` go ' d' ye 't is more 'n I can not",
        "You shouldn't've sent e-mail": "You should n't 've sent e-mail",
        "": "",
    }
    assert apply_to_texts(spark, treebank_tokenize, cases) == [
        expected.split() for expected in cases.values()
    ]
    assert apply_to_texts(
        spark, lambda text: escape_brackets(treebank_tokenize(text)), ["f(x)"]
    ) == [["f", "-LRB-", "x", "-RRB-"]]


def test_treebank_tokens_preserve_alphanumeric_characters(spark, awkward_data):
    def extract_alphanumerics(text):
        return [character for character in text if character.isalnum()]

    actual = {
        qid: extract_alphanumerics("".join(token_list))
        for qid, token_list, _ in collect_rows(treebank_tokens(spark, awkward_data))
    }
    assert actual == {
        qid: extract_alphanumerics(text)
        for qid, text, *_ in collect_rows(run_spec_query(awkward_data, "main_texts"))
    }
