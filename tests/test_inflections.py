from askalike.operators.inflections import lemmatize_unknown_words
from askalike.plans.features import synonym_overlap, synonym_overlap_inflected
from askalike.plans.text import unlisted_inflections
from askalike.sources.dataset import Dataset
from tests.support.tables import assert_matches_spec, assert_same_rows, write_dataset

SYNONYM_GROUPS = [
    "Hope wish",
    "hop",
    "city town",
    "wolf",
    "fireman fire_fighter",
    "build",
    "news",
    "new",
    "y",
]
SYNSETS = [
    (f"s{index}", lemma)
    for index, lemmas in enumerate(SYNONYM_GROUPS)
    for lemma in lemmas.split()
] * 2

EXPECTED_RESOLUTIONS = [
    ("hoping", ["hop", "hope"], 1, ["Hope", "hop", "wish"]),
    ("cities", ["city"], 1, ["city", "town"]),
    ("wolves", ["wolf"], 1, ["wolf"]),
    ("firemen", ["fireman"], 1, ["fire_fighter", "fireman"]),
    ("news", ["new", "news"], 0, ["new", "news"]),
    ("newses", ["news"], 1, ["news"]),
    ("buildings", ["build"], 2, ["build"]),
    ("hop" + "s" * 400, ["hop"], 400, ["hop"]),
    ("ies", ["y"], 1, ["y"]),
    ("ing", [], None, []),
    ("unheard", [], None, []),
]


def test_strips_suffixes_until_lemmas_are_found(spark, tmp_path):
    words = [row[0] for row in EXPECTED_RESOLUTIONS] + ["towns"]
    pairs = [(0, 1, 2, " ".join(words), "", 0)]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path,
            question_pairs=pairs,
            synsets=SYNSETS,
            word_forms=[("Towns", "village")],
        ),
    )
    words_df = spark.createDataFrame(zip(words), "word string")
    assert_same_rows(
        lemmatize_unknown_words(
            words_df, dataset.table("synsets"), dataset.table("word_forms")
        ),
        EXPECTED_RESOLUTIONS,
    )
    assert_matches_spec(
        unlisted_inflections(spark, dataset.folder),
        dataset.folder,
        "unlisted_inflections",
    )


def test_lemmatization_increases_synonym_overlap(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        question_pairs=[(0, 1, 2, "cities hoping", "town wish hoping", 1)],
        synsets=SYNSETS,
    )
    assert_same_rows(synonym_overlap(spark, data_dir), [(0, 1)])
    assert_same_rows(synonym_overlap_inflected(spark, data_dir), [(0, 3)])
