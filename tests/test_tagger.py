from askalike.operators import context_tagger
from askalike.operators.context_tagger import ContextTagger
from tests.support.tables import assert_same_rows


def test_unambiguous_token_skips_context_features(spark, monkeypatch):
    training_rows = [(["the", "work"], ["DT", "NN"])] * 20 + [
        (["we", "work"], ["PRP", "VB"])
    ] * 15
    tagger = ContextTagger(
        spark.createDataFrame(training_rows, "tokens array<string>, tags array<string>")
    )
    texts_df = spark.createDataFrame(
        [(1, ["the", "work"]), (2, ["we", "work"])], "qid bigint, tokens array<string>"
    )
    feature_dfs = []
    extract_features = context_tagger._clues
    monkeypatch.setattr(
        context_tagger,
        "_clues",
        lambda *args: feature_dfs.append(extract_features(*args)) or feature_dfs[-1],
    )
    assert [row.tag for row in sorted(tagger.tag(texts_df).collect())] == [
        "DT",
        "NN",
        "PRP",
        "VB",
    ]
    assert_same_rows(
        feature_dfs[0].groupBy("token").count(), [("the", 1), ("we", 7), ("work", 14)]
    )
