import random

import pytest

from askalike.__main__ import main
from askalike.jobs import JOBS
from askalike.sources.dataset import Dataset
from tests.support.awkward import format_csv
from tests.support.tables import assert_same_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
    assert all(description.endswith(".") for _, description in lines)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_import_reads_multiline_csv_across_partitions(
    spark, tmp_path, settings, ending
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng = random.Random(9)
    texts = [
        "".join(rng.choices('a ,"\n\né', k=size))
        for size in [1, 3, 9] * 100 + [9000, 2]
    ]
    records = [
        (n, 1, 2, text, rng.choice(texts[:99]), 1) for n, text in enumerate(texts)
    ]
    trailing_lines = '\n-1,1,2,a 5" disk,b,0\nx,1,2,a,b,0\n3,4'
    (tmp_path / "pairs.csv").write_bytes(
        (format_csv(records, ending=ending) + trailing_lines).encode()
    )
    assert spark.read.text(str(tmp_path / "pairs.csv")).rdd.getNumPartitions() > 10

    main(["import", "question_pairs", str(tmp_path / "pairs.csv"), str(tmp_path)])
    assert_same_rows(
        Dataset(spark, tmp_path).pairs, [*records, (-1, 1, 2, 'a 5" disk', "b", 0)]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "question_pairs_rejected.parquet"))
    assert_same_rows(rejected_df.select("record"), [("x,1,2,a,b,0",), ("3,4",)])


def test_import_rejects_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "forms.csv").write_text("lemma,form\ncat,cats\n")
    with pytest.raises(ValueError, match="header form,lemma"):
        main(["import", "word_forms", str(tmp_path / "forms.csv"), str(tmp_path)])


def test_run_rejects_unknown_parameter_before_execution():
    with pytest.raises(SystemExit, match="treshold"):
        main(["run", "cosine_join", "nowhere", "--set", "treshold=0.9"])


@pytest.mark.parametrize(
    "table, files, rows",
    [
        (
            "word_vectors",
            {"v.txt": b"2 2\ncat 3 0 \ndog 0.5 -2e0\n"},
            [("cat", [3, 0]), ("dog", [0.5, -2])],
        ),
        (
            "stop_words",
            {"basic.txt": b"a\r\n\n", "cloud.txt": b"the"},
            [("basic", "a"), ("cloud", "the")],
        ),
        (
            "word_forms",
            {"forms.csv": b"form,lemma\r\nnulls,null\r\n"},
            [("nulls", "null")],
        ),
        (
            "tagged_sentences",
            {"s.json": b'{"sentence_id": 1, "tokens": []}'},
            [(1, [])],
        ),
        (
            "lexicon_lines",
            {"positive-words.txt": b"; note\ncaf\xe9\r", "negative-words.txt": b"bad"},
            [
                ("positive", 1, b"; note"),
                ("positive", 2, b"caf\xe9\r"),
                ("negative", 1, b"bad"),
            ],
        ),
    ],
)
def test_import_reads_resources_from_native_formats(
    spark, tmp_path, table, files, rows
):
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content)
    main(["import", table, str(tmp_path / "files"), str(tmp_path)])
    Dataset(spark, tmp_path).check(table)
    assert_same_rows(Dataset(spark, tmp_path).table(table), rows)
