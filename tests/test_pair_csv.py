import pytest

from askalike.plans.deliveries import import_pair_csv
from askalike.sources.store import Output

HEADER = "id,qid1,qid2,question1,question2,is_duplicate\n"
NULL_PAIR = (None,) * 6

# Synthetic CSV records, some deliberately malformed, each with its expected parsed row.
RECORDS = [
    (
        '1,2,3,"a\n\n4,5,6,b,c,1\n","say ""hi""",1\n\n\r\n',
        ("good", 1, 2, 3, "a\n\n4,5,6,b,c,1\n", 'say "hi"', 1),
    ),
    (
        '"-7","8","9","n/a"," x\r\n\r\ny ","0"\r\n',
        ("good", -7, 8, 9, None, " x\r\n\r\ny ", 0),
    ),
    ('1,2,3,a 5" disk,,0\n', ("good", 1, 2, 3, 'a 5" disk', None, 0)),
    ("1,2,3\n", ("bad_width", *NULL_PAIR)),
    (" \n", ("bad_width", *NULL_PAIR)),
    ("9223372036854775808,2,3,a,b,1\n\n", ("bad_id", *NULL_PAIR)),
    ("1,2,3,a,b,yes\n", ("bad_label", *NULL_PAIR)),
] * 4


@pytest.mark.parametrize("block_bytes", [13, 100_000])
def test_record_numbers_are_independent_of_partition_size(
    spark, tmp_path, settings, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    (tmp_path / "pairs.csv").write_bytes(
        ("\n" + HEADER + "".join(text for text, _ in RECORDS)).encode()
    )
    actual = sorted(import_pair_csv(spark, tmp_path / "pairs.csv").collect())
    assert actual == [
        (record_no, *row) for record_no, (_, row) in enumerate(RECORDS, 1)
    ]


def test_part_files_parse_as_one_csv_even_when_split_inside_quotes(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "40"})
    lines = (
        (HEADER + "".join(text for text, _ in RECORDS))
        .encode()
        .splitlines(keepends=True)
    )
    for part_no, start in enumerate(range(0, len(lines), 3), 99_995):
        (tmp_path / f"part-{part_no}.txt").write_bytes(
            b"".join(lines[start : start + 3])
        )
    actual = sorted(import_pair_csv(spark, tmp_path, in_parts=True).collect())
    assert actual == [
        (record_no, *row) for record_no, (_, row) in enumerate(RECORDS, 1)
    ]


def test_import_is_idempotent_and_overwrites_when_file_changes(spark, tmp_path):
    csv_path = tmp_path / "pairs.csv"
    output = Output(spark, tmp_path / "out")
    csv_path.write_text(HEADER + "1,2,3,a,b,1\nx,2,3,a,b,1")
    initial_rows = sorted(import_pair_csv(spark, csv_path, output.folder).collect())
    initial_dirs = output.table("imported_pairs").folders()
    assert (
        sorted(import_pair_csv(spark, csv_path, output.folder).collect())
        == initial_rows
    )
    assert output.table("imported_pairs").folders() == initial_dirs
    assert output.table("import_quarantine").read().collect() == [
        (2, "bad_id", "x,2,3,a,b,1")
    ]

    csv_path.write_text(HEADER)
    assert import_pair_csv(spark, csv_path, output.folder).count() == 0


def test_import_rejects_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="single CSV file"):
        import_pair_csv(spark, tmp_path)
