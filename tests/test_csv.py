"""Test that both CSV readers round-trip records exactly. All edge-case input is synthetic."""

import csv
import gzip
import random
from itertools import permutations

import pytest

from retail_lake.functions.csv_text import NULL_TOKENS
from retail_lake.operators.frames import create_small_dataframe
from retail_lake.schemas import LOAD_SEQ
from retail_lake.sources import csv_files, landing
from tests.comparison import get_physical_plan, collect_rows
from tests.conftest import FORCE_SHUFFLE_SETTINGS, create_session
from tests.made_up import csv_text, landing_files

COLUMNS = ["a", "b", "c"]
PLAIN_PIECES = ["01037", " ", ",", '"', '""', "\\", '\\"', "#", "é📦", "\t", "\u2028"]
LINE_BREAKS = ["\n", "\r\n", "\r", "\n\n"]


def read_raw_table(spark, folder):
    return csv_files.read_files(
        csv_files.inspect_files(spark, [str(folder)]), dict(zip(COLUMNS, COLUMNS))
    )


def read_files(spark, folder, texts) -> list[tuple]:
    for file_index, text in enumerate(texts, 9):
        (folder / f"part {file_index} [é%+].csv").write_bytes(text.encode())
    return [
        row[1:]
        for row in sorted(
            collect_rows(read_raw_table(spark, folder)), key=lambda row: row[0]
        )
    ]


def read_deliveries(spark, _, texts) -> list[tuple]:
    files = landing.with_feed(
        landing_files(
            spark, *((file_id, "things", text) for file_id, text in enumerate(texts))
        )
    )
    records = landing.read_records(files, "things", dict(zip(COLUMNS, COLUMNS)))
    return collect_rows(
        landing.assign_load_order(records, landing.number_files(files))
        .orderBy(LOAD_SEQ)
        .select(COLUMNS)
    )


@pytest.fixture(params=[read_files, read_deliveries])
def read(request, spark, tmp_path):
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1500"}
    )
    return lambda *texts: request.param(small_split_session, tmp_path, texts)


@pytest.mark.parametrize(
    "pieces",
    [PLAIN_PIECES, PLAIN_PIECES + LINE_BREAKS],
    ids=["one line", "several lines"],
)
def test_records_round_trip_in_order(read, pieces):
    rng = random.Random(3)

    def make_record() -> tuple:
        return tuple(
            "".join(rng.choices(pieces, k=rng.randrange(5))) or None for _ in COLUMNS
        )

    files = [[make_record() for _ in range(300)] for _ in range(3)]
    texts = [
        csv_text(COLUMNS, files[0]),
        "\ufeff"
        + csv_text(COLUMNS, files[1], lineterminator="\n", quoting=csv.QUOTE_ALL)[:-1],
        csv_text(COLUMNS[::-1], (row[::-1] for row in files[2])),
    ]
    assert read(*texts) == [row for rows in files for row in rows]


def test_field_spanning_many_splits_is_read_intact(read):
    comment = 'a "long", story\r\n\n' * 3000
    assert read(csv_text(COLUMNS, [("1", comment, "2"), ("3", "4", "5")])) == [
        ("1", comment, "2"),
        ("3", "4", "5"),
    ]


def test_only_exact_null_tokens_become_null(read):
    non_null_values = [" ", " NA", "na", "NONE", "0"]
    text = "a,b\n" + "".join(
        f'{value},"{value}"\n' for value in ("", *NULL_TOKENS, *non_null_values)
    )
    assert read(text) == [(None, None, None)] * 19 + [
        (value, value, None) for value in non_null_values
    ]


def test_empty_lines_mixed_line_endings_and_short_records(read):
    texts = (
        '\ufeff\r\n\nc,a,other\r\n1,2,3\n\r\n\n4\r\n"x\r\ny",5\n \n',
        "a,b,c",
        "",
        "a,b\n\n6\r\n7,8",
    )
    expected = [
        ("2", None, "1"),
        (None, None, "4"),
        ("5", None, "x\r\ny"),
        (None, None, " "),
    ]
    expected += [("6", None, None), ("7", "8", None)]
    assert read(*texts) == expected


def test_duplicate_empty_and_dotted_header_names(read):
    assert read("a,,A,a,c\n1,2,3,4,5\n", "x.y,b,`\n6,7,8\n") == [
        ("1", None, "5"),
        (None, "7", None),
    ]


def test_quote_inside_unquoted_field_is_literal(read):
    assert read('a,b,c\n5" pipe,1,2\n3,4,5\n') == [
        ('5" pipe', "1", "2"),
        ("3", "4", "5"),
    ]


def test_text_after_closing_quote_is_appended_to_field(read):
    assert read('a,b,c\n"1,"2,"x""y"z"",3\n') == [("1,2", 'x"yz""', "3")]


def test_unclosed_quote_error_includes_file_name(spark, tmp_path):
    with pytest.raises(ValueError, match="part 9"):
        read_files(spark, tmp_path, ['a,b,c\n1,"open,2\n3,4,5\n'])


def test_stray_quotes_raise_instead_of_dropping_records(spark, tmp_path):
    with pytest.raises(Exception, match='where this record ends: 5" pipe,1,2'):
        read_files(
            spark, tmp_path, ['a,b,c\n5" pipe,1,2\n3,4,5\n6" pipe,7,8\n"x\ny",9,0\n']
        )


def test_header_is_found_after_splits_of_empty_lines(read):
    assert read("\n" * 4000 + 'a,b\n"x\ny",1\n') == [("x\ny", "1", None)]


def test_only_multiline_records_are_shuffled(spark, tmp_path):
    (tmp_path / "things.csv").write_text('a,b,c\n1,"x\ny",3\n4,5,6\n')
    plan = get_physical_plan(read_raw_table(spark, tmp_path))
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


def test_changing_file_splits_between_passes_raises(spark, tmp_path):
    (tmp_path / "things.csv").write_text("a,b,c\n" + '1,"x\ny",3\n' * 50)
    raw_df = read_raw_table(spark.newSession(), tmp_path)
    raw_df.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", "100")
    with pytest.raises(Exception, match="between the two passes"):
        raw_df.collect()


def test_files_in_same_task_are_parsed_independently(spark, tmp_path):
    single_task_session = create_session(
        spark,
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.openCostInBytes": "1",
        },
    )
    files = [
        [(str(i), "x\n" * row_index or None, '"') for row_index in range(i + 2)]
        for i in range(6)
    ]
    texts = [csv_text(COLUMNS, rows) for rows in files]
    assert read_files(single_task_session, tmp_path, texts) == [
        row for rows in files for row in rows
    ]


@pytest.mark.parametrize("split_bytes", [37, 400])
def test_handles_arbitrary_split_boundaries_without_broadcast(
    spark, tmp_path, split_bytes
):
    rng = random.Random(split_bytes)
    texts = []
    expected = []
    for _ in range(12):
        header, pieces = rng.sample(COLUMNS, 3), rng.choice(
            [PLAIN_PIECES, PLAIN_PIECES + LINE_BREAKS]
        )
        rows = [
            {
                name: "".join(rng.choices(pieces, k=rng.randrange(6))) or None
                for name in header
            }
            for _ in range(40)
        ]
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        texts.append(
            rng.choice(["", "\ufeff"])
            + csv_text(header, (row.values() for row in rows), quoting=quoting)
        )
        expected += [tuple(row[name] for name in COLUMNS) for row in rows]
    split_settings = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": "1",
    }
    assert (
        read_files(
            create_session(spark, FORCE_SHUFFLE_SETTINGS | split_settings),
            tmp_path,
            texts,
        )
        == expected
    )


def test_many_distinct_headers_need_only_two_scans(spark, tmp_path):
    headers = list(permutations("abcd"))
    rows = [
        {"a": str(i), "b": "x\ny" if i % 2 else "x,y", "c": None, "d": "other"}
        for i in range(len(headers))
    ]
    texts = [
        csv_text(header, [[row[name] for name in header]])
        for header, row in zip(headers, rows)
    ]
    expected = [(row["a"], row["b"], None) for row in rows]
    assert read_files(spark, tmp_path, [*texts, 'b\n5"\n']) == [
        *expected,
        (None, '5"', None),
    ]
    assert (
        get_physical_plan(read_raw_table(spark, tmp_path)).count("FileScan text") == 2
    )


def test_table_round_trips_in_load_order(spread, tmp_path):
    rows = [
        (piece, f" {piece}x{piece}", None) for piece in PLAIN_PIECES + LINE_BREAKS
    ] * 5
    indexed_rows = [(load_seq, *row) for load_seq, row in enumerate(rows)]
    df = create_small_dataframe(
        spread, indexed_rows[::-1], f"{LOAD_SEQ} long, a string, b string, c string"
    )
    csv_files.write_files(df, str(tmp_path / "table"))
    assert read_files(spread, tmp_path / "table", []) == rows


def test_compressed_table_round_trips_in_load_order(spread, tmp_path):
    rows = [
        (piece, str(i), None)
        for i, piece in enumerate((PLAIN_PIECES + LINE_BREAKS) * 5)
    ]
    indexed_rows = [(load_seq, *row) for load_seq, row in enumerate(rows)]
    df = create_small_dataframe(
        spread, indexed_rows[::-1], f"{LOAD_SEQ} long, a string, b string, c string"
    )
    csv_files.write_files(df, str(tmp_path / "table"), compression="gzip")
    assert {part_file.suffix for part_file in tmp_path.glob("table/part-*")} == {".gz"}
    assert read_files(spread, tmp_path / "table", []) == rows


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "things.csv.gz").write_bytes(
        gzip.compress(b'a,b,c\n1,"x\ny",3\n4,5,6\n')
    )
    assert read_files(spark, tmp_path, []) == [("1", "x\ny", "3"), ("4", "5", "6")]
