"""Tests that compare the file readers with Python's standard parsers. Malformed files are synthetic."""

import csv
import io
import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, concat, lit, map_keys, repeat, transform_values
from pyspark.sql.types import StructType

from reelgauge.functions.json_text import serialize_json
from reelgauge.functions.records import value_kind
from reelgauge.plans.catalogue.queries import catalogue_files_read
from reelgauge.plans.ratings.load import (
    BAD_LINES_TABLE,
    filter_valid_ratings,
    parse_and_quarantine_ratings,
)
from reelgauge.plans.wiki.load import UNREADABLE_FILES_TABLE, ingest_records
from reelgauge.plans.wiki.queries import wiki_files_read
from reelgauge.sources.csv_records import parse_by_header, read_by_header, read_csv
from reelgauge.sources.deliveries import (
    read_delivered_lines,
    read_deliveries,
    split_lines,
)
from reelgauge.sources.json_records import parse_records, read_records
from reelgauge.sources.tables import CATALOGUE_COLUMNS
from reelgauge.sources.warehouse import FolderWarehouse
from tests.awkward_tables import BOM
from tests.support import (
    assert_same_rows,
    make_deliveries_df,
    make_delivery,
    make_records_df,
    collect_rows,
    run_sql,
    write_tables,
)

DEEPLY_NESTED_ARRAY = "[" * 20_000 + "]" * 20_000
DEEPLY_NESTED_OBJECT = '{"k":' * 1_001 + "0.10" + "}" * 1_001


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_file_texts(data_dir, table):
    files = collect_rows(run_sql(data_dir, f"SELECT file_id, file_text FROM {table}"))
    return [(file_id, text.removeprefix(BOM)) for file_id, text in files]


def test_json_reader_matches_stdlib_json(spark, data_dir):
    expected = {}
    for file_id, text in read_file_texts(data_dir, "wiki_files"):
        try:
            elements = json.loads(text)
        except ValueError:
            continue
        for pos, element in enumerate(elements if isinstance(elements, list) else []):
            if isinstance(element, dict):
                title = (
                    element.get("title")
                    if isinstance(element.get("title"), str)
                    else None
                )
                expected[file_id, pos] = (sorted(element), title, element)

    rows = collect_rows(wiki_files_read(spark, data_dir))
    assert {row[:2]: (row[2], row[3], json.loads(row[4])) for row in rows} == expected
    assert len(rows) == len(expected)


def test_csv_reader_matches_stdlib_csv(spark, data_dir, tmp_path):
    expected = []
    for file_id, text in read_file_texts(data_dir, "catalogue_files"):
        (tmp_path / f"file {file_id}.csv").write_bytes(
            (BOM * (file_id % 2) + text).encode()
        )
        lines = filter(None, csv.reader(io.StringIO(text, newline="")))
        header = next(lines, [])
        for fields in lines:
            first_value_by_column = dict(reversed(list(zip(header, fields))))
            values = (
                first_value_by_column.get(name) or None for name in CATALOGUE_COLUMNS
            )
            expected.append((file_id, *values))
    assert_same_rows(catalogue_files_read(spark, data_dir), expected)
    streamed_df = read_by_header(spark, str(tmp_path), CATALOGUE_COLUMNS)
    assert_same_rows(
        streamed_df.select(*CATALOGUE_COLUMNS), [row[1:] for row in expected]
    )


def test_invalid_json_object_parses_to_empty_record(spark):
    texts = [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1}]',
        '{"a": 1},[]',
        '{"a": "\t"}',
        BOM + '{"a": 1}',
    ]
    assert {
        size
        for (size,) in collect_rows(
            make_records_df(spark, *texts).selectExpr("size(record)")
        )
    } == {0}


def test_large_json_parses_only_when_valid(spark):
    def parse_keys_with_plot(plot_length, suffix):
        plot = repeat(lit("x"), "id")
        text = concat(lit('{"Director": 1, "Plot": "'), plot, lit(suffix))
        large_record_df = spark.range(plot_length, plot_length + 1).select(
            text.alias("record_json")
        )
        return parse_records(large_record_df).select(map_keys("record"))

    assert parse_keys_with_plot(20_000_100, '"}').first()[0] == ["Director", "Plot"]
    assert parse_keys_with_plot(34_000_000, "").first()[0] == []


def test_parses_deeply_nested_records_and_long_keys(spark):
    long_key_record = {
        "k" * 60_000: {"k" * 60_000: 1},
        "": None,
        "list": ["a", "}"],
        "é\n": 1.5,
    }
    nested_json = f'{{"Director": 0, "a" : {DEEPLY_NESTED_ARRAY}, "b":{DEEPLY_NESTED_OBJECT},\n"Dir\\u0065ctor": "x,]" }} '
    record = col("record")
    value_types = transform_values(record, lambda _, value: value_kind(value))
    parsed_df = make_records_df(spark, json.dumps(long_key_record), nested_json)
    long_key_row, nested_row = parsed_df.select(
        serialize_json(record), value_types
    ).collect()
    assert json.loads(long_key_row[0]) == long_key_record
    assert (
        nested_row[0]
        == f'{{"Director":"x,]","a":{DEEPLY_NESTED_ARRAY},"b":{DEEPLY_NESTED_OBJECT}}}'
    )
    assert nested_row[1] == {"Director": "string", "a": "list", "b": "object"}


def test_deeply_nested_invalid_json_object_parses_to_empty_record(spark):
    nested_json = f'{{"a": {DEEPLY_NESTED_ARRAY}}}'
    texts = [
        nested_json[:-1],
        DEEPLY_NESTED_ARRAY,
        *(nested_json + suffix for suffix in (",{}", ",1", "x", '],"reached":true}')),
    ]
    invalid_fragments = ["[}", "[1,]", "[01]", '["\\x"]', '["\t"]', "[NaN]"]
    texts += [nested_json.replace("[]", fragment) for fragment in invalid_fragments]
    assert {
        size
        for (size,) in collect_rows(
            make_records_df(spark, *texts).selectExpr("size(record)")
        )
    } == {0}


def test_reads_file_containing_deeply_nested_record(spark, tmp_path):
    nested_json = f'{{"a":{DEEPLY_NESTED_OBJECT},"title":"deep"}}'
    long_key_json = f'{{"{"k" * 60_000}":1e999}}'
    texts = [
        f'[{{"title": "plain"}}, {DEEPLY_NESTED_ARRAY}, {nested_json}, {long_key_json}]',
        f"[{nested_json},]",
    ]
    data_dir = write_tables(
        tmp_path, wiki_files=[make_delivery(*file) for file in enumerate(texts)]
    )
    expected = [
        (0, 0, ["title"], "plain", '{"title":"plain"}'),
        (0, 2, ["a", "title"], "deep", nested_json),
        (0, 3, ["k" * 60_000], None, long_key_json),
    ]
    assert_same_rows(wiki_files_read(spark, data_dir), expected)


def test_json_reader_preserves_number_literals(spark, tmp_path):
    record = f'{{"a":1e999,"b":[{"1234567" * 7},-0.10],"c":"3 \\" 4","title":5}}'
    texts = [
        f"[7, {record}]",
        '[{"a":1}],["end of the delivered text"]',
        "[{1:2}]",
        '[{"a":01}]',
    ]
    data_dir = write_tables(
        tmp_path, wiki_files=[make_delivery(n, text) for n, text in enumerate(texts)]
    )
    assert collect_rows(wiki_files_read(spark, data_dir)) == [
        (0, 1, [*"abc", "title"], None, record)
    ]


def test_json_lines_preserve_key_case_and_null_values(spark, tmp_path):
    (tmp_path / "pages.jsonl").write_text('{"A": null, "a": ["x"]}\n\n{}\n')
    pages_df = read_records(spark, str(tmp_path), json_lines=True)
    assert_same_rows(
        pages_df.selectExpr("to_json(record)"), [('{"A":null,"a":["x"]}',), ("{}",)]
    )


def test_unreadable_json_files_are_quarantined_by_name(spark, tmp_path):
    texts = [
        '[{"a": 1}]',
        "[]",
        "[1, null]",
        '[{"a": 1},]',
        '[{"a": NaN}]',
        "[{}]]",
        "{}",
        "",
    ]
    quarantine = FolderWarehouse(spark, str(tmp_path))
    files_df = make_deliveries_df(
        spark, *(make_delivery(n, text) for n, text in enumerate(texts))
    )
    assert collect_rows(ingest_records(files_df, quarantine).drop("record")) == [(0, 0)]
    unreadable_files = [(n, f"file_{n}") for n in range(3, 8)]
    assert_same_rows(quarantine.read(UNREADABLE_FILES_TABLE), unreadable_files)


def test_csv_edge_cases(spark):
    long_text = 'a "quote",\n' * 40_000
    escaped_long_text = long_text.replace('"', '""')
    text = (
        f'b,a\n5" disk, x\\\n""\nlone\rreturn,"\r\n"\n"{escaped_long_text}",\n"""",NA'
    )
    files_df = make_deliveries_df(
        spark, make_delivery(1, text), make_delivery(2, 'a,b\n"never closed,1\n2,3')
    )
    parsed_df = (
        parse_by_header(files_df, ["a", "b"]).filter("file_id = 1").select("a", "b")
    )
    short_rows = [
        (" x\\", '5" disk'),
        (None, None),
        ("\r\n", "lone\rreturn"),
        ("NA", '"'),
    ]
    assert_same_rows(parsed_df, [*short_rows, (None, long_text)])


def test_malformed_rating_lines_are_quarantined_with_source_file(spark, tmp_path):
    text = "userId,movieId,rating,timestamp\r\n1,2,4.5,3\r\n\r\n1,2,four,3\r\n,,,"
    quarantine = FolderWarehouse(spark, str(tmp_path))
    parsed_df = parse_and_quarantine_ratings(
        split_lines(make_deliveries_df(spark, make_delivery(9, text, "r.csv"))),
        quarantine,
    )
    assert_same_rows(
        filter_valid_ratings(parsed_df), [(1, 2, 4.5, 3), (None, None, None, None)]
    )
    assert collect_rows(quarantine.read(BAD_LINES_TABLE)) == [
        (9, "r.csv", "1,2,four,3")
    ]


def test_raw_file_ids_follow_modification_time(spark, tmp_path):
    for name, text, mtime in [
        ("a b.csv", "late\r\nlast", 86_400),
        ("z.csv", BOM + "early\n", 0),
    ]:
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (mtime, mtime))

    early_file = (1, "z.csv")
    late_file = (86_400_000 * 10**6 + 1, "a b.csv")
    files_df = read_deliveries(spark, str(tmp_path))
    metadata_df = files_df.selectExpr("file_id", "file_name", "string(exported_at)")
    assert_same_rows(
        metadata_df,
        [(*early_file, "1970-01-01 00:00:00"), (*late_file, "1970-01-02 00:00:00")],
    )
    lines = [(*early_file, "early"), (*late_file, "late"), (*late_file, "last")]
    assert_same_rows(read_delivered_lines(spark, str(tmp_path)), lines)
    assert_same_rows(split_lines(files_df).filter("line <> ''"), lines)
    assert_same_rows(read_delivered_lines(spark, str(tmp_path / "a*")), lines[1:])


def test_read_csv_supports_multiline_fields_and_rejects_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "films.csv").write_text('id,text\n1,"one, ""two""\nthree"\n')
    schema = StructType.fromDDL("id int, text string")
    df = read_csv(spark, str(tmp_path), schema, multi_line=True)
    assert collect_rows(df) == [(1, 'one, "two"\nthree')]
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(
            spark, str(tmp_path), StructType.fromDDL("text string, id string")
        ).collect()
