"""Parallel reads of one file, checked against Python's parsers. Malformed files are synthetic."""

import csv
import gzip
import io
import json
import random
from collections import defaultdict
from contextlib import contextmanager, nullcontext
from itertools import pairwise
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelgauge.functions.json_text import serialize_json
from reelgauge.plans.catalogue.dump import DUMP_TABLE, ingest_catalogue_dump
from reelgauge.plans.wiki.dump import ingest_wiki_dump
from reelgauge.scratch import materialize
from reelgauge.session import session_settings
from reelgauge.sources import boundaries
from reelgauge.sources.csv_records import read_by_header, read_csv, read_numbered_csv
from reelgauge.sources.json_records import (
    read_array_files,
    read_numbered_records,
    read_records,
)
from reelgauge.sources.warehouse import FolderWarehouse
from tests.awkward_tables import BOM
from tests.support import assert_same_rows, page, collect_rows

CSV_FRAGMENTS = ["a", "é😀", ",", '"', "\n", "\r\n", " ", "\\", "NA", '1,"x",2\n']
SPECIAL_CHAR_TEXT = st.text('a"\\{}[],:é\n', max_size=8)
JSON_VALUES = st.recursive(
    st.none() | st.integers() | SPECIAL_CHAR_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, inner, max_size=3),
)


@contextmanager
def splits_of(spark, size):
    """Read raw files in splits of ``size`` bytes without affecting scans of materialized data."""
    conf = {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "0",
    }

    def scan_in_small_splits(blocks):
        with session_settings(spark, conf):
            return nullcontext(materialize(blocks))

    with mock.patch("reelgauge.sources.splits.materialized", scan_in_small_splits):
        yield


def write_text_file(folder, name, text):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def parse_reference_csv(text):
    lines = io.StringIO(text.removeprefix(BOM), newline="")
    return [[field or None for field in row] for row in csv.reader(lines) if row]


def random_csv(seed, num_rows):
    rng, buffer = random.Random(seed), io.StringIO()
    for _ in range(num_rows):
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\n\n", "\r\n\r\n"])
        row = [
            "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 5])))
            for _ in range(3)
        ]
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(row)
    return "a,b,c\r\n" + buffer.getvalue()


def simulate_split_tasks(text, layout, rng):
    """Run the task logic locally on random splits of ``text`` and return the record texts."""
    chunks = text.encode().split(layout.edge)
    split_starts = sorted(
        {0, *rng.sample(range(len(chunks)), rng.randint(0, len(chunks)))}
    )
    rows = [
        {"file_path": "f", "split": start, "piece": chunk}
        for start, stop in pairwise([*split_starts, len(chunks)])
        for chunk in chunks[start:stop]
    ]
    batches = pa.Table.from_pylist(rows).to_batches(rng.randint(1, 5))
    blocks = pa.Table.from_batches(boundaries.scan_splits(batches, layout)).to_pylist()
    transitions = {block["split"]: block["through"] for block in blocks}
    chained = boundaries.chain_splits(
        pa.table({"split": [*transitions], "through": [*transitions.values()]})
    )
    start_states = {row["split"]: row["start"] for row in chained.to_pylist()}
    batch = pa.RecordBatch.from_pylist(
        [{**b, "start": start_states[b["split"]]} for b in blocks]
    )
    records = defaultdict(bytes)
    for row in pa.Table.from_batches(
        boundaries.split_blocks([batch], layout)
    ).to_pylist():
        records[row["number"]] += row["text"]
    return [records[number].decode() for number in range(len(records))]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30).map("".join), st.randoms())
def test_csv_record_boundaries_match_csv_module(text, rng):
    preamble, *records = simulate_split_tasks(text, boundaries.CSV, rng)
    assert not parse_reference_csv(preamble)
    assert [parse_reference_csv(record) for record in records] == [
        [row] for row in parse_reference_csv(text)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(JSON_VALUES, min_size=1, max_size=6),
    st.sampled_from([None, 1]),
    st.randoms(),
)
def test_json_array_is_split_into_elements(values, indent, rng):
    texts = simulate_split_tasks(
        json.dumps(values, indent=indent), boundaries.JSON_ARRAY, rng
    )
    texts[0] = texts[0].removeprefix("[")
    texts[-1] = texts[-1].removesuffix("]")
    assert list(map(json.loads, texts)) == values


@pytest.mark.parametrize("split_bytes", [61, 10**6])
def test_csv_rows_are_independent_of_split_size(spark, tmp_path, split_bytes):
    csv_like_field = '"' + "1,2,3\n" * 60 + '"'
    text = f'{BOM}{random_csv(1, 40)}5" disk,{csv_like_field},"x"y\n,,\nno,line,end'
    with splits_of(spark, split_bytes):
        df = read_numbered_csv(
            spark, write_text_file(tmp_path, "one.csv", text), ["a", "b", "c"]
        )
    assert_same_rows(
        df, [(pos, *row) for pos, row in enumerate(parse_reference_csv(text)[1:])]
    )


def test_single_catalogue_file_is_loaded_in_parallel(spark, tmp_path, large_data_plans):
    overviews = ["line\n" * (30_000 if n == 77 else n % 5) for n in range(6_000)]
    records = "".join(f'"{overview}",{n}\n' for n, overview in enumerate(overviews))
    file = write_text_file(tmp_path, "c.csv", f"overview,id\n{records}")
    target = str(tmp_path / "out")
    target = FolderWarehouse(spark, target)
    with splits_of(spark, 40_000):
        assert len(read_numbered_csv(spark, file, ["id"]).inputFiles()) >= 7
        assert ingest_catalogue_dump(spark, file, target).rows == 6_000
    expected = [
        (n, str(n), overview or None, None) for n, overview in enumerate(overviews)
    ]
    assert_same_rows(
        target.read(DUMP_TABLE).select("pos", "id", "overview", "title"), expected
    )

    truncated_file = write_text_file(tmp_path, "cut.csv", 'id\n1\n"2\n3\n')
    with pytest.raises(ValueError, match="ends inside the quotes of record 2"):
        ingest_catalogue_dump(spark, truncated_file, target)
    assert target.read(DUMP_TABLE).count() == 6_000
    assert collect_rows(read_by_header(spark, truncated_file, ["id"]).select("id")) == [
        ("1",)
    ]


def test_files_with_different_line_endings_load_together(spark, tmp_path):
    write_text_file(tmp_path, "1.csv", 'id,text\n1,"a\r\nb"\n2,"c\r"\n')
    write_text_file(tmp_path, "2.csv", "id,text\r\n")
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b'id,text\r\n3,"d\ne"\r\n,\r\n'))
    expected = [(1, "a\r\nb"), (2, "c\r"), (3, "d\ne"), (None, None)]
    schema = StructType.fromDDL("id int, text string")
    assert_same_rows(read_csv(spark, str(tmp_path), schema, multi_line=True), expected)
    expected_numbered = [(pos, text) for pos, (_, text) in enumerate(expected)]
    assert_same_rows(
        read_numbered_csv(spark, str(tmp_path), ["text"]), expected_numbered
    )


@pytest.mark.parametrize("text", ["text,id\na,1", "id,text\none,a", "id,text\n1,a,b"])
def test_explicit_schema_rejects_mismatched_headers_and_malformed_records(
    spark, tmp_path, text
):
    file = write_text_file(tmp_path, "f.csv", text)
    schema = StructType.fromDDL("id int, text string")
    with pytest.raises(
        (ValueError, PySparkException), match="another header|is malformed"
    ):
        read_csv(spark, file, schema, multi_line=True).collect()


@pytest.mark.parametrize("split_bytes", [47, 10**6])
@pytest.mark.parametrize("layout", ["array", "lines"])
def test_page_deduplication_is_independent_of_split_size(
    spark, tmp_path, layout, split_bytes
):
    suffix = '},{"title": "]\\ é😀'
    pages = [
        {},
        *(page(n % 3, title=f"{n}{suffix}", more=[{"a": [n]}]) for n in range(8)),
        {},
    ]
    texts = [json.dumps(record, ensure_ascii=False) for record in pages]
    text = f" [{' , '.join(texts)}]\n" if layout == "array" else "\r\n \n".join(texts)
    target = FolderWarehouse(spark, str(tmp_path / "out"))
    with splits_of(spark, split_bytes):
        ingest_wiki_dump(
            spark, write_text_file(tmp_path, "pages", BOM + text), layout, target, "t"
        )
    rows = sorted(collect_rows(target.read("t")))
    assert [row[:4] for row in rows] == [
        (pos, sorted(record), record.get("title"), texts[pos])
        for pos, record in enumerate(pages)
    ]
    expected_statuses = [
        "no_director",
        *["kept"] * 3,
        *["duplicate"] * 5,
        "no_director",
    ]
    assert [row[5] for row in rows] == expected_statuses


def test_read_array_files_parses_valid_files_and_flags_malformed_ones(spark, tmp_path):
    nested = '{"a":' + "[" * 3_000 + "]" * 3_000 + "}"
    valid = [
        "[]",
        " [ \n] ",
        '[1, {"a":"}"}, [{}], null, {}]',
        f"[{nested},{nested[5:-1]}]",
    ]
    malformed = [
        "",
        " ",
        "[",
        "[{}",
        "[{},]",
        "[,{}]",
        "[{}]]",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}]{",
    ]
    malformed += [
        '{"a":1}',
        '[{"a":1]}',
        '[{"a":"}]',
        "[{}, NaN]",
        "[{} {}]",
        "x[{}]",
        "[{}]x",
    ]
    for index, text in enumerate(valid + malformed):
        write_text_file(tmp_path, str(index), text)
    df = read_array_files(spark, str(tmp_path))
    actual = df.select(
        col("file_name").cast("int"), "pos", serialize_json(col("record"))
    )
    unreadable = [
        (len(valid) + index, None, None) for index in range(1, len(malformed))
    ]
    assert_same_rows(
        actual, [(2, 1, '{"a":"}"}'), (2, 4, "{}"), (3, 0, nested), *unreadable]
    )


def test_json_lines_records_keep_their_position(spark, tmp_path):
    write_text_file(tmp_path, "a", '{"n": 0}\n\n7\n{"n": 2}\n')
    write_text_file(tmp_path, "b", '{"n": 3}')
    n_col = col("record")["n"].cast("int")
    per_file_df = read_records(spark, str(tmp_path), json_lines=True)
    assert_same_rows(per_file_df.select("pos", n_col), [(0, 0), (2, 2), (0, 3)])
    combined_df = read_numbered_records(spark, str(tmp_path), "lines")
    assert_same_rows(combined_df.select("pos", n_col), [(0, 0), (2, 2), (3, 3)])
    with pytest.raises(ValueError, match="not valid JSON, at or after value 1"):
        read_numbered_records(
            spark, write_text_file(tmp_path, "c", '{}\n{"cut": '), "lines"
        )
