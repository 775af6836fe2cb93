import gzip
import json
import uuid

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import frame, rows
from wattmart.errors import LoadRejectedError, SchemaMismatchError
from wattmart.operators.dates import build_date_dimension
from wattmart.schema import spec
from wattmart.schema.tables import DATES, FACILITIES, HEALTH_IMPACT, PRICES
from wattmart.session import settings
from wattmart.sources.api import json_records, extract_series_title
from wattmart.sources.csv import read_csv, write_csv
from wattmart.sources.files import Location


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        '\\"',
        "one\ntwo",
        "one\r\ntwo",
        "#tag",
        "第二 🔌",
        "text",
    ]
    df = frame(
        spark,
        "at string, text string",
        [(str(i), value) for i, value in enumerate(values)] + [(None, None)],
    )
    write_csv(df, str(tmp_path / "cells"))
    assert rows(read_csv(spark, str(tmp_path / "cells"))) == rows(df)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    input_dir = tmp_path / "drop [1] 100%"
    input_dir.mkdir()
    (input_dir / "plain.csv").write_text("a,b\n1,x\n#N/A,y\n")
    (input_dir / "windows {2}.csv").write_bytes(
        "\N{BYTE ORDER MARK}B,extra,A\r\nz,?,3\r\n".encode()
    )
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b'"b","a"\nw,4\n'))
    (input_dir / "header only.csv").write_text("b,a\n")
    (input_dir / "empty.csv").write_text("")
    assert rows(read_csv(spark, str(input_dir), ["a", "b"])) == [
        (None, "y"),
        ("1", "x"),
        ("3", "z"),
        ("4", "w"),
    ]


@pytest.mark.parametrize(
    ("header", "fault"),
    [("a", "lacks column b"), ("a,b,a", "repeats"), ("a,b,c", "unknown column c")],
)
def test_invalid_header_raises_schema_mismatch(spark, tmp_path, header, fault):
    (tmp_path / "good.csv").write_text("a,b\n")
    (tmp_path / "bad.csv").write_text(f"{header}\n")
    with pytest.raises(SchemaMismatchError, match=f"bad.csv .*{fault}"):
        read_csv(spark, str(tmp_path), ["a", "b"], allow_extra=False)


@pytest.mark.parametrize("cell", ["1", "two\nlines"])
def test_missing_fields_are_null_and_extra_fields_raise_or_are_flagged(
    spark, tmp_path, cell
):
    (tmp_path / "short.csv").write_text(f'a,b\n"{cell}"\n')
    (tmp_path / "long.csv").write_text(f'a,b\nAcme, Inc.,"{cell}"\n')
    padded_df = read_csv(spark, str(tmp_path / "short.csv"))
    assert (rows(padded_df), padded_df.count()) == ([(cell, None)], 1)
    with pytest.raises(
        SparkRuntimeException, match="long.csv has a row with more cells"
    ):
        read_csv(spark, str(tmp_path), ["a"]).collect()
    flagged_df = read_csv(spark, str(tmp_path), ["a"], flag_slipped=True)
    assert dict(rows(flagged_df, "a", "broken_rules")) == {
        cell: "",
        "Acme": "row:surplus_cells",
    }


def test_large_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    lines = "a,b\n" + "".join(f'{i},"x, ""y"""\n' for i in range(1000))
    (tmp_path / "plain.csv").write_text(lines + '5" disk,z\n')
    (tmp_path / "broken.csv").write_text(lines + '5,"z\nz"\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        single_line_df, multiline_df = (
            read_csv(spark, str(tmp_path / name))
            for name in ("plain.csv", "broken.csv")
        )
        assert [len(df.collect()) for df in (single_line_df, multiline_df)] == [
            1001,
            1001,
        ]
        assert [
            df.rdd.getNumPartitions() > 1 for df in (single_line_df, multiline_df)
        ] == [True, False]


def test_opens_one_file_per_distinct_header(spark, tmp_path, monkeypatch):
    for i in range(20):
        (tmp_path / f"{i}.csv").write_text(f"{'a,b' if i % 2 else 'b,a'}\n{i},{i}\n")
    opened_files = []
    original_first_line = Location.first_line
    monkeypatch.setattr(
        Location,
        "first_line",
        lambda file: opened_files.append(file) or original_first_line(file),
    )
    assert (len(read_csv(spark, str(tmp_path)).collect()), len(opened_files)) == (20, 2)


def test_crlf_file_preserves_embedded_newlines(spark, tmp_path):
    (tmp_path / "windows.csv").write_bytes(
        b'a,b\r\n"one\r\ntwo",x\r\ny,"three\nfour"\r\n'
    )
    assert rows(read_csv(spark, str(tmp_path))) == [
        ("one\r\ntwo", "x"),
        ("y", "three\nfour"),
    ]


def test_unclosed_quote_is_rejected(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n"1,2\n3,4\n')
    with pytest.raises(
        LoadRejectedError, match="open.csv has a quote that is never closed"
    ):
        read_csv(spark, str(tmp_path))


def test_optional_column_missing_from_all_files_is_omitted(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text("a\n1\n")
    assert read_csv(
        spark, str(tmp_path / "narrow.csv"), ["a", "b"], optional=["b"]
    ).columns == ["a"]


def parse_json_bodies(spark, *bodies: str):
    record_spec = spec.Table(
        "record",
        (spec.text("name"), spec.decimal("price", 10, 4), spec.integer("count")),
    )
    return json_records(
        frame(spark, "id int, body string", enumerate(bodies)), "body", record_spec
    )


def test_json_numbers_are_rounded_from_exact_decimal_value(spark):
    prices = [
        "1.00004999999999999999e0",
        "1.00005",
        '"1.00005"',
        f"-0.00004{'9' * 50}",
        "1e400",
        "12345678901234567890",
    ]
    data = ", ".join(
        f'{{"name": "no. 12345678901234567890 \\" 1", "price": {price}}}'
        for price in prices
    )
    parsed = rows(
        parse_json_bodies(spark, f'{{"response": {{"data": [{data}]}}}}'),
        "position",
        "price",
        "name",
    )
    assert [price for _, price, _ in parsed] == [
        "1.0000",
        "1.0001",
        "1.0001",
        "0.0000",
        None,
        None,
    ]
    assert {name for *_, name in parsed} == {'no. 12345678901234567890 " 1'}


def test_json_type_mismatch_nulls_only_affected_value(spark):
    data = [
        {"name": 5, "price": 2, "count": 3},
        '{"price": 1}',
        {"name": "x", "price": [1]},
    ]
    body = json.dumps({"response": {"data": data}})
    assert rows(
        parse_json_bodies(spark, body),
        "position",
        "record_count",
        "name",
        "price",
        "count",
    ) == [
        (0, 3, None, "2.0000", 3),
        (1, 3, None, None, None),
        (2, 3, "x", None, None),
    ]


def test_duplicate_json_keys_are_tolerated(spark):
    body = '{"response": {"data": [{"price": 1, "x": 1, "x": {"y": 1, "y": 2}}, {"price": 5, "price": 2}]}}'
    series_df = frame(
        spark, "body string", [('{"seriess": [{"title": "A"}, {"id": 1, "id": 2}]}',)]
    )
    with settings(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        assert rows(parse_json_bodies(spark, body), "record_count", "price") == [
            (2, "1.0000"),
            (2, "2.0000"),
        ]
        assert rows(extract_series_title(series_df, "body")) == [("A",)]


def test_large_and_deeply_nested_json_does_not_fail_job(spark):
    data = [
        {"name": '\\"' * 50_000},
        *[{"price": 1.5}] * 30_000,
        {"price": 0.12345678901234568},
    ]
    parsed_df = parse_json_bodies(
        spark,
        json.dumps({"response": {"data": data}}),
        '{"response": {"data": ' + "[" * 50_000,
    )
    last_records_df = parsed_df.filter(
        "position IS NULL OR position = record_count - 1"
    )
    assert rows(last_records_df, "id", "record_count", "price") == [
        (0, 30_002, "0.1235"),
        (1, 0, None),
    ]


def test_body_must_be_single_valid_json_object(spark):
    valid = '{"response": {"data": [{"price": 1}]}}'
    # These bodies are intentionally malformed.
    malformed = [
        valid[:-1],
        valid + "}",
        valid + valid,
        f'{valid},"seal":0}}',
        f"[{valid}]",
        valid.replace("1", "NaN"),
    ]
    parsed = rows(
        parse_json_bodies(spark, f" {valid}\n", *malformed),
        "id",
        "readable",
        "record_count",
    )
    assert [outcome for _, *outcome in parsed] == [[True, 1]] + [[False, 0]] * len(
        malformed
    )


def create_prices_df(spark, *price_ids: int):
    return frame(
        spark,
        PRICES.schema,
        [
            {"price_id": price_id, "region": "QA ", "sector": ""}
            for price_id in price_ids
        ],
    )
