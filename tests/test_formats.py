"""Tests for listing CSV and weather response parsing, using hand-computed expected results."""

from decimal import Decimal

import pytest

from forecourt.quality.deliveries import validate_files, validate_responses
from forecourt.quality.quarantine import Quarantine
from forecourt.schemas import LISTING_COLUMNS, MEASURES
from forecourt.sources.drops import validate_csv_files, typed_records
from forecourt.sources.inbox import list_files, read_csv_files
from forecourt.sources.responses import parse_responses, get_valid_readings
from tests.awkward import (
    MALFORMED_PAYLOADS,
    MALFORMED_CSV_FILES,
    generate_edge_case_tables,
)
from tests.support import (
    assert_same_table,
    at,
    make_weather_payload,
    drop,
    make_dataframe,
    collect_as_dict,
    write_raw_files,
    make_csv_record,
    settings,
    values,
)


def test_reports_first_error_for_each_malformed_csv_file(spark):
    files = [
        {"file_name": f"{n:02}.csv", "content": text}
        for n, text in enumerate(MALFORMED_CSV_FILES)
    ]
    validation_df = validate_files(make_dataframe(spark, "listing_drops", files))
    verdicts = sorted(values(validation_df, "file_name", "verdict"))
    assert [verdict for _, verdict in verdicts] == ["layout"] * 8 + ["value"] * 4 + [
        "repeat"
    ]


def test_columns_resolve_by_name_and_text_is_preserved(spark):
    content = (
        'mileage_km,note,price_sek,vehicle_year,model,make,location,listing_ts,"listing_id"\r\n'
        '12.5,"x\ny",-1,2020,"Kombi, 18""",NA, Åskby ,2026-03-02T03:00:00+02:00,007\r\n'
    )
    records_df = typed_records(
        make_dataframe(spark, "listing_drops", [{"content": content}])
    )
    assert values(records_df, "line_no", *LISTING_COLUMNS) == [
        (1, "007", at(1), " Åskby ", "NA", 'Kombi, 18"', 2020, -1, Decimal("12.5"))
    ]


def test_reports_first_error_for_each_invalid_response(spark):
    rows = [
        {"location": f"{n:02}", "payload": text}
        for n, text in enumerate(MALFORMED_PAYLOADS)
    ]
    rows += [
        {"location": f"x{status}", "http_status": status} for status in (400, None)
    ]
    validation_df = validate_responses(make_dataframe(spark, "weather_payloads", rows))
    assert [
        verdict for _, verdict in sorted(values(validation_df, "location", "verdict"))
    ] == (["layout"] * 10 + ["value"] * 7 + ["repeat", "http", "http"])


def test_missing_measures_and_null_elements_parse_as_null(strained_spark):
    payload = make_weather_payload(
        [0, 1.5],
        temperature_2m=[-1.5, None],
        precipitation=None,
        weather_code=[3.0, 2.5],
    )
    responses_df = make_dataframe(
        strained_spark, "weather_payloads", [{"payload": payload}]
    )
    assert values(
        get_valid_readings(parse_responses(responses_df)), "ts_hour", *MEASURES
    ) == [
        (at(0), Decimal("-1.5"), None, None, 3),
        (at(1.5), None, None, None, 3),
    ]
    assert values(
        validate_responses(responses_df), "n_hours", "n_nulls", "load_ok"
    ) == [(2, 5, True)]


def test_csv_reader_includes_empty_hidden_and_undecodable_files(spark, tmp_path):
    valid_csv = drop(make_csv_record("A"))
    write_raw_files(tmp_path, {"_a.csv": valid_csv, ".b.csv": valid_csv})
    write_raw_files(tmp_path, {"c.csv": "", "d.csv": b"\xe5", "e.CSV": ""})
    write_raw_files(tmp_path / "nested", {"f.csv": valid_csv})
    validation_df = validate_csv_files(typed_records(read_csv_files(spark, tmp_path)))
    assert collect_as_dict(validation_df, "file_name", "verdict") == {
        "_a.csv": "sound",
        ".b.csv": "sound",
        "c.csv": "layout",
        "d.csv": "layout",
    }


@pytest.mark.parametrize(
    "tail", ['],"x":[', '],"closed":true} junk', '],"bodies":[%s', ",%s", "]}"]
)
def test_rejects_trailing_text_after_json_payload(spark, tail):
    valid_payload = make_weather_payload([0], note="bodies")
    payloads = [
        {"payload": valid_payload + tail.replace("%s", valid_payload)},
        {"payload": valid_payload, "location": "B"},
    ]
    parsed_df = parse_responses(make_dataframe(spark, "weather_payloads", payloads))
    assert collect_as_dict(parsed_df, "location", "verdict") == {
        "Alvermo": "layout",
        "B": "sound",
    }


def test_run_timestamp_is_parsed_from_directory_name(spark, tmp_path):
    write_raw_files(tmp_path / "20260302_010000", {"a.csv": "", "b.txt": ""})
    write_raw_files(tmp_path / "20260302_010000.25", {"c.csv": ""})
    write_raw_files(tmp_path / "20261399_000000", {"d.csv": ""})
    assert collect_as_dict(list_files(spark, tmp_path), "file_name", "run_ts") == {
        "a.csv": at(1),
        "b.txt": at(1),
        "c.csv": at(1, seconds=0.25),
    }


@pytest.mark.parametrize(("whole_bytes", "prefix"), [(1, ""), (7, "_"), (300, "a:")])
def test_chunked_read_matches_whole_file_read(
    spark, tmp_path, monkeypatch, whole_bytes, prefix
):
    monkeypatch.setattr("forecourt.sources.pieces.PIECE_RECORDS", 2)
    contents = {
        row["content"] for row in generate_edge_case_tables()["listing_drops"]
    } - {None}
    contents |= {
        drop(
            make_csv_record("\ufeffA"),
            make_csv_record("B") + "\r\r",
            make_csv_record("C"),
        )
        + "\r"
    }
    write_raw_files(
        tmp_path,
        {f"{prefix}{number}.csv": text for number, text in enumerate(contents)},
    )
    whole_file_df = typed_records(read_csv_files(spark, tmp_path))
    chunked_df = typed_records(read_csv_files(spark, tmp_path, whole_bytes=whole_bytes))
    assert_same_table(
        *(
            df.filter("line_no IS NOT NULL").toArrow()
            for df in (chunked_df, whole_file_df)
        )
    )
    assert_same_table(
        validate_csv_files(chunked_df).toArrow(),
        validate_csv_files(whole_file_df).toArrow(),
    )


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    records = [
        make_csv_record(str(number), model='"two\nlines"')
        for number in range(1, 200_001)
    ]
    write_raw_files(tmp_path, {"a.csv": drop(*records)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        chunks_df = read_csv_files(spark, tmp_path, whole_bytes=1 << 20)
    parsed_df = typed_records(chunks_df).selectExpr("*", "spark_partition_id() task")
    ((num_correct_line_numbers, num_tasks),) = values(
        parsed_df.selectExpr("count_if(listing_id = line_no)", "count(DISTINCT task)")
    )
    assert num_correct_line_numbers == len(records) and num_tasks >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_quarantine_routes_each_record_and_file_exactly_once(spark, tmp_path):
    partially_valid_csv = drop(
        make_csv_record("A"),
        make_csv_record("B", "cheap"),
        make_csv_record("C"),
        make_csv_record("C", ""),
        make_csv_record("D"),
    )
    files = [
        {"content": partially_valid_csv},
        {"file_name": "torn.csv", "content": drop(make_csv_record("E"), "F,")},
    ]
    quarantine = Quarantine(spark, tmp_path)
    for _ in range(2):
        quarantine.sort_out(make_dataframe(spark, "listing_drops", files))
    assert collect_as_dict(quarantine.accepted.read(), "line_no", "listing_id") == {
        1: "A",
        5: "D",
    }
    assert sorted(
        values(quarantine.quarantined.read(), "line_no", "reason", "field_text")
    ) == [
        (2, "unparsable", "cheap"),
        (3, "repeat", "C"),
        (4, "empty", None),
    ]
    assert values(quarantine.set_aside.read(), "content") == [(files[1]["content"],)]
