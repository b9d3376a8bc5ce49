import csv
import io
import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from flowsieve.functions import csv_text, labels, names, timestamps
from flowsieve.kernels import csv_fields
from flowsieve.runtime import create_local_dataframe
from flowsieve.sources import csv_flows
from flowsieve.sources.csv_delivery import delivery_from_tables
from tests.helpers import parse_timestamp, evaluate_expression, rows


def test_is_attack_is_false_only_for_benign_label_variants(spark):
    benign_labels = [
        "Benign",
        " normal ",
        "\tBENIGNO",
        "benign\xa0",
        "\N{IDEOGRAPHIC SPACE}normal\r\n",
    ]
    attack_labels = ["DDoS", "benign2", "Be nign", "Benígno", "", " ", None]
    expected = [False] * len(benign_labels) + [True] * len(attack_labels)
    assert (
        evaluate_expression(spark, labels.is_attack, benign_labels + attack_labels)
        == expected
    )


def test_strict_benign_check_preserves_whitespace_and_nulls(spark):
    assert evaluate_expression(
        spark, labels.is_benign_as_written, ["normal", " normal", None]
    ) == [
        True,
        False,
        None,
    ]


def test_class_names_are_configurable_and_must_differ(spark):
    classes = labels.ClassNames(benign="fine", attack="bad")
    assert evaluate_expression(spark, classes.of_label, ["Normal", "fine"]) == [
        "fine",
        "bad",
    ]
    with pytest.raises(ValueError, match="different names"):
        labels.ClassNames("same", "same")


def test_normalizes_headers_to_column_names(spark):
    headers = [" Dst Port ", "Flow Byts/s", "__A--B__", "Duração", "", "?!"]
    expected = ["dst_port", "flow_byts_s", "a_b", "dura_o", "", ""]
    assert evaluate_expression(spark, names.clean_column_name, headers) == expected


def test_parses_day_first_timestamps(spark):
    cases = {
        "02/03/2018 08:47:38": parse_timestamp("2018-03-02 08:47:38"),
        "10/3/2024 2:30": parse_timestamp("2024-03-10 02:30"),
        "2024-02-29 23:59:59": parse_timestamp("2024-02-29 23:59:59"),
        **dict.fromkeys(
            ["31/02/2018 08:47", "02/25/2024 1:00", "1/1/2024 24:00", "1/1/2024 1:60"]
        ),
        **dict.fromkeys(
            ["2024-03-04T08:05:09", "2024-03-04", "1/1/2024 1:00\n", "1/1/0000 1:00"]
        ),
        **dict.fromkeys(["Timestamp", "", None]),
    }
    assert evaluate_expression(spark, timestamps.parse_day_first, list(cases)) == list(
        cases.values()
    )


def test_parses_month_first_timestamps(spark):
    cases = {
        "3/4/2024 8:05": parse_timestamp("2024-03-04 08:05"),
        "2024-03-10T02:30:00": parse_timestamp("2024-03-10 02:30"),
        **dict.fromkeys(
            ["26/02/2024 08:05:00", "2024-03-10T02:30:00Z", " 3/4/2024 8:05"]
        ),
    }
    assert evaluate_expression(
        spark, timestamps.parse_month_first, list(cases)
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("grain", "start", "start_before_1970"),
    [
        ("minute", "2024-03-10 02:30", "1969-12-31 23:59"),
        ("hour", "2024-03-10 02:00", "1969-12-31 23:00"),
        ("day", "2024-03-10", "1969-12-31"),
        ("week", "2024-03-04", "1969-12-29"),
        ("month", "2024-03-01", "1969-12-01"),
    ],
)
def test_period_start_truncates_wall_clock_time(spark, grain, start, start_before_1970):
    times = [
        parse_timestamp("2024-03-10 02:30:59"),
        parse_timestamp("1969-12-31 23:59:59"),
        None,
    ]
    starts = evaluate_expression(
        spark, lambda t: timestamps.period_start(t, grain), times, "timestamp_ntz"
    )
    assert starts == [parse_timestamp(start), parse_timestamp(start_before_1970), None]


def test_unknown_grain_raises(spark):
    with pytest.raises(ValueError, match="fortnight"):
        timestamps.period_start("timestamp", "fortnight")


FIELDS = st.lists(st.text(alphabet='ab," \\é', max_size=6), min_size=2, max_size=5)
QUOTING = st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(FIELDS, min_size=40, max_size=40), QUOTING)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        evaluate_expression(
            spark, csv_text.split_fields, buffer.getvalue().splitlines()
        )
        == records
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text(alphabet='é,"', min_size=1, max_size=14), min_size=1, max_size=4)
)
def test_malformed_quote_parsing_matches_csv_reader(lines):
    expected = [next(csv.reader([line])) for line in lines]
    assert csv_fields.split(pa.array(lines)).to_pylist() == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,21}(\.[05]{0,3})?(e[+-]?[0-9]{1,2})?", fullmatch=True
        )
    )
)
def test_numeric_parsing_matches_python_decimal_and_float(texts):
    decimals = [Decimal(text) for text in texts]
    expected_ints = [
        int(n) if n == int(n) and -(2**63) <= n < 2**63 else None for n in decimals
    ]
    assert (
        csv_fields.whole_numbers(pa.array(texts, pa.string())).to_pylist()
        == expected_ints
    )
    assert csv_fields.floats(pa.array(texts, pa.string())).to_pylist() == list(
        map(float, texts)
    )


def test_split_fields_handles_long_and_truncated_fields(spark):
    long_field = 'a "quoted", word ' * 5_000
    lines = ['1,"' + long_field.replace('"', '""') + '",2', '1,"cut, o', ",,"]
    expected = [["1", long_field, "2"], ["1", "cut, o"], ["", "", ""]]
    assert evaluate_expression(spark, csv_text.split_fields, lines) == expected


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            LongType(),
            {
                "6": 6,
                " 6 ": 6,
                "-6.0": -6,
                "1.5250E+04": 15_250,
                "9007199254740993.0": 2**53 + 1,
            }
            | {str(-(2**63)): -(2**63), f"{2**63 - 1}.0": 2**63 - 1}
            | dict.fromkeys(
                [str(2**63), "6.5", "1e-30", "1e-999999999", "Infinity", "six", ""]
            ),
        ),
        (IntegerType(), {"7.0": 7, str(2**31): None, f"{2**31}.0": None}),
        (
            DoubleType(),
            {
                ".5": 0.5,
                "5.": 5.0,
                "1e3": 1000.0,
                "Infinity": math.inf,
                "-Infinity": -math.inf,
            }
            | dict.fromkeys(["NaN", "1d", "2f", "0x1p3", "1,5", "e", ""]),
        ),
        (StringType(), {" a ": " a ", "nan": "nan", "NaN": None, "": None}),
        (
            DecimalType(4, 2),
            {"12.5": Decimal("12.50"), "123": None, "x": None, "": None},
        ),
        (
            LongType(),
            {"007": 7, "0" * 30 + "1": 1, "9" * 5_000: None, "\u0663": None, "-": None},
        ),
        (
            DoubleType(),
            {"0.1": 0.1, "1" + "0" * 400: math.inf, ".": None, "1.2.3": None},
        ),
    ],
    ids=["bigint", "int", "double", "string", "decimal", "odd digits", "odd points"],
)
def test_fields_parse_exactly_or_become_null(spark, data_type, cases):
    files = [(1, "a.csv", "Number,Value")]
    lines = [(1, f'{number},"{field}"') for number, field in enumerate(cases)]
    delivery = delivery_from_tables(
        create_local_dataframe(
            spark, files, "file_id int, file_path string, header_line string"
        ),
        create_local_dataframe(spark, lines, "file_id int, line_text string"),
    )
    schema = StructType().add("number", "long").add("value", data_type)
    parsed_df = csv_flows.parse_lines(delivery, schema)
    assert rows(csv_flows.to_table_rows(parsed_df, schema)) == list(
        enumerate(cases.values())
    )
    invalid_fields = [
        field
        for field, value in cases.items()
        if value is None and field not in ("", "NaN")
    ]
    assert rows(parsed_df.filter("outcome != 'loaded'"), "bad_column") == [
        ("value",)
    ] * len(invalid_fields)


def test_large_batch_is_parsed_in_chunks(monkeypatch):
    original_split, chunk_sizes = csv_fields.split, []

    def spy_split(lines):
        chunk_sizes.append(lines.nbytes)
        return original_split(lines)

    monkeypatch.setattr(csv_fields, "split", spy_split)
    # Synthetic lines; the last one has a deliberately malformed number.
    texts = [f'{row},{row}.5,"a,{row}"' + ",0" * 200 for row in range(9_999)] + [
        "1,x,é"
    ]
    parsed = csv_fields.read_columns(
        pa.array(texts), np.tile([0, 1, 2], (len(texts), 1)), (1, 1)
    )
    assert [tuple(line.values()) for line in parsed.to_pylist()] == [
        *(([row], [row + 0.5], [f"a,{row}"], 203, None) for row in range(9_999)),
        ([1], [None], ["é"], 3, 1),
    ]
    assert max(chunk_sizes) < 2**20
