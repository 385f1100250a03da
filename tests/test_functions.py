from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tests.support import at
from tillhouse.functions.casts import try_date, try_number, try_utc_time
from tillhouse.functions.html import data_row
from tillhouse.functions.items import attribute, is_valid_item, parse_item
from tillhouse.functions.money import WideAmount
from tillhouse.functions.text import (
    cell_text,
    cleaned,
    digits_only,
    replace_prefix,
    sql_text,
)
from tillhouse.functions.times import (
    epoch_micros,
    from_epoch_micros,
    run_label,
    time_bucket,
)
from tillhouse.session import create_literal_df


def assert_maps(spark, transform, cases: dict, input_type: str = "string") -> None:
    input_df = create_literal_df(
        spark, [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", transform(col("value"))).collect()) == cases


def test_try_number_rounds_half_away_from_zero(spark):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        "-0.4": 0,
        ".75": 1,
        "5.": 5,
        " +3 ": 3,
        "1E+2": 100,
        "25e-1": 3,
        "0e999": 0,
    }
    assert_maps(
        spark,
        lambda text: try_number(text, 10, 0),
        cases | {"1e-999999999": 0, "9999999999.4": 9999999999},
    )


def test_try_number_returns_null_for_invalid_input_and_overflow(spark):
    invalid = [
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1,000",
        "1 0",
        "\t1",
        "1\n",
        "٣",
        "NaN",
        "1d",
        "0x1",
        "9999999999.5",
        "1e999999999",
    ]
    assert_maps(
        spark, lambda text: try_number(text, 10, 0), dict.fromkeys([*invalid, None])
    )


def test_try_number_preserves_38_digit_precision(spark):
    largest = "9" * 34 + ".9999"
    cases = {
        largest: Decimal(largest),
        f"{largest}5": None,
        "1.23455": Decimal("1.2346"),
        "5e-5": Decimal("0.0001"),
    }
    assert_maps(spark, lambda text: try_number(text, 38, 4), cases)


def test_try_date_requires_valid_date_in_strict_format(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024",
        "2024-01-05 00:00:00",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        try_date,
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
        | dict.fromkeys(invalid),
    )


def test_try_utc_time_requires_valid_timestamp_in_strict_format(spark):
    invalid = [
        "2024-03-09 17:05:00Z",
        "2024-03-09T17:05:00",
        "2024-03-09T24:00:00Z",
        "2024-03-09T17:05:60Z",
    ]
    assert_maps(
        spark,
        try_utc_time,
        {"2024-03-10T02:30:00Z": at("2024-03-10 02:30")} | dict.fromkeys(invalid),
    )


def test_cleaning_recognizes_only_ascii_spaces_and_digits(spark):
    assert_maps(spark, cleaned, {" A b ": "a b", "\xa0É\t": "\xa0é\t", "  ": None})
    assert_maps(spark, digits_only, {"+1 (23) 4": "1234", "٣ n/a": None})


def test_replace_prefix_replaces_only_leading_match(spark):
    cases = {"in/a/in/b": "out/a/in/b", "x/in/b": "x/in/b"}
    assert_maps(spark, lambda path: replace_prefix(path, "in/", lit("out/")), cases)


def test_html_cells_are_escaped_once_and_null_renders_empty(spark):
    cases = {
        '<b>&amp;"': '<tr><td>&lt;b&gt;&amp;amp;"</td></tr>',
        None: "<tr><td></td></tr>",
    }
    assert_maps(spark, lambda value: data_row([cell_text(value)]), cases)


def test_sql_text_escapes_quotes_and_backslashes(spark):
    text = "it's \\' a \\n"
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_timestamp_arithmetic_is_exact_in_any_year_and_time_zone(spark):
    timestamps = map(
        at,
        [
            "2024-03-10 02:30:00.000001",
            "1969-12-31 23:59:59.999999",
            "9999-12-31 23:59:59.999999",
        ],
    )
    assert_maps(
        spark,
        lambda ts: from_epoch_micros(epoch_micros(ts)),
        {t: t for t in timestamps},
        "timestamp_ntz",
    )
    hour = timedelta(hours=1)
    buckets = {
        at("1969-12-31 23:59"): at("1969-12-31 23:00"),
        at("2024-03-10 02:00"): at("2024-03-10 02:00"),
    }
    assert_maps(
        spark,
        lambda ts: from_epoch_micros(time_bucket(ts, hour)),
        buckets,
        "timestamp_ntz",
    )
    assert run_label(at("2025-07-01 02:00")) == "20250701_020000"


def test_valid_item_is_exactly_one_complete_json_object(spark):
    valid = ["{}", " {\n} ", '{"a":{"S":"}"}}\r\n']
    # Synthetic inputs, intentionally malformed for this test.
    malformed = [
        '{"a":{"S":"x"}',
        '{"a":1}}',
        '{"a":1} {"b":2}',
        '{"a":1,}',
        "{'a':1}",
        '["}',
        "[{}]",
        "}",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert_maps(spark, lambda text: is_valid_item(parse_item(text)), cases)


def test_attributes_match_name_and_type_tag_exactly(spark):
    cases = {
        '{"a":{"M":{"b":{"S":"\\u00e9"}}}}': "é",
        '{"a":{"M":{"B":{"S":"x"}}}}': None,
        '{"a":{"M":{"b":{"N":"1"}}}}': None,
    }
    assert_maps(spark, lambda text: attribute(parse_item(text), "a.b"), cases)


def test_wide_sums_are_exact_and_null_only_if_result_overflows(spark):
    huge = Decimal("9" * 34 + ".9999")
    tiny = Decimal("0.0001")
    rows = [
        ("cancels", huge, 9),
        ("cancels", huge.copy_negate(), 9),
        ("cancels", tiny, 3),
        ("fits", huge, 1),
    ]
    rows += [
        ("product", huge, 2),
        ("product", tiny, 1),
        ("sum", huge, 1),
        ("sum", tiny, 1),
    ]
    lines = create_literal_df(
        spark, rows, "name string, price decimal(38,4), quantity decimal(10,0)"
    )
    totals = lines.groupBy("name").agg(
        WideAmount.of("price").times("quantity").summed().value()
    )
    assert dict(totals.collect()) == {
        "cancels": 3 * tiny,
        "fits": huge,
        "product": None,
        "sum": None,
    }
