"""Parsing of uploaded CSV lines: quoting, ragged rows, bad literals, rejects.

The upload lines below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopfloor.schemas import ITEM_UPLOADS
from shopfloor.sources.uploads import split_fields, typed_uploads, validate_records

HEADER = "order_item_id,order_id,product_id,quantity,unit_price,discount"


@pytest.fixture(scope="module")
def uploads(spark):
    lines = [
        ("a.csv", 1, "﻿" + HEADER + "\r"),
        ("a.csv", 2, "1,10,100,2,9.99,0.10\r"),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, '2,10,"101",3.0,abc,"0,15"'),
        ("a.csv", 5, '3,10,102,1,5.5,0.05,"note, ""rush"" order"'),
        ("a.csv", 6, "4,10"),
        ("a.csv", 7, "5,10,103,,7.25,0.00"),
        ("a.csv", 8, ""),
        ("b.csv", 1, "whatever the header says"),
        ("b.csv", 2, '6,11,104,-1,1e1,.5'),
        ("b.csv", 3, '7,11,105,4,"x' + "ñ" * 5000 + '",0.1'),
    ]
    return spark.createDataFrame(lines, ITEM_UPLOADS)


def by_line(df):
    return {(r.file_name, r.line_number): r for r in df.collect()}


def test_records_skip_header_and_blank_lines(uploads):
    got = by_line(typed_uploads(uploads))
    assert sorted(got) == [("a.csv", 2), ("a.csv", 4), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("b.csv", 2), ("b.csv", 3)]


def test_fields_bind_by_position_and_bad_values_become_null(uploads):
    got = by_line(typed_uploads(uploads))
    assert tuple(got[("a.csv", 2)])[2:] == (1, 10, 100, 2, 9.99, 0.10)
    # A quoted number is a number; 3.0 is not an integer; abc and "0,15" are not numbers.
    assert tuple(got[("a.csv", 4)])[2:] == (2, 10, 101, None, None, None)
    # An extra quoted field with commas and doubled quotes is ignored.
    assert tuple(got[("a.csv", 5)])[2:] == (3, 10, 102, 1, 5.5, 0.05)
    assert tuple(got[("a.csv", 6)])[2:] == (4, 10, None, None, None, None)
    assert tuple(got[("a.csv", 7)])[2:] == (5, 10, 103, None, 7.25, 0.0)
    assert tuple(got[("b.csv", 2)])[2:] == (6, 11, 104, -1, 10.0, 0.5)
    assert got[("b.csv", 3)].unit_price is None


def test_rejects_have_one_reason_and_cover_every_record(uploads):
    passing, rejected = validate_records(uploads)
    reasons = {k: r.reason for k, r in by_line(rejected).items()}
    assert reasons == {
        ("a.csv", 4): "bad_value",
        ("a.csv", 5): "field_count",
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "missing_value",
        ("b.csv", 3): "bad_value",
    }
    assert sorted(by_line(passing)) == [("a.csv", 2), ("b.csv", 2)]
    assert by_line(rejected)[("a.csv", 4)].line == '2,10,"101",3.0,abc,"0,15"'


def test_empty_fields_keep_their_places(spark):
    # Lines made up for the test: an empty first, middle and last field, and only commas.
    lines = [",10,100,2,9.99,0.1", "1,,100,2,9.99,0.1", "1,10,100,2,9.99,", ",,,,,"]
    fields = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").select(
        "i", split_fields(F.col("line")).alias("f")
    )
    assert {r.i: r.f for r in fields.collect()} == {i: x.split(",") for i, x in enumerate(lines)}
