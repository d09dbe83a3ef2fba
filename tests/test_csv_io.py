"""CSV writing, tolerant loading and typed loading with declared overrides."""

from __future__ import annotations

import csv
import io
import os
import tempfile

from pyspark.sql import types as T

from lodgeframe.schemas import LISTINGS_CSV_OVERRIDES, REVIEWS_SCHEMA
from lodgeframe.sources import csv_io


def fresh_folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "out")


def test_write_quotes_only_where_needed(spark):
    rows = [(" lead", "trail ", "a,b", 'say "hi"', "plain"), ("", "", "", "", "cr\rx"), ("#1", "two\nlines", "é", "\\", "x")]
    folder = fresh_folder()
    csv_io.write_csv(spark.createDataFrame(rows, REVIEWS_SCHEMA).coalesce(1), folder)
    name = next(f for f in os.listdir(folder) if f.startswith("part-"))
    with open(os.path.join(folder, name), "rb") as f:
        text = f.read()
    assert text == ("listing_id,date,reviewer_name,comments,sentiment\r\n"
                    ' lead,trail ,"a,b","say ""hi""",plain\r\n,,,,"cr\rx"\r\n#1,"two\nlines",é,\\,x\r\n').encode()
    assert [tuple(r) for r in csv.reader(io.StringIO(text.decode(), newline=""))][1:] == rows
    assert sorted(map(tuple, csv_io.read_csv_text(spark, folder).collect())) == sorted(rows)


def test_tolerant_load_skips_bad_records(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up export with damaged records.
    content = ("listing_id,date,reviewer_name,comments,sentiment\n"
               "1,2024-01-01,Kim,ok,positive\r\n"
               '2,2024-01-02,Lee,"quoted, comma",neutral\n'
               '"3,2024-01-03,Max,""wrapped"",negative"\n'
               "4,2024-01-04,Noa,bad, comma,negative\n"
               '5,2024-01-05,Oli,"two\nlines",positive\r\n'
               "6,2024-01-06,,,\r\n"
               "\n"
               "7,2024-01-07,Pat,short\n")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(content)
    got = [tuple(r) for r in csv_io.load_csv_tolerant(spark, folder).orderBy("listing_id").collect()]
    assert got == [
        ("1", "2024-01-01", "Kim", "ok", "positive"),
        ("2", "2024-01-02", "Lee", "quoted, comma", "neutral"),
        ("5", "2024-01-05", "Oli", "two\nlines", "positive"),
        ("6", "2024-01-06", None, None, None),
    ]


def test_typed_load_with_overrides(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    content = ("id,listing_url,name,room_type,minimum_nights,host_id,price,created_at,updated_at,last_scraped,host_since\n"
               '7,https://stays.example.org/rooms/7,"Flat, ""sunny""",Entire home,2,9,41.50,'
               "2024-01-01T10:00:00.123456Z,2024-01-02T10:00:00.000000Z,2024-02-01T00:00:00.000000Z,\n"
               "8,https://stays.example.org/rooms/8,,Private room,1,,20,"
               "2024-01-01T10:00:00.000000Z,2024-01-02T10:00:00.000000Z,2024-02-01T00:00:00.000000Z,"
               "2020-05-05T05:05:05.000000Z\n")
    with open(os.path.join(folder, "listings.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(content)
    df = csv_io.load_csv(spark, folder, LISTINGS_CSV_OVERRIDES)
    types = {f.name: f.dataType for f in df.schema.fields}
    assert types["id"] == T.LongType() and types["price"] == T.DecimalType(18, 3)
    assert types["created_at"] == T.TimestampType() and types["host_since"] == T.TimestampType()
    assert types["name"] == T.StringType()
    rows = df.orderBy("id").collect()
    assert rows[0].name == 'Flat, "sunny"' and rows[0].host_since is None
    assert rows[1].name is None and rows[1].host_id is None


def test_fully_declared_load_skips_inference(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("a,b\n1,x\n2,\n")
    df = csv_io.load_csv(spark, folder, {"a": T.StringType(), "b": T.StringType()})
    assert [f.dataType for f in df.schema.fields] == [T.StringType(), T.StringType()]
    assert [tuple(r) for r in df.orderBy("a").collect()] == [("1", "x"), ("2", None)]
