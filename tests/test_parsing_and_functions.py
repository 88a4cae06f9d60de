"""Parsing, text, number and date expressions on small hand-built rows."""

from pyspark.sql import functions as F

from sluice.functions.dates import days_between, iso_date_text, strict_date
from sluice.functions.text import before_first, strip_spaces, strip_spaces_tabs, text_part
from sluice.plans.trade import TRADE_FIELDS, parse_trade_lines
from sluice.sources.delimited import parse_quoted, parse_split
from sluice.sources.text import drop_header_lines, feed_header

HEADER = ",".join(TRADE_FIELDS)


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")


def test_quoted_parse_rules(spark):
    feed = lines(spark, [
        HEADER,
        'Exports,2015,01/01/2015,Thursday,02/01/2014,C1,"Wool ""greasy"", scoured",Air,$,10,20',
        "Imports,2015,1/2/2020,Friday,,C2,Fruit,Sea,$",                  # 9 fields
        "Exports,2015,01/01/2015,Thursday,x,C3,Nuts,Air,$,5,6,extra",   # 12 fields
        "",                                                            # blank
        "   ",                                                         # white space only
        HEADER,                                                        # repeated header
        " exports,2015,a,b,c,d,e,f, $ ,n/a,7",                         # spaces kept
    ])
    rows = {r.line_id: r for r in parse_trade_lines(feed, feed_header(feed), TRADE_FIELDS).collect()}
    assert sorted(rows) == [1, 2, 3, 7]
    assert rows[1].Commodity == 'Wool "greasy", scoured' and rows[1].Cumulative == "20"
    assert rows[2].Current_Match is None and rows[2].Value is None and rows[2].Cumulative is None
    assert rows[3].Cumulative == "6"
    assert rows[7].Direction == " exports" and rows[7].Measure == " $ "


def test_raw_split_keeps_quotes_and_empty_fields(spark):
    feed = lines(spark, ['a,"b,c",,d'])
    row = parse_split(feed, ["f1", "f2", "f3", "f4", "f5", "f6"], ",").first()
    assert (row.f1, row.f2, row.f3, row.f4, row.f5, row.f6) == ("a", '"b', 'c"', "", "d", None)


def test_header_drop_is_exact(spark):
    feed = lines(spark, ["H,1", "x", "H,1", "h,1", "H,1 ", ""])
    kept = drop_header_lines(feed, feed_header(feed)).orderBy("line_id").collect()
    assert [r.line for r in kept] == ["x", "h,1", "H,1 ", ""]


def test_quotes_protect_separators_anywhere_in_a_field(spark):
    feed = lines(spark, [' "a,b",2', 'x"y,z"w,2', '"a ""q"", b",,3', '"open,1,2', '"",x', "a", "q" * 60_000 + ",1",
                         '"' + '""' * 3000 + '",5'])
    got = [tuple(r)[1:] for r in parse_quoted(feed, ["p", "q", "r"]).orderBy("line_id").collect()]
    assert got == [(' "a,b"', "2", None), ('x"y,z"w', "2", None), ('a "q", b', None, "3"), ('"open,1,2', None, None),
                   (None, "x", None), ("a", None, None), ("q" * 60_000, "1", None), ('"' * 3000, "5", None)]


BODY = '{"results":[{"user":{"gender":"f","location":{"zip":7}}}]}'
BODIES = {  # text: whether it is one JSON object, and how many users it holds
    BODY: (True, 1), f"\n\t {BODY} \r\n": (True, 1), f"{BODY} garbage": (False, None), BODY * 2: (False, None),
    f"{BODY}]": (False, None), f"{BODY},0]": (False, None), "{'results':[]}": (False, None), '{"a":NaN}': (False, None),
    '{"results":"none"}': (True, 0), '{"results":{"a":1}}': (True, 0), '{"a":1,"a":2}': (True, 0), "{}": (True, 0),
    '{"results":[{"user":{"name":"text","gender":"m"}},5]}': (True, 2), "[1]": (False, None), '"{}"': (False, None),
    "": (False, None), "{": (False, None), '{"a":"' + "x" * 3_000_000 + '"}': (True, 0),
}

def test_strict_dates(spark):
    df = spark.createDataFrame([("01/02/2020", "05/02/2020"), ("31/02/2019", "01/01/2019"),
                                ("1/2/2020", "01/02/2020"), ("10/01/2020", "01/01/2020"), (None, "x")],
                               "a string, b string")
    out = df.select(iso_date_text(strict_date("a")).alias("a"), iso_date_text(strict_date("b")).alias("b"),
                    days_between(strict_date("b"), strict_date("a")).alias("d")).collect()
    assert [tuple(r) for r in out] == [("2020-02-01", "2020-02-05", 4), (None, "2019-01-01", None),
                                       (None, "2020-02-01", None), ("2020-01-10", "2020-01-01", -9),
                                       (None, None, None)]


def test_text_parts_and_words(spark):
    df = spark.createDataFrame([("1-2-2017", "Team Sports"), ("", " lead"), (None, "one"), ("ab\tc d", "x.y.z")],
                               "d string, c string")
    out = df.select(text_part("d", 7, 4), text_part("d", 4, 2), text_part("d", 1, 2), before_first("c", " "),
                    before_first("c", "."), strip_spaces("d"), strip_spaces_tabs(F.lit(" \tA b\t "))).collect()
    assert tuple(out[0])[:4] == ("17", "-2", "1-", "Team")
    assert tuple(out[1])[:4] == ("", "", "", "")
    assert tuple(out[2])[:4] == (None, None, None, "one")
    assert out[3][4] == "x" and out[3][5] == "ab\tc d" and out[3][6] == "A b"
