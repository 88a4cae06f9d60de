"""Write-then-read round trips, folder layout and partition pruning."""

import uuid

import pytest
from pyspark.sql import functions as F

from sluice.plans import trade, trade_files
from sluice.session import settings
from sluice.sources.files import FILE_ROWS, FORMATS, list_files, read_files, write_files

SCHEMA = "k string, v string"
# Strings that lossy defaults would change: leading zeros, empty, NULL, outer
# spaces, separators, quotes, markup characters and non-ASCII text.
TRICKY = [("a", "007"), ("b", ""), ("c", None), ("d", "  spaced  "), ("e", 'x,"y"'),
          ("f", "<b>&amp;</b>"), ("g", "Zoë – café"), ("h", "\ttab"), ("i", "two\nlines"), ("j", "\r"), ("k", "a\r\nb"),
          ("l", "\\N"), ("m", "\\\\N"), ("n", "\\"), ("o", '"\n,"'), ("p", "\x01\x02\x1f"), ("q", "_x0001_ _x005F_x0001_"),
          ("r", "_x0001\x02_"), ("s", "\x00\ufffe\uffff\x7f\x85\u2028")]


@pytest.mark.parametrize("fmt", FORMATS)
def test_round_trip_is_lossless(spark, scratch, fmt):
    df = spark.createDataFrame(TRICKY + TRICKY[:2], SCHEMA)
    write_files(df, f"{scratch}/{fmt}", fmt, header=True)
    back = read_files(spark, f"{scratch}/{fmt}", fmt, SCHEMA, header=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


@pytest.mark.parametrize("fmt", FORMATS)
def test_each_string_survives_alone_in_the_first_row(spark, scratch, fmt):
    """Files without a header, whose first line break may lie inside a value."""
    df = spark.createDataFrame([(v, "x", n) for n, v in TRICKY], "v string, w string, n string")
    write_files(df, f"{scratch}/{fmt}", fmt, partition_by=["n"])
    back = read_files(spark, f"{scratch}/{fmt}", fmt, df.schema)
    assert sorted(back.select(df.columns).collect(), key=str) == sorted(df.collect(), key=str)


def test_xml_holds_every_character(spark, scratch):
    chars = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000] + ["\U0001f600", "\U0010ffff"]
    rows = [(i, "".join(chars[i:i + 500])) for i in range(0, len(chars), 500)] + [(-1 - i, c) for i, c in enumerate(chars[:300])]
    df = spark.createDataFrame(rows, "k long, v string")
    nested = df.select("k", F.struct("v", F.array("v").alias("a")).alias("s"))
    write_files(nested, f"{scratch}/xml", "xml")
    back = read_files(spark, f"{scratch}/xml", "xml", nested.schema)
    assert sorted((r.k, r.s.v, r.s.a[0]) for r in back.collect()) == sorted((k, v, v) for k, v in rows)


def test_xml_text_is_written_as_it_is(spark, scratch):
    """Only codes and characters that XML can't hold are written differently."""
    write_files(spark.createDataFrame([("snake_case _x12_ Zoë",)], "v string"), f"{scratch}/xml", "xml", num_files=1)
    assert "<v>snake_case _x12_ Zoë</v>" in spark.read.text(f"{scratch}/xml", wholetext=True).first().value


def test_outputs_hold_only_data_files(spark, scratch):
    df = spark.createDataFrame(TRICKY, SCHEMA)
    write_files(df, f"{scratch}/one", "csv", header=True, num_files=1)
    files = list_files(spark, f"{scratch}/one")
    assert len(files) == 1 and files[0].endswith(".csv")
    write_files(df, f"{scratch}/parts", "json", partition_by=["k"])
    names = list_files(spark, f"{scratch}/parts")
    assert not any(n.endswith(".crc") or "_SUCCESS" in n for n in names)
    assert len(names) == len(TRICKY)


def test_legs_single_file_layout(spark, small_tables, scratch):
    out = trade_files.legs_single_file(spark, small_tables, root=scratch)
    assert out.count() > 0
    for leg in ("tonnes_exports", "dollar_exports", "dollar_imports", "dollar_reimports"):
        files = list_files(spark, f"{scratch}/{leg}")
        assert len(files) == 1, files
        assert not files[0].startswith("_") and not files[0].endswith(".crc")


def test_day_slice_prunes_partitions(spark, small_tables, scratch):
    rows = trade_files.trade_rows(spark, small_tables)
    result = trade_files.consolidate(spark, rows, root=scratch)
    day = trade_files.read_published_day(spark, result.publish_path, "2019", "03", "15")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(year1" in plan
    expected = result.union.filter((F.col("year1") == "2019") & (F.col("month1") == "03")
                                   & (F.col("day1") == "15"))
    assert sorted(day.collect(), key=str) == sorted(expected.collect(), key=str)
    assert all(r.month1 == "03" for r in day.collect())


def test_append_leg_keeps_old_rows(spark, small_tables, scratch):
    rows = trade_files.trade_rows(spark, small_tables)
    first = trade_files.consolidate(spark, rows, root=f"{scratch}/a").union.count()
    legs = tuple(trade_files.Leg(leg.name, leg.direction, leg.measure, leg.fmt, "append",
                                 f"{scratch}/legs/{leg.name}")
                 for leg in trade_files.ConsolidationConfig().legs)
    config = trade_files.ConsolidationConfig(legs=legs, publish_path=f"{scratch}/pub")
    trade_files.consolidate(spark, rows, config)
    again = trade_files.consolidate(spark, rows, config).union.count()
    assert again == 2 * first


def jobs_of(spark, work):
    """What ``work`` returns, and how many Spark jobs it ran."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, group)
    try:
        out = work()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    return out, len(context.statusTracker().getJobIdsForGroup(group))


def test_union_is_counted_while_it_is_published(spark, small_tables, scratch):
    """Counts take no jobs of their own, and hold only pairs that have rows."""
    rows = trade_files.trade_rows(spark, small_tables).limit(50)
    none = trade_files.Leg("none", "Nowhere", "$", "json")
    for name, feed in (("all", rows), ("empty", rows.limit(0))):
        for fmt in ("json", "csv"):
            config = trade_files.ConsolidationConfig(trade_files.ConsolidationConfig().legs + (none,), publish_fmt=fmt)
            (_, plain), (got, counted) = (jobs_of(spark, lambda: trade_files.consolidate(
                spark, feed, config, f"{scratch}/{name}/{fmt}/{report}", report_counts=report)) for report in (False, True))
            want = got.union.groupBy("Direction", "Measure").count().collect()
            assert got.counts == {f"{r.Direction}|{r.Measure}": r["count"] for r in want}
            assert bool(want) == (name == "all") and counted == plain


def test_counts_hold_older_rows_of_an_appended_leg(spark, scratch):
    """Made-up rows: the folder of a leg already holds rows that no leg takes, one without a Direction."""
    def rows(*pairs):
        return spark.createDataFrame([(d, m, *[None] * 9) for d, m in pairs], trade_files.string_schema(
            ("Direction", "Measure", *(c for c in trade.TRADE_FIELDS if c not in ("Direction", "Measure")))))

    leg = trade_files.Leg("exports", "Exports", "$", "json", "append", f"{scratch}/leg")
    write_files(rows(("Exports", "$"), ("Transit", "$"), (None, "$")), leg.path, "json")
    result = trade_files.consolidate(spark, rows(("Exports", "$"), ("Imports", "$")), trade_files.ConsolidationConfig((leg,)),
                                     f"{scratch}/out", report_counts=True)
    assert result.counts == {"Exports|$": 2, "Transit|$": 1, "None|$": 1}


def test_formats_do_not_change_rows(spark, small_tables, scratch):
    rows = trade_files.trade_rows(spark, small_tables)
    swapped = tuple(trade_files.Leg(leg.name, leg.direction, leg.measure, fmt)
                    for leg, fmt in zip(trade_files.ConsolidationConfig().legs, ["xml", "avro", "csv", "json"]))
    a = trade_files.consolidate(spark, rows, root=f"{scratch}/a").union
    b = trade_files.consolidate(spark, rows, trade_files.ConsolidationConfig(legs=swapped),
                                root=f"{scratch}/b").union
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_csv_names_from_header_and_opt_in_inference(spark, scratch):
    df = spark.createDataFrame([("007", "1.5"), ("010", "2")], "zip string, amount string")
    write_files(df, f"{scratch}/h", "csv", header=True)
    named = read_files(spark, f"{scratch}/h", "csv", None, header=True)
    assert named.dtypes == [("zip", "string"), ("amount", "string")]
    assert sorted(r.zip for r in named.collect()) == ["007", "010"]
    inferred = read_files(spark, f"{scratch}/h", "csv", None, header=True, infer=True)
    assert dict(inferred.dtypes)["amount"] == "double"


def test_empty_and_missing_date_parts_stay_apart(spark, scratch):
    """Made-up feed rows with a short, an empty and a missing date."""
    header = ",".join(trade.TRADE_FIELDS)
    feed = [header, "Exports,2019,15/03/2019,Friday,15/03/2018,C,Wool,Air,$,1,1", "Exports,2019,1/2,Friday,,C,Wool,Air,$,2,2",
            "Exports,2019,,Friday,x,C,Wool,Air,$,3,3"]
    spark.createDataFrame(list(enumerate(feed)), "line_id long, line string").write.parquet(f"{scratch}/trade_lines.parquet")
    spark.createDataFrame([(1, header)], "line_no int, line string").write.parquet(f"{scratch}/trade_columns.parquet")
    years = trade_files.dollar_avro_by_year(spark, scratch, f"{scratch}/avro")
    got = {r.Value: (r.Year_Of_Date, r.Year_Of_Current_Match) for r in years.collect()}
    assert got == {"1": ("2019", "2018"), "2": ("", None), "3": (None, "")}
    day = trade_files.day_slice_from_partitions(spark, scratch, "", "", "1/")
    assert [(r.Value, r.year1, r.month1, r.day1) for r in day.collect()] == [("2", "", "", "1/")]


def test_xml_files_hold_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    """One task reads a whole XML file, so a large task's rows go to several."""
    monkeypatch.setitem(FILE_ROWS, "xml", 10)
    write_files(spark.range(35).coalesce(1), f"{scratch}/xml", "xml")
    assert len(list_files(spark, f"{scratch}/xml")) == 4
    assert read_files(spark, f"{scratch}/xml", "xml", "id long").count() == 35


def test_one_csv_file_is_read_by_several_tasks(spark, scratch):
    """Unless a value holds a line break; the rows are the same either way."""
    config = trade_files.ConsolidationConfig()
    for name, country in (("plain", 'a "quoted", name\r'), ("broken", 'two "\n lines')):
        values = {"Direction": F.lit("Exports"), "Measure": F.lit("Tonnes"), "Country": F.lit(country), "Value": F.col("id").cast("string")}
        rows = spark.range(3000).select(*(values.get(c, F.lit(None).cast("string")).alias(c) for c in trade.TRADE_FIELDS))
        paths = trade_files.write_legs(rows, config.legs, f"{scratch}/{name}", num_files=1)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "0"}):
            leg = trade_files.read_legs(spark, config.legs, paths, large_files=True)["tonnes_exports"]
            assert leg.exceptAll(rows).isEmpty()
            assert leg.count() == 3000
            assert (leg.select(F.spark_partition_id()).distinct().count() > 1) == (name == "plain")


def test_published_xml_is_smaller_than_its_text(spark, small_tables, scratch):
    union = trade.with_date_parts(trade_files.trade_rows(spark, small_tables).select(*trade.TRADE_FIELDS))
    trade_files.publish_xml(union, f"{scratch}/xml")
    written = spark.read.format("binaryFile").load(f"{scratch}/xml").agg(F.sum("length")).first()[0]
    assert written < union.agg(F.sum(F.length(F.concat_ws(",", *union.columns)))).first()[0]
    assert trade_files.read_xml_union(spark, f"{scratch}/xml").exceptAll(union).isEmpty()
