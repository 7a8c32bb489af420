"""The post parser against Python's XML parser, line by line, plus hand-made edge cases."""

import collections

import brute
import pytest
from pyspark.sql import functions as F

from tagpulse.functions import text, xml
from tagpulse.operators import posts
from tagpulse.sources import tables


def _spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_parse_matches_xml_parser(spark, request, folder):
    folder = request.getfixturevalue(folder)
    parsed = posts.parse_lines(tables.post_lines(spark, folder), keep_value=True)
    got = {}
    for r in _spark_rows(parsed):
        got.setdefault(r["value"], []).append(r)
    checked = 0
    for row in brute.read(folder, "post_lines"):
        expected = brute.parse(row["value"])
        mine = got[row["value"]][0]
        assert mine["is_post"] == (expected is not None), row["value"][:200]
        if expected is None:
            continue
        for field in ("id", "post_type", "parent_id", "score", "owner_id", "tags", "owner_raw"):
            assert mine[field] == expected[field], (field, row["value"][:200])
        checked += 1
    assert checked > 400


def _lines(spark, values):
    return spark.createDataFrame([(v, 0) for v in values], tables.POST_LINES_SCHEMA)


# Made-up post lines covering the parser's edge cases.
EDGE_LINES = [
    '<other Id="1" PostTypeId="1" Tags="x"/>',
    '<row Id="2" PostTypeId="01" Tags="x"/>',
    '<row Id="3" PostTypeId=" 1" Tags="x"/>',
    "<row Id='4' PostTypeId='1' Tags='&#60;a b&#x3E;'/>",
    '<row Id="5" PostTypeId="1" Tags="<a>"/>',
    '<row Id="6" PostTypeId="1"/>',
    '<row PostTypeId="1" Tags="x"/>',
    '<row PostTypeId="2" ParentId="1" Score="1.5"/>',
    '<row Id="9" PostTypeId="1" Tags="x"/> junk',
    '<row id="10" posttypeid="1" tags="x"/>',
    '  <row Id="11" PostTypeId="1" Tags="&lt;c++&gt;&lt;C#&gt;&lt;c++&gt;"/>\r',
    '<row Id="12" PostTypeId="1" Tags="&amp;lt;x&amp;gt;" Score="-3"/>',
    '<row Id="13" PostTypeId="1" Tags="&#38;lt;y"/>',
    '<row Id="14" PostTypeId="1" Tags="a　b c d"/>',
    '<row Id="15" PostTypeId="1" Tags="a" Tags="b"/>',
    '<row Id="16" PostTypeId="1" Tags="&nbsp;"/>',
    '<row Id="17" PostTypeId="1" Tags="&#1;"/>',
    '<row Id="18" PostTypeId="1" Tags="x\x01"/>',
    '<?xml version="1.0" encoding="utf-8"?>',
    "<posts>",
    "</posts>",
    "",
    "   ",
    '<row Id="19" PostTypeId="1" Tags="x">text</row>',
    '<row Id="20" PostTypeId="1" Tags="x">a]]>b</row>',
    '<row Id="21" PostTypeId="1" Body="a]]>b" Tags="&#x1F600;"/>',
    '<row Id="99999999999999999999" PostTypeId="2" OwnerUserId="+7" ParentId="-0" Score="+2"/>',
    '<row Id="30" PostTypeId="1" Tags="x"><b/></row>',
    '<row Id="31" PostTypeId="1" Tags="x"> a <b Id="9" Score="1">c<b>&lt;</b></b> <!-- & < - --> </row> ',
    '<row Id="32" PostTypeId="1"><![CDATA[<a> & <!-- ]]><?note <b> & ?></row>',
    '<row Id="33" PostTypeId="1"><b></row></b>',
    '<row Id="34" PostTypeId="1"><b x="1" x="2"/></row>',
    '<row Id="35" PostTypeId="1"><b>&nbsp;</b></row>',
    '<row Id="36" PostTypeId="1"><b>a]]>b</b></row>',
    '<row Id="37" PostTypeId="1"><!-- a -- b --></row>',
    '<row Id="38" PostTypeId="1"/><row Id="39"/>',
    '<row Id="40" PostTypeId="1"><b></row>',
    '<row Id="41" PostTypeId="1"></b></row>',
    '<row Id="42" PostTypeId="1"><b/></row><c/>',
    '<row Id="43" PostTypeId="1"><?xml version="1.0"?></row>',
    '<row Id="44" PostTypeId="1">a < b</row>',
    '<row Id="45" PostTypeId="1"><row/><row></row></row>',
    '<row Id="46" Id="47"><b/></row>',
    '<row Id="48"><aa><a/></aa></row>',
    '<row Id="49"><aa></a></row>',
    '<row Id="50" Body="a]]>b"><b x="]]>"/></row>',
]


def test_parse_edge_cases_match_xml_parser(spark):
    parsed = _spark_rows(posts.parse_lines(_lines(spark, EDGE_LINES), keep_value=True))
    assert len(parsed) == len(EDGE_LINES)
    by_value = {r["value"]: r for r in parsed}
    for line in EDGE_LINES:
        expected = brute.parse(line)
        mine = by_value[line]
        assert mine["is_post"] == (expected is not None), line
        if expected is not None:
            for field in ("id", "post_type", "parent_id", "score", "owner_id", "tags"):
                assert mine[field] == expected[field], (field, line)


def test_characters_that_xml_forbids(spark):
    codes = [*range(0x20), 0x20, 0x7F, 0x85, 0xD7FF, 0xE000, 0xFFFD, 0xFFFE, 0xFFFF, 0x10000, 0x1FFFE, 0x10FFFF]
    rows = spark.createDataFrame([(c, f'<row Id="{chr(c)}" />') for c in codes], "code INT, value STRING")
    refused = {r.code for r in rows.where(~xml.is_element_line("value")).collect()}
    assert refused == {*range(0x20), 0xFFFE, 0xFFFF} - {0x9, 0xA, 0xD}


def test_parse_of_some_columns_equals_the_whole_parse(spark, odd_dir):
    lines = tables.post_lines(spark, odd_dir)
    whole = posts.parse_lines(lines, ["Body"], keep_value=True).where("is_post").select("value", "tags", "owner_raw", "Body")
    again = posts.parse_lines(whole.select("value"), ["Body"], (), True, ["tags", "owner_raw"], known_posts=True)
    assert again.columns == ["value", "is_post", "tags", "owner_raw", "Body"]
    assert again.where("not is_post").isEmpty()
    assert whole.exceptAll(again.drop("is_post")).isEmpty() and again.drop("is_post").exceptAll(whole).isEmpty()


def test_parse_keeps_repeats_and_batch(spark):
    lines = spark.createDataFrame(
        [('<row Id="1" PostTypeId="1" Tags="&lt;a&gt;"/>', 3)] * 3 + [("<posts>", 4)], tables.POST_LINES_SCHEMA
    )
    out = posts.parse_posts(lines).collect()
    assert [(r.id, r.batch_id, r.tags) for r in out] == [(1, 3, ["a"])] * 3


def test_malformed_and_parsed_partition_the_lines(spark, odd_dir):
    lines = tables.post_lines(spark, odd_dir)
    total = lines.count()
    bad = posts.malformed_lines(lines).count()
    good = posts.parse_posts(lines).count()
    assert bad + good == total
    assert bad == sum(1 for r in brute.read(odd_dir, "post_lines") if brute.parse(r["value"]) is None)


def test_parse_runs_once_in_the_plan(spark, odd_dir):
    df = posts.questions(posts.parse_posts(tables.post_lines(spark, odd_dir))).where(F.size("tags") > 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count(xml.ELEMENT_LINE) == 1
    assert plan.count(xml.ATTRIBUTE) == 2  # names once, values once


def test_rejected_reasons(spark):
    # Made-up lines, one per rejection reason, plus rows that must not be rejected.
    lines = [
        '<row PostTypeId="1" Tags="x"/>',
        '<row Id="2" PostTypeId="1"/>',
        '<row Id="3" PostTypeId="2" Score="1" OwnerUserId="5"/>',
        '<row Id="4" PostTypeId="2" ParentId="1" OwnerUserId="5"/>',
        '<row Id="5" PostTypeId="2" ParentId="1" Score="1" OwnerUserId="x5"/>',
        '<row Id="6" PostTypeId="2" ParentId="1" Score="1" OwnerUserId=""/>',
        '<row Id="7" PostTypeId="2" ParentId="1" Score="1" OwnerUserId="-1"/>',
        '<row Id="8" PostTypeId="2" ParentId="1" Score="1"/>',
        '<row Id="9" PostTypeId="3"/>',
    ]
    parsed = posts.parse_lines(_lines(spark, lines), keep_value=True)
    got = collections.Counter(r.reason for r in posts.rejected_posts(parsed).collect())
    assert got == {
        "question_id": 1,
        "question_tags": 1,
        "answer_parent": 1,
        "answer_score": 1,
        "answer_owner": 1,
    }


def test_owner_kinds(spark):
    from tagpulse.functions.text import owner_kind

    # Made-up owner values, one per kind, including an integer too long for 64 bits.
    values = [None, "", "x7", "-1", "-01", "0", "+0", "42", "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "raw STRING")
    got = [r.kind for r in df.select(owner_kind("raw").alias("kind")).collect()]
    assert got == ["missing", "empty", "invalid", "minus_one", "minus_one", "zero", "zero", "user", "user"]


def test_a_line_with_many_children(spark):
    many = '<row Id="5">' + '<b x="1">text</b>' * 20_000 + "</row>"
    assert [r.id for r in posts.parse_posts(_lines(spark, [many, many + "<b/>"])).collect()] == [5]
    assert posts.malformed_lines(_lines(spark, [many, many + "<b/>"])).count() == 1


def test_many_attributes_and_final_line_feeds(spark):
    many = "<row " + " ".join(f'a{i}="1"' for i in range(50_000)) + " />"
    rows = spark.createDataFrame([(many,), ('<row Id="12&#xA;" />',), ('<row Id="12" />',)], "value string")
    read = rows.select(xml.is_element_line("value").alias("ok"), xml.attribute("value", "Id").alias("id"))
    assert [tuple(r) for r in read.select("ok", text.parse_long("id")).collect()] == [(True, None), (True, None), (True, 12)]
