"""Users who are forgotten, in the master dataset and in the stored views."""

import collections
import os
import re

import brute
import pytest

from tagpulse.operators.forget import without_users
from tagpulse.plans.forget import forget_users
from tagpulse.sources import tables
from tagpulse.sources.master import MasterArchive
from tagpulse.sources.snapshots import ViewStore
from tagpulse.streaming import live

# Made-up lines, each with what is left of it when user 7 is forgotten; None if nothing is.
CASES = [
    ('<row Id="1" OwnerUserId="7" Score="2" />', '<row Id="1" Score="2" />'),
    ("<row Id='1' \t OwnerUserId = '7'/>", "<row Id='1'/>"),
    ('  <row OWNERUSERID="+007" OwnerUserId="&#55;" owneruserid="8"></row>\r', '  <row owneruserid="8"></row>\r'),
    ('<row Id="é𝒳" OwnerUserId="7" Body="&lt;𝒳" />', '<row Id="é𝒳" Body="&lt;𝒳" />'),
    ('<row Id="1" OwnerUserId="7"><row OwnerUserId="7"/></row>', '<row Id="1"><row OwnerUserId="7"/></row>'),
    ("<row Body='OwnerUserId=\"7\"' OwnerUserId=\"70\" />",) * 2,
    ('<row Body="OwnerUserId=" OwnerUserId="7" />', '<row Body="OwnerUserId=" />'),
    ('<row LastOwnerUserId="7" OwnerUserId="7.0" />',) * 2,
    ('<row Id="1" OwnerUserId="7" Tags="<a>" />', None),
    ("<row owneruserid='7'", None),
    ('<row OwnerUserId="7',) * 2,
    ('<row OwnerUserId= "7"',) * 2,
    ('<row OwnerUserId="77"',) * 2,
    ("",) * 2,
    (None, None),
]


def test_lines_lose_the_user_and_nothing_else(spark):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "n int, value string")
    expected = {i: left for i, (line, left) in enumerate(CASES) if left is not None or line is None}
    once = without_users(lines, [7, 9])
    assert {r.n: r.value for r in once.collect()} == expected
    assert {r.n: r.value for r in without_users(once, [7, 9]).collect()} == expected


def cleaned(value, user):
    """The line without the user, for lines whose attributes hold no mention of their own."""
    if brute.parse(value) is None:
        return None if re.search(rf"OwnerUserId=([\"']){user}\1", value, re.I) else value
    return re.sub(rf"\s+OwnerUserId\s*=\s*([\"']){user}\1", "", value, flags=re.I)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_master_and_views(spark, data_root, tmp_path, folder):
    source, root = f"{data_root}/{folder}", str(tmp_path)
    master, store = MasterArchive(spark, f"{root}/master"), ViewStore(spark, f"{root}/store")
    master.load_batches(tables.post_lines(spark, source))
    live.publish_stores(spark, store, source)
    left = forget_users(master, [7], store)
    rows = [(cleaned(r["value"], 7), r["batch_id"]) for r in brute.read(source, "post_lines")]
    expected = collections.Counter(r for r in rows if r[0] is not None)
    assert collections.Counter(map(tuple, master.read().collect())) == expected
    owners = {r.owner_id for r in live.live_user_top_tags_view(store).collect()}
    assert owners == {r["owner_id"] for r in brute.read(source, "user_top_tag_store")} - {7}
    # No old copy of a changed line is left; the view's old folder is the caller's to delete.
    on_disk = spark.read.option("recursiveFileLookup", True).schema("value string").parquet(f"{root}/master/data")
    assert on_disk.count() == sum(expected.values())
    assert [os.path.basename(p) for p in left] == [live.USER_TOP_TAGS]
    before = master.log.state()
    assert forget_users(master, [7]) == [] and master.log.state() == before


def test_batches_that_arrive_meanwhile_are_cleaned_too(spark, tmp_path, monkeypatch):
    line, other = '<row Id="1" PostTypeId="2" OwnerUserId="7" />', '<row Id="2" PostTypeId="2" OwnerUserId="8" />'

    def rows(*values):
        return spark.createDataFrame([(v,) for v in values], "value string")

    earlier = MasterArchive(spark, str(tmp_path))
    earlier.append(rows(line, other))
    earlier.append(rows(other))
    master, rewrite, arrived = MasterArchive(spark, str(tmp_path)), MasterArchive._rewritten, []

    def and_append(self, entries, touched, change):
        found = rewrite(self, entries, touched, change)
        if not arrived:
            arrived.append(earlier.append(rows(line)))
        return found

    monkeypatch.setattr(MasterArchive, "_rewritten", and_append)
    old = forget_users(master, [7])
    left = '<row Id="1" PostTypeId="2" />'
    assert sorted(map(tuple, master.read().collect())) == sorted([(left, 0), (other, 0), (other, 1), (left, 2)])
    # Another run wrote these folders, so they are named instead of deleted.
    assert len(old) == 2 and all(os.path.isdir(p) for p in old) and set(old) <= set(master.unlisted())
