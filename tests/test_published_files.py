"""Files land under their publisher's headings; those with clashing headings are set aside."""

from __future__ import annotations

import datetime as dt

from wardline.sources import published

COLUMNS = ("facility_id", "city_town", "score")
LANDED = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)

# Files made up for the test.
FILES = {
    "plain one.csv": 'Facility ID,City/Town,Score\n1,"Ash\nford", 5\n2,"say ""hi""",\n',
    "upper.csv": '﻿SCORE,"CITY, (TOWN)",FACILITY-ID\n7,Elm,3\n7,Elm,3\n',
    "short.csv": "facility id\n4\n",
    "clash.csv": "Facility ID,FACILITY-ID,Score\n1,1,1\n",
    "unknown.csv": "Facility ID,Beds\n1,1\n",
    "empty.csv": "",
    "headings only.csv": "Score,Facility ID\n",
}


def test_nothing_to_land(spark, tmp_path):
    report = published.land_published(spark, [], COLUMNS, str(tmp_path / "raw"), "b", LANDED)
    assert report.isEmpty()
