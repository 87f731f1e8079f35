"""File edges: CSV and JSON-line readers, the single-file advisory job and Parquet layouts."""

from __future__ import annotations

import glob
import os
import tempfile

from citystream.cli import health_advisory_job
from citystream.operators import air, transit
from citystream.sources.files import read_schedule_csv

# A made-up five-zone profile file and five readings, one per AQI band.
PROFILES = "zone_id,zone_name,population,num_schools\r\n701,Downtown,120000,18\r\n702,Airport,80000,10\r\n" \
           "703,Industrial,65000,8\r\n704,Residential,150000,25\r\n705,University,70000,12\r\n"
READINGS = "\n".join('{"zone_id": "%d", "aqi": %s, "event_time": "2026-07-31T10:0%d:00"}' % (701 + i, a, i)
                     for i, a in enumerate(["35", "72", "165", "248", "315"]))


def test_health_advisory_job_writes_one_csv(spark):
    work = tempfile.mkdtemp(prefix="advisory-")
    with open(os.path.join(work, "zones.csv"), "w") as f:
        f.write(PROFILES)
    with open(os.path.join(work, "readings.json"), "w") as f:
        f.write(READINGS + "\n")
    out = os.path.join(work, "out")
    health_advisory_job(spark, os.path.join(work, "readings.json"), os.path.join(work, "zones.csv"), out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "zone_id,zone_name,population,num_schools,aqi,AQI_Category,Health_Advisory,event_time"
    cats = [line.split(",")[5] for line in lines[1:]]
    assert sorted(cats) == sorted(["Good", "Moderate", "Unhealthy", "Very Unhealthy", "Hazardous"])
    health_advisory_job(spark, os.path.join(work, "readings.json"), os.path.join(work, "zones.csv"), out)
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1


def test_schedule_csv_keeps_empty_text_and_last_line(spark):
    work = tempfile.mkdtemp(prefix="schedule-")
    path = os.path.join(work, "route_schedule.csv")
    with open(path, "w") as f:
        f.write("route_id,route_name,terminal,scheduled_arrival_time\n"
                "RT-001,Whitefield - Majestic,Majestic Bus Stand,08:15:00\n"
                "RT-002,,KR Puram Terminal,08:20:00\n"
                "RT-001,Later Name,,08:30:00\n")
    schedule = read_schedule_csv(spark, path)
    rows = {r.line_no: r for r in schedule.collect()}
    assert rows[3].route_name == "" and rows[4].terminal == ""
    latest = {r.route_id: r for r in transit.latest_schedule(schedule).collect()}
    assert latest["RT-001"].route_name == "Later Name" and latest["RT-001"].line_no == 4


def test_advisory_sample_zones(spark):
    zones = spark.createDataFrame([(701, "Downtown", 120000, 18)], "zone_id int, zone_name string, "
                                                                   "population bigint, num_schools int")
    readings = spark.createDataFrame([("0701", 35.0, None)], "zone_id string, aqi double, event_time timestamp")
    row = air.health_advisory(readings, zones).first()
    assert (row.zone_id, row.AQI_Category, row.Health_Advisory) == (701, "Good", "Enjoy outdoor activities")


def test_validator_to_report_csv(spark, small):
    from citystream.cli import dead_letter_report_csv
    from citystream.plans.streams import stored_records
    from citystream.streaming import jobs
    from citystream.streaming.io import AVAILABLE_NOW, RecordSink, read_published, run_to_end
    work = tempfile.mkdtemp(prefix="dlq-report-")
    sink = RecordSink(path=os.path.join(work, "topics"))
    run_to_end(jobs.start_dead_letter_stream(spark, stored_records(small), sink, os.path.join(work, "cp"),
                                             trigger=AVAILABLE_NOW))
    dlq = read_published(spark, sink, "city.dlq")
    out = os.path.join(work, "report")
    dead_letter_report_csv(dlq, out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "error_reason,count,pct"
    counts = [int(line.split(",")[1]) for line in lines[1:]]
    assert counts == sorted(counts, reverse=True) and sum(counts) == dlq.count()
    assert abs(sum(float(line.split(",")[2]) for line in lines[1:]) - 100.0) < 0.5
