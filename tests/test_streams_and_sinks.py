"""The streaming contact tally, the referral merge and validated loading.

Rows built here are made up for the tests.
"""

from datetime import datetime

from pyspark.sql import functions as F

from caseflow.sources import validate as V
from caseflow.sources.tables import load_tables
from caseflow.streaming import sessions as ST
from caseflow.streaming import upsert as UP
from tests.builders import d, frame, sources
from tests.oracle import as_bag


def test_stream_tally_resumes_and_equals_the_batch_tally(spark, root, tmp_path):
    sessions = load_tables(spark, f"{root}/sf0.001").case_sessions
    parts = sessions.randomSplit([1.0, 1.0, 1.0], seed=7)
    inbox = str(tmp_path / "inbox")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts[0].write.parquet(inbox)
    ST.start_session_tally(spark, inbox, out, ckpt).awaitTermination()
    first = ST.read_session_tally(spark, out)
    assert as_bag(first.collect()) == as_bag(ST.session_tally(parts[0]).collect())
    # Later files arrive; the same checkpoint resumes where the first run stopped.
    for part in parts[1:]:
        part.write.mode("append").parquet(inbox)
    ST.start_session_tally(spark, inbox, out, ckpt).awaitTermination()
    got = ST.read_session_tally(spark, out)
    assert as_bag(got.collect()) == as_bag(ST.session_tally(sessions).collect())


def _links(spark, rows):
    return frame(spark, "linkages", rows)


def test_merge_is_idempotent_and_independent_of_batch_split(spark, tmp_path):
    base = [
        {"linkage_id": 1, "participant_id": 9, "linkage_type": "Housing",
         "entered_at": datetime(2024, 1, 2)},
        {"linkage_id": 2, "participant_id": 9, "linkage_type": "Education",
         "entered_at": datetime(2024, 2, 2)},
        {"linkage_id": 3, "participant_id": 8, "linkage_type": None,
         "entered_at": datetime(2024, 3, 2)},
    ]
    copies = base + [base[1]]
    one = str(tmp_path / "one")
    UP.merge_linkages(spark, one, _links(spark, copies), buckets=4)
    UP.merge_linkages(spark, one, _links(spark, copies), buckets=4)
    two = str(tmp_path / "two")
    for batch in ([copies[0]], copies[1:3], [copies[3]], [copies[3]]):
        UP.merge_linkages(spark, two, _links(spark, batch), buckets=4)
    a = UP.read_linkages(spark, one).collect()
    b = UP.read_linkages(spark, two).collect()
    assert as_bag(a) == as_bag(b) and sorted(r.linkage_id for r in a) == [1, 2, 3]


def test_later_rows_replace_earlier_ones(spark, tmp_path):
    target = str(tmp_path / "t")
    UP.merge_linkages(spark, target, _links(spark, [
        {"linkage_id": 5, "participant_id": 1, "end_status": None,
         "entered_at": datetime(2024, 1, 1)}]), buckets=2)
    UP.merge_linkages(spark, target, _links(spark, [
        {"linkage_id": 5, "participant_id": 1, "end_status": "Successfully Completed",
         "entered_at": datetime(2024, 5, 1)}]), buckets=2)
    UP.merge_linkages(spark, target, _links(spark, [
        {"linkage_id": 5, "participant_id": 1, "end_status": "stale",
         "entered_at": datetime(2023, 5, 1)}]), buckets=2)
    rows = UP.read_linkages(spark, target).collect()
    assert [r.end_status for r in rows] == ["Successfully Completed"]


def test_quarantine_flags_bad_dates_and_orphans(spark, tmp_path):
    src = sources(
        spark,
        participants=[{"participant_id": 1}],
        programs=[{"program_id": 10, "participant_id": 1, "program_start": d("2024-02-01"),
                   "program_end": d("2024-01-01")},
                  {"program_id": 11, "participant_id": 2},
                  {"program_id": 12, "participant_id": 1},
                  {"program_id": 12, "participant_id": 1}],
        services=[{"service_id": 100, "program_id": 99, "participant_id": 1}])
    rows = {r.program_id: r.reason for r in V.flag_rows(src, "programs").collect()}
    assert rows[10] == "program_end before program_start"
    assert rows[11] == "no participants row"
    assert rows[12] is None
    flagged = V.flag_rows(src, "services").collect()
    assert flagged[0].status == "quarantined"


def test_validated_load_accounts_for_every_row(spark, root, tmp_path):
    src = load_tables(spark, f"{root}/odd", check_schema=True)
    summary = V.load_sources(src, str(tmp_path / "valid")).collect()
    assert len(summary) == 12
    for r in summary:
        assert r.rows_valid + r.rows_quarantined == r.rows_read
        assert r.rows_read == src.table(r.table_name).count()
    stored = spark.read.parquet(str(tmp_path / "valid" / "programs"))
    assert stored.where(F.col("status") == "quarantined").where(F.col("reason").isNull()).count() == 0


def test_load_fails_on_a_schema_mismatch(spark, root, tmp_path):
    import pytest

    from caseflow.sources.schemas import TABLES
    from caseflow.sources.tables import SchemaMismatch, load_tables
    folder = tmp_path / "export"
    for name in TABLES:
        if name != "critical_incidents":
            spark.read.parquet(f"{root}/sf0.001/{name}.parquet").write.parquet(
                str(folder / f"{name}.parquet"))
    # A made-up incidents file whose id column has the wrong type.
    spark.createDataFrame([("x-1",)], "incident_id string").write.parquet(
        str(folder / "critical_incidents.parquet"))
    src = load_tables(spark, str(folder), check_schema=True)
    with pytest.raises(SchemaMismatch):
        src.table("critical_incidents")
    with pytest.raises(SchemaMismatch, match="critical_incidents"):
        V.load_sources(src, str(tmp_path / "out"))
