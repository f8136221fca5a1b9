"""Reports published together and kept current by differences; files applied once and taken back."""

import pytest
from compare import rows_of_spark
from rows import lines, outcomes, street

from beatwise.operators.latest import feed_entries
from beatwise.plans import analytics, feeds, ingest, publishing, reports, upserts
from beatwise.plans.report_counts import report_counts
from beatwise.sources import table_store

NORTH = "up/2021-06/2021-06-north-vale-street.csv"
CLOSED = "up/2021-06/2021-06-north-vale-outcomes.csv"


def _table(spark, target, street_rows, outcome_rows=()):
    s, o = street(spark, street_rows), outcomes(spark, list(outcome_rows))
    ingest.ingest(feeds.merged_crimes(s, o, keep_state=True), target)
    return s, o


def _delivery(spark, name, *crimes):
    body = [f"{c},2021-06,P,P,-1.5,52.5,L,X01,N,Robbery,Open," for c in crimes]
    return lines(spark, [(name, i, text) for i, text in enumerate(["header", *body, "#####"], 1)])


def _same(a, b):
    assert sorted(map(repr, rows_of_spark(a))) == sorted(map(repr, rows_of_spark(b)))


def _assert_current(spark, table, root):
    merged = ingest.load_table(spark, table)
    _same(publishing.read_report(spark, root, "counts"), report_counts(merged))
    for name, report in [("crime_mix", analytics.crime_mix(merged)), ("top_locations", analytics.top_locations(merged)),
                         ("top_outcomes", analytics.top_outcomes(merged)),
                         ("top_crimes", reports.top_crimes_for_each_district(merged, 3))]:
        _same(publishing.read_report(spark, root, name), report)


def test_counts_follow_each_delivery_without_a_recount(spark, scratch_dir, monkeypatch):
    table, root = f"{scratch_dir}/t", f"{scratch_dir}/r"
    _table(spark, table, [{"crime_id": c} for c in "ABC"], [{"crime_id": "Z"}])
    publishing.publish(spark, table, root)
    _assert_current(spark, table, root)

    def recount(merged):
        raise AssertionError("unchanged crimes were read")

    monkeypatch.setattr(publishing, "report_counts", recount)
    # Made-up deliveries: new crimes, a moved one, one that an outcome waited for, then outcomes alone.
    upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "A", "Z", "N"))
    upserts.apply_delivery(spark, table, lines(spark, [(CLOSED, 1, "h"), (CLOSED, 2, "B,2021-07,P,P,,,,,,Charged")]))
    publishing.publish(spark, table, root)
    _assert_current(spark, table, root)
    moved = publishing.read_report(spark, root, "revisions").where("lastOutcome = 'Charged'").collect()
    assert [(r["crimes_before"], r["crimes_after"]) for r in moved] == [(0, 1)]
    edition = table_store.latest_commit(spark, root)
    upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "A", "Z", "N"))
    assert publishing.publish(spark, table, root) == edition


def test_a_rebuild_is_counted_anew(spark, scratch_dir):
    table, root = f"{scratch_dir}/t", f"{scratch_dir}/r"
    _table(spark, table, [{"crime_id": c} for c in "ABC"])
    publishing.publish(spark, table, root)
    ingest.ingest(feeds.merged_crimes(street(spark, [{"crime_id": "D"}]), outcomes(spark, []), keep_state=True), table, "rebuild")
    publishing.publish(spark, table, root)
    _assert_current(spark, table, root)


def test_many_waiting_entries_are_merged_in_one_write_and_counted(spark, scratch_dir, monkeypatch):
    table, root = f"{scratch_dir}/t", f"{scratch_dir}/r"
    _table(spark, table, [{"crime_id": "A"}], [{"crime_id": "Z"}])
    publishing.publish(spark, table, root)

    def search(*args):
        raise AssertionError("unchanged slices were looked for")

    monkeypatch.setattr(upserts, "upsert_entries", search)
    monkeypatch.setattr(upserts, "WAITING_SHARE", 0)
    newer = street(spark, [{"crime_id": c, "month": "2021-09", "crime_type": "Arson"} for c in "AZN"])
    merged = upserts.add_entries(spark, table, feed_entries(feeds.typed_street(newer), None))
    assert not merged.waiting
    assert {r["crimeId"]: r["lastOutcome"] for r in ingest.load_table(spark, table).collect()} == {
        "A": "Under investigation", "Z": "Closed", "N": "Under investigation"}
    publishing.publish(spark, table, root)
    _assert_current(spark, table, root)


def test_a_stop_between_two_reports_leaves_the_last_edition(spark, scratch_dir, monkeypatch):
    table, root = f"{scratch_dir}/t", f"{scratch_dir}/r"
    _table(spark, table, [{"crime_id": c} for c in "ABC"])
    publishing.publish(spark, table, root)
    before = {name: rows_of_spark(publishing.read_report(spark, root, name)) for name in publishing.REPORTS}
    upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "D", "E"))

    def stop(counts):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setitem(publishing.REPORTS, "top_crimes", stop)
        with pytest.raises(KeyboardInterrupt):
            publishing.publish(spark, table, root)
    assert before == {name: rows_of_spark(publishing.read_report(spark, root, name)) for name in publishing.REPORTS}
    publishing.publish(spark, table, root)
    _assert_current(spark, table, root)


def test_a_file_sent_again_is_applied_only_with_other_lines(spark, scratch_dir):
    table, bad = f"{scratch_dir}/t", f"{scratch_dir}/q"
    _table(spark, table, [{"crime_id": "A"}])
    first = upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "B"), bad)
    assert upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "B"), bad) == first
    assert upserts.read_quarantine(spark, table).count() == 1
    upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "B", "C"), bad)
    assert {r["crimeId"] for r in ingest.load_table(spark, table).collect()} == {"A", "B", "C"}
    assert [r["lines"] for r in upserts.applied_files(spark, table).orderBy("lines").collect()] == [3, 4]
    # A rebuild from the feeds no longer holds the delivery, so it can be applied again.
    ingest.ingest(feeds.merged_crimes(street(spark, [{"crime_id": "A"}]), outcomes(spark, []), keep_state=True), table, "rebuild")
    assert upserts.applied_files(spark, table) is None
    upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "B"), bad)
    assert {r["crimeId"] for r in ingest.load_table(spark, table).collect()} == {"A", "B"}


def test_an_update_of_an_older_version_is_refused(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    _table(spark, table, [{"crime_id": "A"}])
    old = table_store.latest_commit(spark, table)
    upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "B"))
    with pytest.raises(RuntimeError):
        table_store.commit(spark, table, old.partitions, old)


def test_withdrawn_files_leave_no_trace_and_stay_out(spark, scratch_dir):
    table = f"{scratch_dir}/t"
    older = {"month": "2021-04", "source_file": "2021-04/2021-04-east-shire-street.csv", "crime_type": "Robbery"}
    s, o = _table(
        spark, table,
        [{"crime_id": "both"}, {"crime_id": "both", **older}, {"crime_id": "only", "source_file": NORTH},
         {"crime_id": "both", "month": "2021-06", "source_file": NORTH, "crime_type": "Arson"}, {"crime_id": "other"}],
        [{"crime_id": "other", "source_file": CLOSED}, {"crime_id": "only"}])
    files = spark.createDataFrame([(NORTH,), (CLOSED,), ("no such file",)], "source_file string")
    rest = [feed.join(files, "source_file", "left_anti") for feed in (s, o)]
    for _ in range(2):
        upserts.retract_files(spark, table, s, o, files)
        _same(ingest.load_table(spark, table), feeds.merged_crimes(*rest))
    upserts.apply_delivery(spark, table, _delivery(spark, NORTH, "N"))
    assert {r["crimeId"] for r in ingest.load_table(spark, table).collect()} == {"both", "other"}
    # The outcome of a withdrawn crime still waits for a street row.
    upserts.apply_delivery(spark, table, _delivery(spark, "again/2021-06-north-vale-street.csv", "only"))
    assert ingest.load_table(spark, table).where("crimeId = 'only'").first()["lastOutcome"] == "Closed"
