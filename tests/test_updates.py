"""Incremental updates of the stored table: exact, idempotent, and limited to affected districts."""

from pathlib import Path

import pytest
from rows import lines, outcomes, street

from beatwise.operators.latest import feed_entries
from beatwise.plans import feeds, ingest, upserts
from beatwise.sources import table_store
from beatwise.streaming.merge_stream import _apply_batch, ensure_table

VALE = "2021-05/2021-05-north-vale-street.csv"
SHIRE = "2021-05/2021-05-east-shire-street.csv"


def _table(spark, target, s, o):
    ingest.ingest(feeds.merged_crimes(street(spark, s), outcomes(spark, o), keep_state=True), target)


def _rows(spark, target):
    return {r["crimeId"]: r.asDict() for r in ingest.load_table(spark, target).collect()}


def test_delivery_equals_full_ingest_and_applies_once(spark, scratch_dir):
    target = f"{scratch_dir}/t"
    base_s = [{"crime_id": "A"}, {"crime_id": "B", "source_file": SHIRE}]
    base_o = [{"crime_id": "Z", "outcome_type": "Early"}]  # outcome arriving before its street row
    _table(spark, target, base_s, base_o)
    # Made-up delivery: Z's street row arrives, A gets a newer outcome.
    delivery = lines(spark, [
        ("up/2021-06/2021-06-north-vale-street.csv", 1, "header"),
        ("up/2021-06/2021-06-north-vale-street.csv", 2, "Z,2021-06,P,P,-1.5,52.5,L,X01,N,Robbery,Open,"),
        ("up/2021-06/2021-06-north-vale-outcomes.csv", 1, "header"),
        ("up/2021-06/2021-06-north-vale-outcomes.csv", 2, "A,2021-07,P,P,,,,,,Charged"),
    ])
    first = upserts.apply_delivery(spark, target, delivery)
    got = _rows(spark, target)
    assert got["Z"]["lastOutcome"] == "Early" and got["Z"]["crimeType"] == "Robbery"
    assert got["A"]["lastOutcome"] == "Charged"
    # Only the district holding changed crimes got new folders.
    shire, vale = ({b for f, b in first.partitions.items() if table_store.folder_district(f) == name}
                   for name in ("east shire", "north vale"))
    before = table_store.read_stored(spark, target)
    assert shire and vale and not shire & vale
    again = upserts.apply_delivery(spark, target, delivery)
    assert again.partitions == first.partitions
    assert _rows(spark, target) == got
    assert before.count() == table_store.read_stored(spark, target).count()


def test_replayed_batch_changes_nothing_and_a_new_checkpoint_loses_nothing(spark, scratch_dir):
    target = f"{scratch_dir}/t"
    ensure_table(spark, target)
    batch = feed_entries(feeds.typed_street(street(spark, [{"crime_id": "A"}])), None)
    apply = _apply_batch(target)
    apply(batch, 0)
    before = _rows(spark, target)
    apply(batch, 0)
    assert _rows(spark, target) == before and set(before) == {"A"}
    # Another checkpoint counts its batches from 0 again.
    apply(feed_entries(feeds.typed_street(street(spark, [{"crime_id": "B"}])), None), 0)
    assert set(_rows(spark, target)) == {"A", "B"}


def test_resent_file_with_new_rows_is_applied(spark, scratch_dir):
    target = f"{scratch_dir}/t"
    ensure_table(spark, target)
    name = "d/2024-01/2024-01-north-elmwold-street.csv"

    def delivered(*crimes):
        rows = ["header", *(f"{c},2024-01,F,F,1.0,2.0,L,X,N,Theft,Open," for c in crimes), "#####"]
        return spark.createDataFrame([(name, i, x, None) for i, x in enumerate(rows, 1)],
                                     "file_name string, line_no long, line string, received_at timestamp")

    upserts.apply_delivery(spark, target, delivered("A"), f"{scratch_dir}/q")
    assert set(_rows(spark, target)) == {"A"}
    upserts.apply_delivery(spark, target, delivered("A", "B"))
    assert set(_rows(spark, target)) == {"A", "B"}
    assert upserts.read_quarantine(spark, target).count() == 1


def test_unreadable_commit_counts_as_absent(spark, scratch_dir):
    target = Path(scratch_dir, "t")
    (target / "_commits").mkdir(parents=True)
    (target / "_commits" / f"{1:020d}.json").touch()
    assert table_store.table_state(spark, str(target)) == "incomplete"
    ensure_table(spark, str(target))
    assert table_store.latest_commit(spark, str(target)).version == 2


def test_an_update_reads_and_rewrites_only_the_slices_it_names(spark, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/t"
    rows = street(spark, [{"crime_id": f"C{i}", "source_file": f} for i in range(60) for f in (VALE, SHIRE)])
    ingest.ingest(feeds.merged_crimes(rows, outcomes(spark, []), keep_state=True), target, slices=16)
    before = table_store.latest_commit(spark, target)
    read = []
    original = table_store.read_stored
    monkeypatch.setattr(table_store, "read_stored", lambda *a: read.append(a[3]) or original(*a))
    newer = feeds.typed_street(street(spark, [{"crime_id": "C7", "month": "2021-09", "source_file": SHIRE}]))
    after = upserts.upsert_entries(spark, target, feed_entries(newer, None))
    assert len({table_store.folder_slice(f) for folders in read for f in folders}) == 1
    assert sum(after.partitions.get(f) != b for f, b in before.partitions.items()) <= 2
    got = _rows(spark, target)
    assert len(got) == 60 and got["C7"]["districtName"] == "east shire"


def test_small_stream_batches_wait_instead_of_rewriting_the_table(spark, scratch_dir):
    target = f"{scratch_dir}/t"
    _table(spark, target, [{"crime_id": f"C{i}"} for i in range(500)], [{"crime_id": "Z", "outcome_type": "Early"}])
    before, apply = table_store.latest_commit(spark, target), _apply_batch(target)
    apply(feed_entries(feeds.typed_street(street(spark, [{"crime_id": "Z"}])), None), 0)
    apply(feed_entries(None, feeds.typed_outcomes(outcomes(spark, [{"crime_id": "C7", "outcome_type": "Charged"}]))), 1)
    after = table_store.latest_commit(spark, target)
    assert after.partitions == before.partitions and len(after.waiting) == 2
    got = _rows(spark, target)
    assert len(got) == 501 and got["Z"]["lastOutcome"] == "Early" and got["C7"]["lastOutcome"] == "Charged"
    merged = upserts.merge_waiting(spark, target)
    assert not merged.waiting and merged.partitions != before.partitions
    assert _rows(spark, target) == got


@pytest.mark.parametrize("few", [0, 1000])
def test_updates_are_equal_whether_ids_are_few_or_many(spark, scratch_dir, monkeypatch, few):
    monkeypatch.setattr(upserts, "FEW_IDS", few)
    target = f"{scratch_dir}/t{few}"
    _table(spark, target, [{"crime_id": "A"}, {"crime_id": "B"}, {"crime_id": "C", "source_file": SHIRE}], [])
    newer = feeds.typed_street(street(spark, [{"crime_id": "B", "month": "2021-09", "source_file": SHIRE}]))
    upserts.upsert_entries(spark, target, feed_entries(newer, None))
    assert {k: r["districtName"] for k, r in _rows(spark, target).items()} == {
        "A": "north vale", "B": "east shire", "C": "east shire"}
