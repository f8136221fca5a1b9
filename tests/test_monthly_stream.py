"""Monthly counts kept by a stream, and the moment when a month becomes final."""

import datetime as dt

from rows import street

from beatwise import schemas
from beatwise.streaming import feed_streams
from beatwise.streaming.merge_stream import feed_stream


def _row(crime_id: str, month: str, *received: int) -> dict:
    return {"crime_id": crime_id, "source_file": f"{month}/{month}-north-vale-street.csv",
            "received_at": dt.datetime(*received, tzinfo=dt.timezone.utc)}


def test_months_become_final_once_the_watermark_passes_their_limit(spark, scratch_dir):
    land, sink, checkpoint = (f"{scratch_dir}/{n}" for n in ("landing", "counts", "checkpoint"))

    def deliver(*rows: dict) -> tuple[dict, dict]:
        street(spark, list(rows)).coalesce(1).write.mode("append").parquet(land)
        source = feed_stream(spark, land, schemas.STREET_REPORTS, 1)
        feed_streams.start_monthly_counts(source, sink, checkpoint).awaitTermination()
        return tuple({str(r["month"]): r["crimes"] for r in feed_streams.read_monthly_counts(spark, sink, final).collect()}
                     for final in (False, True))

    counts, final = deliver(_row("a", "2021-01", 2021, 2, 10), _row("b", "2021-01", 2021, 2, 11), _row("a", "2021-01", 2021, 2, 12))
    assert (counts, final) == ({"2021-01-01": 2}, {})
    # January's limit is 2 April; 100 days later it is final.
    counts, final = deliver(_row("c", "2021-06", 2021, 7, 20))
    assert (counts, final) == ({"2021-01-01": 2, "2021-06-01": 1}, {"2021-01-01": 2})
    # On time by its arrival, but delivered after the month was closed.
    assert deliver(_row("d", "2021-01", 2021, 3, 1)) == (counts, final)
