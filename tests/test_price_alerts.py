import datetime as dt

import pytest

from stylestream.schemas import CATALOG_CHANGE_SCHEMA
from stylestream.session import work_dir
from stylestream.sources.tables import BatchLog
from stylestream.streaming.price_alerts import alert_stream

NOON = dt.datetime(2024, 1, 10, 12)


def change(product: str, price: float | None, version: int, kind: str) -> tuple:
    return (product, "name", "shoes", "boots", "Acme", price, kind, version, NOON + dt.timedelta(hours=version))


def event(number: int, customer: str | None, product: str, hours: float, kind: str = "click", seconds: int | None = 0, at: str = "2024-01-10 08:00:00") -> tuple:
    return (f"e{number}", customer, product, kind, seconds, at, NOON + dt.timedelta(hours=hours))


def test_each_drop_alerts_once_whatever_the_batches_and_after_a_restart(spark, monkeypatch):
    batches = [
        [change("p1", 8.0, 1, "update_postimage"), change("p2", 5.0, 1, "update_preimage"), change("p3", 9.0, 1, "delete")],
        [change("p1", 10.0, 1, "update_preimage"), change("p2", 6.0, 1, "update_postimage"), change("p4", float("nan"), 2, "update_preimage")],
        [change("p1", 8.0, 3, "update_preimage"), change("p1", 7.0, 3, "update_postimage"), change("p4", 1.0, 2, "update_postimage")],
        # Repeated images, and a price that was unknown before.
        [change("p1", 10.0, 1, "update_preimage"), change("p5", None, 4, "update_preimage"), change("p5", 1.0, 4, "update_postimage")],
    ]
    rows = [
        event(1, "a", "p1", 0, "add_to_cart"), event(2, "a", "p1", 0.5, at="2024-01-09 08:00:00"), event(3, "a", "p1", 2), event(4, "b", "p1", 1),
        event(5, "c", "p1", -5, "view", None, "junk"), event(6, "", "p1", 0), event(7, None, "p1", 0), event(8, "a", "P1", 0), event(9, "a", "p2", 0), event(10, "a", "p4", 0), event(11, "a", "p5", 0),
    ]
    events = spark.createDataFrame(rows, "event_id string, customer_id string, product_id string, event_type string, duration_seconds int, timestamp string, arrived_at timestamp")
    eight = dt.datetime(2024, 1, 10, 8)
    expected = {
        (1, "p1", "a", 10.0, 8.0, 7.0, eight), (1, "p1", "c", 10.0, 8.0, None, None),
        (3, "p1", "a", 8.0, 7.0, 9.0, eight), (3, "p1", "b", 8.0, 7.0, 2.0, eight), (3, "p1", "c", 8.0, 7.0, None, None),
    }
    for files in ([sum(batches, [])], batches, batches[::-1]):
        feed, out = work_dir(spark, "feed"), work_dir(spark, "alerts")

        def run():
            stream = spark.readStream.schema(CATALOG_CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
            return alert_stream(spark, stream, events, out, f"{out}/_checkpoint").collect()

        for number, part in enumerate(files):
            spark.createDataFrame(part, CATALOG_CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
            if number == 1:
                # Stopped after the alerts were written, before the stream noted that its batch was done.
                with monkeypatch.context() as broken:
                    write = BatchLog.write

                    def write_and_stop(*args):
                        write(*args)
                        raise InterruptedError("stopped for the test")

                    broken.setattr(BatchLog, "write", write_and_stop)
                    with pytest.raises(Exception, match="stopped for the test"):
                        run()
            found = run()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    stream = spark.readStream.schema(CATALOG_CHANGE_SCHEMA).parquet(feed)
    nobody = work_dir(spark, "alerts")
    assert alert_stream(spark, stream, events.limit(0), nobody, f"{nobody}/_checkpoint").count() == 0
