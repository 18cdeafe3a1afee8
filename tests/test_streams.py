"""Streams give the result of the batch rules, however they are cut up, ordered and restarted."""

import os
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from placeloom import CatalogStore
from placeloom.jobs import streams, streams_sql
from placeloom.operators.views import catalog_listing
from placeloom.sources.csv_files import HEADER
from placeloom.sources.tables import read_table
from placeloom.streaming.deliveries import AreaAlerts
from placeloom.streaming.inbox import COMPLETION_MARKER, start_inbox_import
from placeloom.streaming.replay import replay_into_table
from placeloom.streaming.requests import RequestTable, CallerSessions
from tests.naive import search, shapes
from tests.naive.catalog import NaiveCatalog, accepted, parse_csv_lines, reasons
from tests.naive.text import form
from tests.support import (
    assert_same_rows,
    make_delivery_row,
    executed_plans,
    make_df,
    group_by,
    make_place_row,
    to_tuples,
)


def test_arriving_files_are_imported_once_each_however_often_the_job_runs(
    spark, awkward, tmp_path
):
    rows = parse_csv_lines(awkward.place_csv_lines)
    expected = NaiveCatalog(awkward).load(rows)
    for _ in range(2):
        assert_same_rows(
            streams.streaming_import(spark, awkward.folder, str(tmp_path)),
            expected.listing(),
        )
        store = CatalogStore(spark, str(tmp_path))
        assert_same_rows(store.read("ledger").drop("source"), expected.ledger)
        assert store.read("quarantine").count() == len(rows) - len(accepted(rows))
        assert store.read("notices").where("notice = 'late_file'").count() == 0


def test_running_a_backfill_again_changes_nothing(spark, small, tmp_path):
    def run_twice(job) -> None:
        folder = tmp_path / job.__name__
        first = job(spark, small.folder, str(folder)).toArrow()
        commits = sorted((folder / "commits").iterdir())
        assert_same_rows(job(spark, small.folder, str(folder)), first)
        assert first.num_rows and sorted((folder / "commits").iterdir()) == commits

    jobs = [
        streams.streaming_search,
        streams.stream_request_traffic,
        streams.stream_search_sessions,
        streams.stream_area_alerts,
        streams.stream_feed_quality,
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(run_twice, jobs))


def test_a_delivery_waits_for_its_marker_and_no_file_is_too_old(spark, tmp_path):
    inbox = tmp_path / "inbox"
    location = str(tmp_path / "catalog")

    def arrive(
        batch_no: int, name: str, ids: str | None = None, age_days: int = 0
    ) -> None:
        file = inbox / f"batch_no={batch_no}" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            f"{HEADER}\n{ids},,,,,,007,Name,1,2,XA,Alder,R1,,POINT,\n" if ids else ""
        )
        os.utime(file, (time.time() - age_days * 86_400,) * 2)

    def run() -> CatalogStore:
        start_inbox_import(spark, str(inbox), location).awaitTermination()
        return CatalogStore(spark, location)

    arrive(1, "first half.csv", "shop,mall")
    arrive(2, "whole.csv", "kiosk,")
    arrive(2, COMPLETION_MARKER)
    assert run().read("ledger").count() == 0
    arrive(1, "second half.csv", "mall,", age_days=30)
    arrive(1, COMPLETION_MARKER, age_days=30)
    assert_same_rows(
        run().read("ledger").select("batch_no", "n_rows"), [(1, 2), (2, 1)]
    )
    arrive(1, "straggler.csv", "late,")
    store = run()
    assert_same_rows(
        catalog_listing(store.catalog()).select("id", "parent_id", "location_name"),
        [("shop", "mall", "Name"), ("mall", None, "Name"), ("kiosk", None, "Name")],
    )
    [(batch_no, notice, path, _, _)] = to_tuples(store.read("notices"))
    assert (batch_no, notice) == (1, "late_file") and path.endswith("/straggler.csv")


def test_a_micro_batch_reads_only_the_history_that_it_touches(spark, tmp_path):
    square = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    areas = make_df(spark, "search_areas", [(7, square)])
    places = make_df(spark, "places", [make_place_row(1)])
    alerts = AreaAlerts(spark, str(tmp_path / "alerts"), areas, places)
    sessions = CallerSessions(spark, str(tmp_path / "sessions"))

    def write(epoch: int) -> None:
        moment = datetime(2024, 1, 1 + epoch, tzinfo=UTC)
        arrival = make_delivery_row(f"n{epoch}", polygon_wkt=square)
        alerts.write(make_df(spark, "place_feed", [arrival]), epoch)
        sessions.write(
            make_df(spark, "search_requests", [(epoch, 5, moment, moment)]), epoch
        )

    write(0)
    with executed_plans(spark) as plans:
        write(1)
    scans = re.findall("FileScan.*", "".join(plans))
    for table, pushed in [
        ("alerts", "EqualTo(id_bucket,"),
        ("sessions", "OrEqual(ended_at,"),
    ]:
        own = [scan for scan in scans if f"/{table}/rows/" in scan]
        assert own and all(pushed in scan for scan in own)
    assert not re.search(r"\bwkt#", "".join(plans))
    assert (alerts.read().count(), sessions.read().count()) == (2, 2)


def test_a_running_import_takes_folders_as_they_are_moved_in(spark, tmp_path):
    inbox = tmp_path / "inbox"
    location = str(tmp_path / "catalog")
    inbox.mkdir()
    query = start_inbox_import(spark, str(inbox), location, every="100 milliseconds")
    try:
        for batch_no, place_id, parent_id in [(1, "shop", "mall"), (2, "mall", "park")]:
            draft = tmp_path / f"batch_no={batch_no}"
            draft.mkdir()
            line = f"{place_id},{parent_id},,,,,,007,Name,1,2,XA,Alder,R1,,POINT,"
            (draft / "places.csv").write_text(f"{HEADER}\n{line}\n")
            (draft / COMPLETION_MARKER).touch()
            draft.rename(inbox / draft.name)
            query.processAllAvailable()
    finally:
        query.stop()
    store = CatalogStore(spark, location)
    assert_same_rows(
        catalog_listing(store.catalog()).select("id", "parent_id", "location_name"),
        [("shop", "mall", "Name"), ("mall", "park", ""), ("park", None, "")],
    )
    assert_same_rows(store.read("ledger").select("batch_no"), [(1,), (2,)])


def test_arriving_requests_are_answered_once_each(spark, awkward):
    expected = [
        (
            r.request_id,
            r.status,
            len(r.found),
            *((r.found[0].id, r.found[-1].id) if r.found else (None, None)),
        )
        for r in search.answers(awkward)
    ]
    assert_same_rows(streams.streaming_search(spark, awkward.folder), expected)


def test_hourly_traffic(spark, data):
    def hour_and_status(request) -> tuple:
        moment = request.sent_at or request.received_at
        return moment.replace(minute=0, second=0, microsecond=0), request.status

    def is_late(request) -> bool:
        return bool(
            request.sent_at
        ) and request.received_at - request.sent_at > timedelta(minutes=10)

    expected = [
        (
            *key,
            len(own),
            sum(search.parse_request(r.body).form == "empty" for r in own),
            sum(map(is_late, own)),
        )
        for key, own in group_by(search.answers(data), hour_and_status).items()
    ]
    assert_same_rows(streams.stream_request_traffic(spark, data.folder), expected)


def test_area_alerts(spark, data):
    known = {form(place.id) for place in data.places}
    areas = [(area.area_id, shapes.parse(area.wkt)) for area in data.search_areas]
    first = {}
    for row in sorted(data.place_feed, key=lambda row: row.batch_no):
        if not reasons(row) and form(row.id) not in known:
            for area_id, area in areas:
                if shapes.intersect(area, shapes.parse(row.polygon_wkt)):
                    first.setdefault((area_id, form(row.id)), row.batch_no)
    assert_same_rows(
        streams.stream_area_alerts(spark, data.folder),
        [(*pair, n) for pair, n in first.items()],
    )


def test_sessions_survive_any_order_of_arrival(spark, awkward, tmp_path):
    log = read_table(spark, awkward.folder, "search_requests")
    sent_twice = log.selectExpr("*", "explode(array(1, 2)) AS attempt")
    shuffled = "pmod(hash(request_id, attempt), 5)"
    sessions = CallerSessions(spark, str(tmp_path))
    expected = awkward.sql(streams_sql.SEARCH_SESSIONS)
    assert_same_rows(
        replay_into_table(sessions, sent_twice, shuffled, waves=5), expected
    )
    sessions.compact()
    assert_same_rows(sessions.read(), expected)


@pytest.mark.parametrize("fails_after_commit", [False, True])
def test_failed_micro_batch_is_written_exactly_once(
    spark, awkward, tmp_path, fails_after_commit
):
    class RequestIds(RequestTable):
        schema = "request_id bigint"

    class Failing(RequestIds):
        def write(self, rows, epoch):
            if fails_after_commit:
                super().write(rows, epoch)
            raise OSError("made-up outage")

    log = read_table(spark, awkward.folder, "search_requests")
    log.write.parquet(str(tmp_path / "inbox"))
    stream = spark.readStream.schema(log.schema).parquet(str(tmp_path / "inbox"))
    with pytest.raises(StreamingQueryException):
        Failing(spark, str(tmp_path)).start(stream).awaitTermination()

    table = RequestIds(spark, str(tmp_path))
    table.start(stream).awaitTermination()
    assert Counter(to_tuples(table.read())) == {
        (r.request_id,): 1 for r in awkward.search_requests
    }
