"""Streaming jobs match batch results regardless of micro-batching, restarts and failures."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pointsieve.operators import comparison, sticky
from pointsieve.parameters import FrequentItemParams
from pointsieve.plans import settings, streams_sql
from pointsieve.sources.results import read_result
from pointsieve.sources.state import JobState
from pointsieve.sources.tables import SCHEMAS, load_points, load_sites
from pointsieve.sources.text import read_item_stream
from pointsieve.streaming import frequency, points, sampling, sequence
from pointsieve.streaming.counts import stream_item_counts
from pointsieve.streaming.runner import StreamOptions
from tests.support import (
    Inbox,
    assert_same_table,
    collect_column,
    make_items,
    collect_rows,
    run_sql,
)

GOAL = FrequentItemParams(phi=0.1, eps=0.05, delta=0.1)
ITEMS = np.random.default_rng(12).zipf(1.5, 600)
LOG = pa.table(
    {"seq": np.arange(1, 601), "item": ITEMS, "batch_id": np.arange(600) // 250}
)


ANY_ORDER_JOBS = {
    "item_counts": lambda stream, folder, tables: stream_item_counts(stream, folder),
    "window_frequent_items": lambda stream, folder, tables: frequency.stream_hourly_frequent_items(
        stream, folder, settings.GOAL.phi
    ),
    "grid_outliers": lambda stream, folder, tables: points.stream_grid_outliers(
        stream, folder, settings.D, settings.M
    ),
    "score_arrivals": lambda stream, folder, tables: points.stream_score_arrivals(
        stream, folder, load_points(stream.sparkSession, tables), settings.D, settings.M
    ),
    "window_outliers": lambda stream, folder, tables: points.stream_window_outliers(
        stream, folder, settings.D, settings.M, timedelta(hours=24)
    ),
    "center_radius": lambda stream, folder, tables: points.stream_center_radius(
        stream, folder, load_sites(stream.sparkSession, tables)
    ),
}


@pytest.mark.parametrize("name", ANY_ORDER_JOBS)
def test_handles_out_of_order_rows_and_replays_across_restart(
    inbox, folder, odd_tables, name
):
    table = "item_arrivals" if "item" in name else "point_feed"
    unordered = pq.read_table(f"{odd_tables}/{table}.parquet")
    for delivery in (unordered[:800], unordered[500:]):
        stream = inbox.deliver(delivery, schema=SCHEMAS[table])
        result = ANY_ORDER_JOBS[name](stream, folder, odd_tables)
    expected = run_sql(odd_tables, getattr(streams_sql, f"STREAM_{name.upper()}"))
    assert_same_table(result.toArrow(), expected)


@pytest.mark.parametrize(
    "step", ["append", "_drop_unused"], ids=["uncommitted", "committed"]
)
def test_batch_is_counted_exactly_once_after_failure(inbox, folder, monkeypatch, step):
    stream = inbox.deliver(LOG[:400], LOG[200:])
    original = getattr(JobState, step)

    def call_then_fail(*args):
        original(*args)
        raise OSError("the job is cut off here")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(JobState, step, call_then_fail)
        frequency.stream_frequent_items(stream, folder, len(LOG), GOAL, seed=1)
    summaries = frequency.stream_frequent_items(stream, folder, len(LOG), GOAL, seed=1)
    assert dict(collect_rows(summaries.histogram)) == Counter(ITEMS.tolist())


def test_deduplication_drops_replays_and_keeps_late_rows(inbox, folder):
    stream = inbox.deliver(LOG[:300], LOG[400:], LOG[500:], LOG[250:])
    assert dict(collect_rows(stream_item_counts(stream, folder))) == Counter(
        ITEMS.tolist()
    )


def test_adjacent_keys_do_not_collide_across_int64_range(inbox, folder):
    keys = [-(2**63), -65, -64, -1, 0, 63, 64, 2**60, 2**60 + 1, 2**63 - 2, 2**63 - 1]
    batches = [
        pa.table({"seq": part, "item": part}) for part in (keys[::2], keys, keys[1::2])
    ]
    counts = stream_item_counts(inbox.deliver(*batches), folder)
    assert collect_rows(counts) == [(key, 1) for key in keys]


def test_results_are_independent_of_batch_count(spark, tmp_path):
    def run_jobs(n_batches):
        inbox = Inbox(spark, tmp_path / f"inbox{n_batches}")
        size = len(LOG) // n_batches
        stream = inbox.deliver(
            *(LOG[start : start + size] for start in range(0, len(LOG), size))
        )
        counts = stream_item_counts(stream, f"{tmp_path}/counts{n_batches}")
        table = sampling.stream_sticky(
            stream, f"{tmp_path}/sticky{n_batches}", len(LOG), GOAL, seed=1
        )
        return collect_rows(counts), collect_rows(table)

    assert run_jobs(30) == run_jobs(3)


def test_out_of_order_rows_raise_or_are_quarantined(spark, inbox, folder, small_tables):
    stored = pq.read_table(f"{small_tables}/item_arrivals.parquet")
    batch_size = len(stored) // 4 + 1
    stream = inbox.deliver(
        *(stored[n * batch_size : (n + 1) * batch_size] for n in range(4))
    )
    with pytest.raises(
        StreamingQueryException, match="new rows cannot be put in order"
    ):
        sequence.stream_sequence(stream, folder)
    assert sequence.read_late_rows(spark, folder).isEmpty()

    log = sequence.stream_sequence(stream, folder, StreamOptions(on_late="set_aside"))
    logged = collect_rows(log, "seq", "item")
    late = collect_rows(sequence.read_late_rows(spark, folder))
    valid_rows = {
        (row["seq"], row["item"])
        for row in stored.to_pylist()
        if row["item"] is not None
    }
    assert late and sorted(logged + late) == sorted(valid_rows)
    assert collect_column(log, "position", "seq") == list(range(1, len(logged) + 1))


@pytest.mark.parametrize("length", [600, None], ids=["known length", "unknown length"])
def test_sticky_table_resumes_after_restart(spark, inbox, folder, length):
    for delivery in ([LOG[:250]], [LOG[100:250], LOG[250:]]):
        table = sampling.stream_sticky(
            inbox.deliver(*delivery), folder, length, GOAL, seed=1
        )
    log = spark.createDataFrame(LOG)
    if length:
        assert collect_rows(table) == collect_rows(
            sticky.sticky_sample(log, length, GOAL, seed=1)
        )
    else:
        assert collect_rows(table) == collect_rows(
            sticky.sticky_sample_batch_rate(log, GOAL, seed=1)
        )


def test_sticky_job_writes_frequent_items_and_summary(spark, inbox, folder):
    stream = inbox.deliver(LOG[:250], LOG[250:], schema="seq long, item long")
    report = sampling.sticky_items_job(stream, folder, GOAL, seed=1)
    frequent = collect_column(report.filter("is_frequent"), "item")
    assert {1, 2} <= set(frequent) and all(
        (ITEMS == item).sum() >= 30 for item in frequent
    )
    assert collect_rows(read_result(spark, folder, "summary")) == [
        (600, report.count(), len(frequent))
    ]


def count_scanned_rows(df) -> int:
    """Execute ``df``, a filtered Parquet read, and return the number of rows its scan outputs."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return scans.head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    "name", ["window_frequent_items", "score_arrivals", "window_outliers"]
)
def test_small_batch_scan_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, name
):
    def make_rows(ids):
        times = (ids * 600_000_000).astype("datetime64[us]")
        keys = dict.fromkeys(["seq", "item", "arrival_id", "point_id"], ids)
        return pa.table(
            keys | {"sent_at": times, "seen_at": times, "x": ids * 0.3, "y": ids * 0.0}
        )

    def measure_scans(history_size):
        tables = tmp_path / str(history_size)
        original_read = JobState.read
        counts = []
        inbox = Inbox(spark, tmp_path / f"in{history_size}")
        history = make_rows(np.arange(2, history_size))
        tables.mkdir()
        pq.write_table(history, tables / "points.parquet")

        def run_job(batch):
            schema = SCHEMAS["item_arrivals" if "item" in name else "point_feed"]
            ANY_ORDER_JOBS[name](
                inbox.deliver(batch, schema=schema), f"{tables}/job", str(tables)
            )

        def spy_read(state, table, where="true"):
            if where != "true" and table != "seen":
                counts.append(
                    count_scanned_rows(
                        state._scan(table, state._parts[table]).filter(where)
                    )
                )
            return original_read(state, table, where)

        run_job(history)
        with monkeypatch.context() as patch:
            patch.setattr(JobState, "read", spy_read)
            run_job(make_rows(np.array([1, history_size])))
        return counts

    # A scan reads at most the first and last Parquet page (2,000 rows each) of three files.
    assert all(
        max(measure_scans(history_size)) <= 12_010 for history_size in (20_000, 200_000)
    )


def test_streaming_summaries_match_batch_after_restart_and_replay(spark, inbox, folder):
    for delivery in ([LOG[:150]], [LOG[:150], LOG[100:530], LOG[530:]]):
        streamed = frequency.stream_frequent_items(
            inbox.deliver(*delivery), folder, 500, GOAL, 1
        )
    expected = comparison.summarize_stream(make_items(spark, ITEMS[:500]), GOAL, seed=1)
    assert streamed.length == 500
    for field in ("histogram", "reservoir", "sticky"):
        assert collect_rows(getattr(streamed, field)) == collect_rows(
            getattr(expected, field)
        )


def test_per_batch_rate_matches_batch_operator(spark, inbox, folder):
    stream = inbox.deliver(LOG[:250], LOG[250:500], LOG[500:])
    streamed = frequency.stream_frequent_items(
        stream, folder, 10_000, GOAL, 1, rate="per_batch"
    )
    expected = sticky.sticky_sample_batch_rate(spark.createDataFrame(LOG), GOAL, seed=1)
    assert (streamed.length, collect_rows(streamed.sticky)) == (
        600,
        collect_rows(expected),
    )


def test_positions_continue_after_restart(inbox, folder):
    sequence.stream_sequence(inbox.deliver(LOG[100:300]), folder)
    log = sequence.stream_sequence(inbox.deliver(LOG[250:]), folder)
    assert collect_rows(log, "seq", "position") == [
        (seq, seq - 100) for seq in range(101, 601)
    ]


def test_live_stream_stops_mid_batch_at_item_limit(spark, inbox, folder):
    live_options = StreamOptions(interval="50 milliseconds")
    prefix = sequence.stream_prefix(inbox.deliver(LOG[:200]), folder, 130, live_options)
    assert collect_rows(prefix, "seq") == [(seq,) for seq in range(1, 131)]
    assert not spark.streams.active


def test_stream_shorter_than_limit_returns_all_items(inbox, folder, caplog):
    stream = inbox.deliver(LOG[:200])
    assert sequence.stream_prefix(stream, folder, 1000).count() == 200
    timeout_options = StreamOptions(interval="50 milliseconds", timeout=1)
    assert sequence.stream_prefix(stream, folder, 1000, timeout_options).count() == 200
    assert "only 200 of 1000 items" in caplog.text


def test_reservoir_is_independent_of_order_and_restarts(spark, inbox, folder):
    for delivery in (LOG[300:], LOG[:400]):
        sample = sampling.stream_reservoir(inbox.deliver(delivery), folder, 10, seed=1)
    expected = comparison.summarize_stream(
        make_items(spark, ITEMS), GOAL, seed=1
    ).reservoir
    assert collect_rows(sample) == collect_rows(expected.drop("draw"))


def test_lines_without_seq_are_counted_and_sampled_in_arrival_order(
    spark, tmp_path, folder
):
    (tmp_path / "lines").mkdir()
    for index, part in enumerate(np.split(ITEMS, 2)):
        (tmp_path / "lines" / str(index)).write_text("\n".join(map(str, part)))
        # Use a constant split to mimic rows from a socket source.
        stream = read_item_stream(spark, "text", path=str(tmp_path / "lines"))
        stream = stream.selectExpr("0 AS split", "item")
        sample = sampling.stream_reservoir(stream, f"{folder}/sample", 10, seed=1)
    expected = comparison.summarize_stream(make_items(spark, ITEMS), GOAL, seed=1)
    assert collect_rows(sample) == collect_rows(expected.reservoir.drop("draw"))
    counts = stream_item_counts(stream, f"{folder}/counts")
    assert collect_rows(counts) == collect_rows(expected.histogram)


def test_stream_kcenter_handles_restart_and_scale_change(inbox, folder):
    rng = np.random.default_rng(13)
    for index, mean in enumerate((0, 1000)):
        x, y = rng.normal(mean, 1, (2, 500))
        batch = pa.table({"arrival_id": np.arange(500) + 500 * index, "x": x, "y": y})
        stream = inbox.deliver(batch, schema="arrival_id long, x double, y double")
        centers = points.stream_kcenter(stream, folder, k=2)
    assert [x for (x,) in collect_rows(centers, "x")] == pytest.approx([0, 1000], abs=5)
