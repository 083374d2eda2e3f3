"""What the writers do with whole rows: how often they move and sort them."""

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from adtally.plans import io_runs
from adtally.schemas import TRACKING_SCHEMA
from adtally.sources.sinks import write_tracking
from adtally.streaming import jobs as sj

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def _events(spark, n=40, days=2):
    """Events of a few days without a client time, made up for the test."""
    day = F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % days).cast("int"))
    key = F.format_string("%08x-1501-11f1-92c2-00000001e7ac", F.col("id"))
    some = {"event_date": day, "create_time": key, "custom_track": F.lit("click")}
    rows = spark.range(n)
    return rows.select(*[some.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRACKING_SCHEMA.fields])


def _watch(monkeypatch, seen):
    write = DataFrameWriter.parquet

    def watched(self, path, *args, **kwargs):
        plan = self._df._jdf.queryExecution().executedPlan().toString()
        seen.append((path, plan.count("Exchange"), self._df.sparkSession.conf.get(WRITERS)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)


def test_event_writer_moves_whole_rows_once(spark, scratch, monkeypatch):
    seen, log = [], f"{scratch}/events"
    _watch(monkeypatch, seen)
    events = _events(spark)
    assert write_tracking(events.unionByName(events), log) == 40
    assert write_tracking(events, log) == 0
    assert [moves for path, moves, _ in seen if path == log] == [1, 1]
    assert spark.read.parquet(log).count() == 40


def test_small_days_are_not_split_however_large_the_append(spark, scratch):
    log = f"{scratch}/events"
    assert write_tracking(_events(spark, 260_000, days=20), log) == 260_000
    assert len(spark.read.parquet(log).inputFiles()) == 20


def test_quarantine_does_not_sort_by_outcome(spark, scratch, monkeypatch):
    seen, tables = [], f"{scratch}/tables"
    _events(spark).write.parquet(f"{tables}/tracking.parquet")
    _watch(monkeypatch, seen)
    before = spark.conf.get(WRITERS)
    for _ in range(2):  # a rerun replaces the first result
        assert io_runs.quarantine_bad_events(spark, tables, f"{scratch}/split").count() == 0
    assert [writers for *_, writers in seen] == ["2", "2"] and spark.conf.get(WRITERS) == before
    assert spark.read.parquet(f"{scratch}/split").count() == 40


def test_event_type_counts_stay_in_one_file(spark, scratch):
    source, table = f"{scratch}/source", f"{scratch}/counts"
    _events(spark).write.parquet(source)
    stream = sj.read_tracking_stream(spark, source)
    sj.run_available_now(lambda trig: sj.start_event_type_counts(stream, table, f"{scratch}/checkpoint", trig))
    assert len(spark.read.parquet(table).inputFiles()) == 1
    assert [r["events"] for r in spark.read.parquet(table).collect()] == [20, 20]
