"""Test that streaming results are independent of batch boundaries, restarts and failures."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from deskmart.operators.sizing import SLICE_ROWS_SETTING
from deskmart.plans.load_health import load_audit_reconcile
from deskmart.schemas import STREAM_ARCHIVE, STREAM_MESSAGES
from deskmart.session import clone_session
from deskmart.sources.topic import stream_files
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming import activity, archive, deliveries, mart, partitions, tickets
from deskmart.streaming.jobs import COMMIT_MESSAGES_SETTING
from tests import made_up
from tests.made_up import add_stream_file, make_message, make_xml_payload
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    crash_before_commit,
    executed_plans,
    get_total_job_count,
    collect_rows,
    fetch_sql_rows,
)

# Maps the name of each expected-result query to (job class, commits per batch).
JOBS = {
    "xml_stream_archive": (archive.ArchiveStream, 2),
    "xml_ordered_archive": (archive.MonotonicArchiveStream, 2),
    "stream_dead_letters": (deliveries.DeadLetterStream, 1),
    "stream_first_deliveries": (deliveries.FirstDeliveryStream, 1),
    "stream_delivery_monitor": (deliveries.TopicHealthStream, 1),
    "csv_stream_current_tickets": (tickets.CurrentTicketStream, 1),
    "stream_ticket_state": (tickets.TicketStateStream, 2),
    "stream_transfer_followups": (tickets.TransferFollowupStream, 2),
    "stream_hourly_kpis": (activity.HourlyKpiStream, 2),
    "stream_drop_rate_alerts": (activity.DropRateStream, 1),
    "stream_agent_sessions": (activity.AgentSessionStream, 1),
}


def run_stream_with_failures(session, location, job_class, commits_per_batch, work_dir):
    """Process the source table in three batches, using a new job instance for each run.

    The second batch fails twice: once before its last commit and once after it.
    """
    spec = job_class.source_table
    rows = fetch_sql_rows(location, f"FROM {spec.name} ORDER BY ALL")
    if not job_class.needs_order:
        random.Random(0).shuffle(rows)
    output_path = (
        Warehouse(session, location).writing_to(str(work_dir / "out")).location
    )

    class FailAfterCommitStream(job_class):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("stopped before Spark could note the batch as done")

    def run_job(stream_class):
        stream_df = stream_files(session, str(work_dir / "in"), spec)
        return stream_class(Warehouse(session, output_path)).catch_up(stream_df)

    batch_size = len(rows) // 3
    add_stream_file(work_dir / "in", spec, rows[:batch_size])
    run_job(job_class)
    add_stream_file(work_dir / "in", spec, rows[batch_size : 2 * batch_size])
    with crash_before_commit(commits_per_batch), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_job(job_class)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run_job(FailAfterCommitStream)
    add_stream_file(work_dir / "in", spec, rows[2 * batch_size :])
    return run_job(job_class)


def compute_expected_mart(location):
    """Compute the XML source's expected SCD Type 2 rows by applying one record at a time.

    New versions have `mart_id` and `data_load_id` set to None.
    """
    versions = fetch_sql_rows(
        location, f"FROM interaction_mart WHERE source_id = {made_up.XML_SOURCE}"
    )
    records = fetch_sql_rows(
        location,
        """SELECT serial, received_at, conformed FROM conformed_records
        WHERE feed = 'stream_messages' AND serial != 0 AND ticket_number != 0
        ORDER BY msg_offset""",
    )
    active_versions, latest_serials = {}, {}
    for row in sorted(versions, key=lambda row: row["mart_id"]):
        if row["active_flag"] == 1:
            active_versions.setdefault(row["source_system_identifier"], []).append(row)
    for serial, received_at, row in map(dict.values, records):
        ticket_id = row["source_system_identifier"]
        if serial < latest_serials.get(ticket_id, serial):
            continue
        latest_serials[ticket_id] = serial
        if (
            ticket_id in active_versions
            and active_versions[ticket_id][-1]["source_hash_key"]
            == row["source_hash_key"]
        ):
            continue
        for previous_version in active_versions.get(ticket_id, []):
            previous_version.update(active_flag=0, end_date=received_at)
        row.update(active_flag=1, start_date=received_at, end_date=made_up.OPEN_END)
        active_versions[ticket_id] = [row | {"mart_id": None, "data_load_id": None}]
        versions += active_versions[ticket_id]
    return versions


def assert_mart_matches_expected(result_df, location):
    actual_rows = collect_rows(result_df)
    (max_existing_id,) = fetch_sql_rows(
        location, "SELECT max(mart_id) FROM interaction_mart"
    )[0].values()
    null_ids = {"mart_id": None, "data_load_id": None}
    assert len({row["mart_id"] for row in actual_rows}) == len(actual_rows)
    assert_same_rows(
        [
            row | null_ids if row["mart_id"] > max_existing_id else row
            for row in actual_rows
        ],
        compute_expected_mart(location),
    )


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_restarts_and_failures(
    spark, unruly_tables, tmp_path, name
):
    with executed_plans(spark) as plans:
        result_df = run_stream_with_failures(
            spark, unruly_tables, *JOBS[name], tmp_path
        )
    assert not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))
    assert_same_rows(result_df, fetch_sql_rows(unruly_tables, f"FROM {name}"))


def test_mart_stream_matches_record_by_record_processing(setting):
    assert_mart_matches_expected(mart.xml_stream_mart_load(*setting), setting[1])


def test_mart_stream_recovers_from_failures_and_audit_reconciles(
    spark, unruly_tables, tmp_path
):
    result_df = run_stream_with_failures(
        spark, unruly_tables, mart.MartStream, 3, tmp_path
    )
    assert_mart_matches_expected(result_df, unruly_tables)
    audit_before_df, audit_after_df = (
        load_audit_reconcile(spark, path) for path in (unruly_tables, tmp_path / "out")
    )
    assert_same_rows(audit_after_df, audit_before_df)


def test_archive_stream_ingests_messages_while_running_and_counts_runs(spark, tmp_path):
    topic_dir = tmp_path / "topic"
    warehouse = Warehouse(spark, tmp_path / "out")
    original_payload = make_xml_payload(5, 1, solution="it's")
    corrected_payload = make_xml_payload(5, 2)
    add_stream_file(
        topic_dir,
        STREAM_MESSAGES,
        [make_message(1, original_payload), make_message(2, "ping")],
    )
    stream_df = stream_files(spark, str(topic_dir), STREAM_MESSAGES, bytes_per_batch=1)

    query = archive.ArchiveStream(warehouse).start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert warehouse.read(STREAM_ARCHIVE).collect() == [(5, 1, original_payload)]
        add_stream_file(
            topic_dir, STREAM_MESSAGES, [make_message(3, corrected_payload)]
        )
        query.processAllAvailable()
    finally:
        query.stop()

    add_stream_file(
        topic_dir, STREAM_MESSAGES, [make_message(4, make_xml_payload(3, 9))]
    )
    resumed_job = archive.ArchiveStream(warehouse)
    resumed_job.catch_up(stream_df)
    assert sorted(resumed_job.delivered().collect()) == [
        (3, 9, make_xml_payload(3, 9), 4, 1, 2),
        (5, 2, corrected_payload, 3, 2, 1),
    ]


def test_large_batch_is_not_read_from_cache(spark, tmp_path):
    session = clone_session(spark, {SLICE_ROWS_SETTING: "4"})
    stream_df = stream_files(session, str(tmp_path / "topic"), STREAM_MESSAGES)
    with executed_plans(session) as plans:
        for offsets in (range(40), range(40, 80)):
            messages = [make_message(n, make_xml_payload(n % 60, n)) for n in offsets]
            add_stream_file(tmp_path / "topic", STREAM_MESSAGES, messages)
            job = archive.ArchiveStream(Warehouse(session, tmp_path / "out"))
            job.catch_up(stream_df)
    assert sorted(job.delivered().collect()) == sorted(
        (n % 60, n, make_xml_payload(n % 60, n), n, 1 + n // 60, 1 + n % 60 // 40)
        for n in range(20, 80)
    )
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)


def test_order_dependent_job_rejects_out_of_order_batch(spark, tmp_path):
    for offset in (7, 3):
        add_stream_file(
            tmp_path / "topic",
            STREAM_MESSAGES,
            [make_message(offset, make_xml_payload(offset, 1))],
        )
    stream_df = stream_files(
        spark, str(tmp_path / "topic"), STREAM_MESSAGES, bytes_per_batch=1
    )
    with pytest.raises(StreamingQueryException, match="offset 3 after offset 7"):
        deliveries.TopicHealthStream(Warehouse(spark, tmp_path / "out")).catch_up(
            stream_df
        )


def test_lost_checkpoint_raises_instead_of_double_counting(
    spark, unruly_tables, tmp_path
):
    class LostCheckpointStream(deliveries.TopicHealthStream):
        _checkpoint = "checkpoints/new"

    warehouse = Warehouse(spark, unruly_tables).writing_to(str(tmp_path))
    deliveries.TopicHealthStream(warehouse).catch_up()
    with pytest.raises(StreamingQueryException, match="checkpoint that is gone"):
        LostCheckpointStream(warehouse).catch_up()


def test_archive_stream_is_idempotent_on_topic_replay(spark, unruly_tables, tmp_path):
    class LostCheckpointStream(archive.ArchiveStream):
        _checkpoint = "checkpoints/new"

    warehouse = Warehouse(spark, unruly_tables).writing_to(str(tmp_path))
    job = archive.ArchiveStream(warehouse)
    archived_rows = collect_rows(job.catch_up())
    delivered_rows = collect_rows(job.delivered())
    assert_same_rows(LostCheckpointStream(warehouse).catch_up(), archived_rows)
    assert_same_rows(job.delivered(), delivered_rows)


@pytest.mark.parametrize(
    "name",
    [*(name for name, (job_class, _) in JOBS.items() if job_class.needs_order), "mart"],
)
def test_backlog_commits_in_offset_ranges_and_resumes_after_failure(
    spark, unruly_tables, tmp_path, name
):
    job_class, commits_per_batch = JOBS.get(name, (mart.MartStream, 4))
    half_message_count = len(fetch_sql_rows(unruly_tables, "FROM stream_messages")) // 2
    session = clone_session(
        spark, {COMMIT_MESSAGES_SETTING: str(half_message_count - 9)}
    )
    warehouse = Warehouse(session, unruly_tables).writing_to(str(tmp_path))
    with crash_before_commit(commits_per_batch + 1), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job_class(warehouse).catch_up()
    assert warehouse.table(job_class.result_table).version == 1

    result_df = job_class(warehouse).catch_up()
    assert warehouse.table(job_class.result_table).version == 3
    if name in JOBS:
        assert_same_rows(result_df, fetch_sql_rows(unruly_tables, f"FROM {name}"))
    else:
        assert_mart_matches_expected(result_df, unruly_tables)


def test_small_mart_batch_stays_within_spark_job_limit(spark, tmp_path):
    warehouse = Warehouse(spark, made_up.warehouse(tmp_path / "desk"))
    stream_df = stream_files(spark, f"{tmp_path}/topic", STREAM_MESSAGES)
    for start_offset in (1, 101):
        offsets = range(start_offset, start_offset + 100)
        messages = [
            make_message(n, make_xml_payload(n, n % 70 + 1, rating=n)) for n in offsets
        ]
        add_stream_file(tmp_path / "topic", STREAM_MESSAGES, messages)
        job_count_before = get_total_job_count(spark)
        mart.MartStream(warehouse).catch_up(stream_df)
    assert get_total_job_count(spark) - job_count_before <= 20


def test_archive_is_independent_of_topic_partition_interleaving(spark, tmp_path):
    def make_record(partition, offset, serial, minute):
        payload = serial and make_xml_payload(serial, 10 * partition + offset)
        return make_message(offset, payload, minute) | {"topic_partition": partition}

    spec = partitions.PARTITIONED_MESSAGES
    warehouse = Warehouse(spark, tmp_path / "out")
    job = partitions.PartitionedArchiveStream(warehouse)
    stream_df = stream_files(spark, str(tmp_path / "topic"), spec)
    add_stream_file(
        tmp_path / "topic",
        spec,
        [make_record(0, 0, 7, 9), make_record(0, 1, 8, 1), make_record(0, 2, None, 1)],
    )
    job.catch_up(stream_df)
    add_stream_file(
        tmp_path / "topic",
        spec,
        [make_record(2, 0, 7, 1), make_record(2, 1, 8, 1), make_record(2, 2, 3, 1)],
    )
    for commit_number in (2, 3):
        with crash_before_commit(commit_number), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            job.catch_up(stream_df)
    assert sorted(row[:2] for row in job.catch_up(stream_df).collect()) == [
        (3, 22),
        (7, 0),
        (8, 21),
    ]
    assert sorted(job.progress(partitions=2).collect()) == [
        (0, 3, 1, 1, 1, 3),
        (1, 0, 0, 0, 0, 0),
        (2, 3, 0, 2, 1, 3),
    ]


def test_job_validates_input_before_starting(spark, unruly_tables, tmp_path):
    job = archive.ArchiveStream(Warehouse(spark, tmp_path))
    with pytest.raises(FileNotFoundError, match="stream_messages"):
        job.start()
    with pytest.raises(ValueError, match="needs a stream"):
        job.start(Warehouse(spark, unruly_tables).read(STREAM_MESSAGES))
