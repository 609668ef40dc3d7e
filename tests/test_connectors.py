"""Test the options passed to the Kafka and Delta connectors, using mocked Spark readers and writers."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.support import (
    START,
    START_MS,
    make_cdc_envelope,
    create_log_df,
    collect_sorted_tuples,
)
from wardlake.hospital import PATIENTS
from wardlake.sources.lake import Lake
from wardlake.sources.logs import MESSAGE_SCHEMA, FileLog, KafkaLog
from wardlake.sources.store import Batch, WriteConflict
from wardlake.streaming.current import CurrentTable
from wardlake.streaming.layers import start_layers
from wardlake.streaming.runner import StreamRunner

# Dummy broker address for the tests.
BOOTSTRAP_SERVERS = "broker.invalid:9092"


@pytest.fixture
def saves(monkeypatch):
    """Mock ``DataFrameWriter.save`` and record the columns and arguments of each call."""
    calls = []

    def mock_save(
        writer, path=None, format=None, mode=None, partition_by=None, **options
    ):
        calls.append(
            {"columns": writer._df.columns, "format": format, "mode": mode, **options}
        )

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return calls


def test_kafka_log_reads_messages_from_earliest_offsets(spark, monkeypatch):
    columns = f"X'6B' key, X'76' value, 't' topic, 1 partition, 2L offset, timestamp_millis({START_MS}) timestamp"
    mock_load = Mock(return_value=spark.sql(f"SELECT {columns}, 0 timestampType"))
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    log = KafkaLog(spark, BOOTSTRAP_SERVERS, offsets_per_batch=500)
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "startingOffsets": "earliest",
    }

    assert collect_sorted_tuples(log.read()) == [(b"k", b"v", "t", 1, 2, START)]
    mock_load.assert_called_with(subscribePattern=".*", **common_options)
    assert log.stream(["a", "b"]).schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    mock_load.assert_called_with(
        subscribe="a,b", maxOffsetsPerTrigger=500, **common_options
    )
    assert log.has_messages("a.b")
    mock_load.assert_called_with(subscribePattern=r"a\.b", **common_options)


def test_kafka_log_publishes_key_and_value_columns(spark, saves):
    KafkaLog(spark, BOOTSTRAP_SERVERS).publish(
        "t", spark.sql("SELECT X'6B' msg_key, X'76' msg_value, 'other' topic")
    )
    options = {"topic": "t", "kafka.bootstrap.servers": BOOTSTRAP_SERVERS}
    assert saves == [
        {"columns": ["key", "value"], "format": "kafka", "mode": "append", **options}
    ]


def test_delta_append_sets_txn_options_and_skips_empty_batches(spark, tmp_path, saves):
    table = Lake(spark, str(tmp_path), "delta").table("bronze", "patients")
    table.append(spark.range(0), Batch("stream", 6))
    table.append(spark.range(1), Batch("stream", 7))
    (call,) = saves
    assert (
        call.items()
        >= {
            "format": "delta",
            "mode": "append",
            "txnAppId": "stream",
            "txnVersion": 7,
        }.items()
    )


def test_delta_overwrites_only_specified_partitions(spark, tmp_path, saves):
    table = Lake(spark, str(tmp_path), "delta").table("silver", "patients")
    table.replace_partitions(
        spark.range(1), "arrival_day", ["2026-03-01", "2026-03-02"]
    )
    assert [call["replaceWhere"] for call in saves] == [
        "`arrival_day` IN ('2026-03-01', '2026-03-02')"
    ]


def test_current_table_uses_lake_storage_format(spark, tmp_path, saves):
    current_table = CurrentTable.of(Lake(spark, str(tmp_path), "delta"), PATIENTS)
    messages_df = create_log_df(
        spark,
        PATIENTS,
        [
            make_cdc_envelope("c", {"patient_id": 1}, 1),
            make_cdc_envelope("d", {"patient_id": 2}, 1),
        ],
    )
    current_table.merge(current_table.entries(messages_df), Batch("stream", 3))
    write_options = [
        (call["format"], call["replaceWhere"], call["txnVersion"]) for call in saves
    ]
    assert write_options == [("delta", "`key_range` IN ('0')", 3)] * 2


def test_new_checkpoint_with_existing_delta_table_raises_write_conflict(
    spark, tmp_path
):
    (tmp_path / "silver/patients/_delta_log").mkdir(parents=True)
    with pytest.raises(WriteConflict):
        start_layers(
            StreamRunner(
                FileLog(spark, str(tmp_path)), Lake(spark, str(tmp_path), "delta")
            ),
            [PATIENTS],
        )
