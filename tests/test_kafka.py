"""Tests for Kafka topics, using a fake connector that stores messages in a local directory.

The fake accepts the real connector's options and has the same schema, so no broker is needed.
"""

import pickle
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.compare import assert_rows, collect_sorted_rows
from tests.rows import at, event, append_data_file
from watchtide.jobs.silver import rebuild_silver, republish
from watchtide.schemas import BRONZE, EVENT_SCHEMA
from watchtide.sources.topics import EARLIEST, LATEST, KafkaTopic
from watchtide.streaming.bronze import start_bronze

KAFKA_SOURCE_SCHEMA = """key binary, value binary, topic string, partition int, offset long,
             timestamp timestamp, timestampType int"""


def make_fake_kafka_source(broker_time):
    """Build a fake Kafka data source. The classes are local so Spark pickles them by value for its workers."""

    class TopicLog(DataSourceReader, DataSourceWriter):
        def __init__(self, directory: str, topic: str):
            self.file = Path(directory, topic)
            self.topic = topic

        def pairs(self) -> list[tuple]:
            return pickle.loads(self.file.read_bytes()) if self.file.exists() else []

        def read(self, partition):
            return (
                (*pair, self.topic, 3, offset, broker_time, 0)
                for offset, pair in enumerate(self.pairs())
            )

        def write(self, rows):
            commit_message = WriterCommitMessage()
            commit_message.pairs = [(row.key, row.value) for row in rows]
            return commit_message

        def commit(self, messages):
            self.file.write_bytes(
                pickle.dumps(self.pairs() + [p for m in messages for p in m.pairs])
            )

    class TopicStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, log: TopicLog, starting_offsets: str):
            self.log, self.start = log, starting_offsets

        def initialOffset(self):
            return {
                "next": {"earliest": 0, "latest": len(self.log.pairs())}[self.start]
            }

        def read(self, start):
            end = {"next": len(self.log.pairs())}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(list(self.log.read(None))[start["next"] : end["next"]])

    class FolderKafka(DataSource):
        def schema(self):
            return KAFKA_SOURCE_SCHEMA

        def reader(self, schema):
            assert int(self.options["maxRecordsPerPartition"]) > 0
            return TopicLog(
                self.options["kafka.bootstrap.servers"], self.options["subscribe"]
            )

        def simpleStreamReader(self, schema):
            return TopicStreamReader(
                self.reader(schema), self.options["startingOffsets"]
            )

        def writer(self, schema, overwrite):
            return TopicLog(
                self.options["kafka.bootstrap.servers"], self.options["topic"]
            )

    return FolderKafka


@pytest.fixture
def topic(spark, tmp_path) -> KafkaTopic:
    spark.dataSource.register(make_fake_kafka_source(broker_time=at(5)))
    return KafkaTopic(
        spark, servers=str(tmp_path), name="events", connector="FolderKafka"
    )


def test_events_round_trip_through_topic(lake, topic):
    append_data_file(
        lake.silver,
        [event("a", at(0)), event("b", at(1), user_id=None, geo=None)],
        EVENT_SCHEMA,
    )
    republish(lake.silver, topic)
    rebuilt_table = lake.table("rebuilt")
    rebuild_silver(topic, rebuilt_table)
    assert collect_sorted_rows(rebuilt_table.read(EVENT_SCHEMA)) == collect_sorted_rows(
        lake.silver.read(EVENT_SCHEMA)
    )
    assert_rows(
        topic.read().drop("record_value"), [(3, 0, at(5), b"ann"), (3, 1, at(5), None)]
    )


@pytest.mark.parametrize(
    ("start", "ingested"), [(EARLIEST, ["old", "new"]), (LATEST, ["new"])]
)
def test_ingestion_respects_starting_offsets_and_resumes_from_checkpoint(
    lake, topic, start, ingested
):
    for name in ("old", "new"):
        republish(
            append_data_file(lake.table(name), [event(name, at())], EVENT_SCHEMA), topic
        )
        start_bronze(
            topic, lake.bronze, lake.checkpoint("bronze"), start
        ).awaitTermination()
    assert_rows(lake.bronze.read(BRONZE), [(name,) for name in ingested], "event_id")
