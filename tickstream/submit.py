"""Run one of the streaming jobs with ``spark-submit``.

    spark-submit tickstream/submit.py bronze --base PATH --topic ticks --servers HOST:PORT
    spark-submit tickstream/submit.py silver --base PATH
    spark-submit tickstream/submit.py gold --base PATH
    spark-submit tickstream/submit.py replay --base PATH --files PATH --topic ticks --servers HOST:PORT

``tickstream`` must be importable, through PYTHONPATH or ``--py-files``.

Every layer's job reads the table that the one before it writes. The replay sends
the ticks of bar files to the topic. A job runs until it is
stopped and then resumes from its checkpoint; with ``--once`` it ends when all
input is processed. Security settings of the topic come from ``KAFKA_*``
environment variables.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.sources.tables import Layout
from tickstream.sources.topic import Connection, read_topic, stream_archive, write_topic
from tickstream.streaming import jobs


def arguments(given: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Run a streaming job of the tick layers.")
    parser.add_argument("layer", choices=["bronze", "silver", "gold", "replay"])
    parser.add_argument("--base", required=True, help="folder of the layer tables")
    parser.add_argument("--checkpoints", help="folder of the checkpoints (default: inside the base folder)")
    parser.add_argument("--format", default="parquet", help="table format: parquet or delta")
    parser.add_argument("--archive", help="landed topic archive to read in place of the topic")
    parser.add_argument("--files", help="bar files to replay: a file, folder or glob")
    parser.add_argument("--topic", help="topic to read, or to replay to")
    parser.add_argument("--servers", help="brokers, as host:port,host:port")
    parser.add_argument("--start", default="earliest", help="first offset of a new bronze job")
    parser.add_argument("--records-per-batch", type=int, help="most records that bronze takes from the topic at once")
    parser.add_argument("--fail-on-data-loss", action="store_true", help="stop if the topic has dropped unread records")
    parser.add_argument("--lateness", default="10 minutes", help="how late a tick may be for silver")
    parser.add_argument("--window", default="1 minute", help="length of gold's windows")
    parser.add_argument("--interval", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="process all available input, then stop")
    found = parser.parse_args(given)
    if found.layer == "bronze" and not (found.archive or (found.topic and found.servers)):
        parser.error("bronze needs --archive, or --topic and --servers")
    if found.layer == "replay" and not (found.files and found.topic and found.servers):
        parser.error("replay needs --files, --topic and --servers")
    return found


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the job that the arguments describe."""
    layout = Layout(args.base, args.checkpoints, args.format)
    trigger = jobs.AVAILABLE_NOW if args.once else {"processingTime": args.interval}
    if args.layer == "silver":
        return jobs.start_silver(spark, layout, args.lateness, trigger)
    if args.layer == "gold":
        return jobs.start_gold(spark, layout, args.window, trigger)
    if args.layer == "replay":
        target = Connection.from_settings(args.servers, os.environ)

        def send(messages: DataFrame, _batch_id: int) -> None:
            write_topic(messages, args.topic, target)

        return jobs.start_replay(spark, args.files, send, layout.checkpoint("replay"), trigger=trigger)
    if args.archive:
        return jobs.start_bronze(stream_archive(spark, args.archive), layout, trigger)
    connection = Connection.from_settings(args.servers, os.environ)
    topic = read_topic(spark, args.topic, connection, args.start, args.fail_on_data_loss, args.records_per_batch)
    return jobs.start_bronze(topic, layout, trigger, landed_copies=False)


if __name__ == "__main__":
    session = SparkSession.builder.appName("tickstream").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    jobs.run_to_end(start(session, arguments()))
