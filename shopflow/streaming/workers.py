"""Ingest by several workers, each publishing its own share of the event files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.constants import EVENT_ROUTES
from shopflow.operators import ordered, parsing, routing
from shopflow.operators.ingest import MESSAGE_COLUMNS
from shopflow.sources.topics import FileTopics


def ingest_worker(lines: DataFrame, topics: FileTopics, instance_id: int, total_instances: int,
                  routes: dict[str, str] = EVENT_ROUTES) -> None:
    """Publish the messages of one contiguous share of the event files.

    Loaded lines are numbered in (file, line) order and cut into ``total_instances`` runs of
    equal length, of which the last also takes the rest; this worker publishes run ``instance_id``, from 0.
    Each topic receives its messages in one step under this worker's name.  A worker
    that stopped on the way is run again alone: it publishes what was still missing, repeats
    nothing and touches no other worker's messages.  Workers can run in any order or at
    the same time.
    """
    if not 0 <= instance_id < total_instances:
        raise ValueError(f"no worker {instance_id} among {total_instances}")
    typed = parsing.load_event_lines(lines)
    numbered = ordered.ordered_index(typed, ["file_name", "line_no"], index_col="_i", total_col="_n")
    shard = ordered.contiguous_shard(F.col("_i"), F.col("_n"), total_instances)
    own = numbered.withColumn("shard", shard).where(F.col("shard") == instance_id)
    messages = routing.to_messages(routing.route_events(own, routes)).select("shard", *MESSAGE_COLUMNS, "msg_key")
    for topic in dict.fromkeys(routes.values()):
        topics.publish_part(messages, topic, f"worker-{instance_id}-of-{total_instances}")
