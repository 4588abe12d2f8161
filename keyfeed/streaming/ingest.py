"""The ingest as a stream over responses as they land.

A fetch_seq that lands again later is dropped by a streaming deduplication on fetch_seq.
A micro-batch replayed after a failure finds its batch in the topic and in the quarantine and
adds nothing, so every response is published or quarantined once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keyfeed.operators import responses as resp
from keyfeed.session import prefer_disk_state
from keyfeed.sources.batch_log import BatchLog


def ingest_stream(responses_stream: DataFrame, runs: DataFrame, topic, quarantine: BatchLog, checkpoint: str,
                  name: str = "stream", drain: bool = True) -> StreamingQuery:
    """Start the streaming ingest; ``name`` tells its batches from those of other ingests."""
    from keyfeed.plans.ingest import ingest

    cls = resp.classify_responses(responses_stream, runs, dedupe=False).dropDuplicates(["fetch_seq"])

    def each_batch(df: DataFrame, batch_id: int) -> None:
        ingest(df, topic, quarantine, f"{name}-{batch_id}")

    prefer_disk_state(cls.sparkSession)
    w = cls.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if drain:
        w = w.trigger(availableNow=True)
    return w.start()
