"""Ingest: listing dumps of tracked communities become keyed JSON messages.

One message per (post row, distinct keyword its title mentions), on the
topic of that keyword and community, keyed by the keyword. The plan is one
scan and a stateless fan-out: no shuffle. While it runs, an observation
counts the posts read per tracked community, matching or not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import mentions
from mentionflow.plans import inputs
from mentionflow.session import job_dir
from mentionflow.sources import messages as sink

RECORD_AND_COMMUNITY = [*mentions.RECORD_FIELDS, "community"]


@dataclass
class IngestRun:
    """Where the messages went and how many posts each community listed."""

    messages_path: str
    posts_fetched: dict[str, int]


def _observe_communities(posts: DataFrame, names: list[str]) -> tuple[DataFrame, Observation]:
    obs = Observation("posts_fetched")
    metrics = [F.count_if(F.col("community") == n).alias(n) for n in names] or [F.count(F.lit(1)).alias("_all")]
    return posts.observe(obs, *metrics), obs


def publish_mentions(spark: SparkSession, root: str, out_path: str) -> IngestRun:
    """Write one message per mention of a candidate to ``out_path``."""
    names = inputs.community_names(spark, root)
    observed, obs = _observe_communities(inputs.tracked_posts(spark, root), names)
    records = mentions.mention_records(observed, inputs.candidates(spark, root))
    sink.write_messages(mentions.message_rows(mentions.to_messages(records), RECORD_AND_COMMUNITY), out_path)
    fetched = {k: int(v) for k, v in obs.get.items() if k != "_all"}
    return IngestRun(out_path, fetched)


def ingest_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Publish candidate mentions of tracked listings and return the messages as sent."""
    run = publish_mentions(spark, root, f"{job_dir(spark, 'ingest')}/messages")
    return sink.decode_sent_records(sink.read_sent(spark, run.messages_path))


def topic_sink(spark: SparkSession, root: str) -> DataFrame:
    """Publish mention messages, then read them back and decode them."""
    return ingest_mentions(spark, root)


def ingest_policy_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Publish one policy message per tracked post row and policy its title names."""
    posts = inputs.tracked_posts(spark, root)
    policy = mentions.policy_messages(posts, inputs.policies(spark, root))
    out = f"{job_dir(spark, 'ingest-policy')}/messages"
    sink.write_messages(mentions.message_rows(policy, ["policy_key", "title", "id", "community"]), out)
    sent = sink.read_sent(spark, out)
    fields = F.from_json(F.col("value").cast("string"), "policy_key STRING, title STRING, id STRING, community STRING")
    return sent.select("topic", "key", fields.alias("_v")).select(
        "topic", "key", "_v.policy_key", "_v.title", "_v.id", "_v.community"
    )
