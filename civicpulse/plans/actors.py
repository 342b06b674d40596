"""Who takes part in the same events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators.networks import shared_sets
from civicpulse.plans.clean import clean_events
from civicpulse.sources.tables import Tables

BLANKS = " \t\n\r\f\v"


def actor_network(raw: DataFrame) -> DataFrame:
    """Pairs of participants of the same events: how often, how deadly, since when and how closely tied.

    Participants of an event are both actors and every name in the lists of associated actors; a name
    counts once per event.  ``overlap`` is the share of events with both among those with at least one.
    """
    events = clean_events(raw, columns=["event_id_cnty", "event_date", "fatalities", "actor1"], extra=["actor2", "assoc_actor_1", "assoc_actor_2"])
    listed = [F.coalesce(F.split(c, ";"), F.array().cast("array<string>")) for c in ("assoc_actor_1", "assoc_actor_2")]
    names = F.transform(F.concat(F.array("actor1", "actor2"), *listed), lambda n: F.btrim(n, F.lit(BLANKS)))
    sets = events.select("event_date", "fatalities", F.array_distinct(F.filter(names, lambda n: n != "")).alias("names"))
    pairs = shared_sets(sets, "names", total_fatalities=F.sum("fatalities"), first_date=F.min("event_date"), last_date=F.max("event_date"))
    return pairs.select(F.col("a").alias("actor_a"), F.col("b").alias("actor_b"), F.col("n_sets").alias("n_events"), "total_fatalities", "first_date", "last_date", "overlap")


def actor_network_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return actor_network(Tables(spark, base_dir).conflict_events)
