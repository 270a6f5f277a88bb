"""Ticket absorption: where do readers who start on an FAQ end up?

Every read has one outcome: a move to another read within the idle timeout,
a ticket within the timeout, or an exit.  Treating FAQs as states of a Markov
chain with absorbing "ticket" and "exit", the ticket probability p solves
p(X) = P(X, ticket) + sum_Y P(X, Y) p(Y); its least solution is the limit of
repeating that update from p = 0.

The chain is tiny next to the events (one row per FAQ and per observed move),
but it is still kept as DataFrames: each round is a join and a sum on the
cluster, and every round is written as a small table in the shared
checkpoint folder and read back, so the lineage never grows (nor do the
optimizer's size estimates) and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpwise.operators import scoring
from helpwise.params import DEFAULT, READ, TICKET
from helpwise.plans.deflection import load_clean_events
from helpwise.session import new_run_dir


def _state(eid: Column) -> Column:
    """An FAQ id as a join key that is never null: a missing id is a state like any other."""
    return F.coalesce(F.concat(F.lit("="), eid), F.lit(""))


def chain(clean: DataFrame, idle_seconds: int = DEFAULT.idle_seconds) -> tuple[DataFrame, DataFrame]:
    """Per-FAQ read counts with ticket shares, and move shares between FAQs."""
    p = scoring.next_event(clean, distinct=True).where(F.col("type") == READ)
    near = F.col("next").isNotNull() & (scoring.next_gap() <= idle_seconds)
    moves_to = F.when(near & (F.col("next.type") == READ), _state(F.col("next.eid")))
    per = p.select(_state(F.col("eid")).alias("eid"), (near & (F.col("next.type") == TICKET)).alias("_t"), moves_to.alias("_to"))
    states = per.groupBy("eid").agg(
        F.count(F.lit(1)).alias("reads"), F.count(F.when(F.col("_t"), 1)).alias("_tickets")
    ).withColumn("p_ticket", F.col("_tickets") / F.col("reads"))
    moves = (
        per.where(F.col("_to").isNotNull())
        .groupBy("eid", "_to")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(states.select("eid", "reads"), "eid")
        .select(F.col("eid").alias("src"), F.col("_to").alias("dst"), (F.col("_n") / F.col("reads")).alias("w"))
    )
    return states.select("eid", "reads", "p_ticket"), moves


def absorb(states: DataFrame, moves: DataFrame, tolerance: float = 1e-9,
           rounds_per_store: int = 8, max_rounds: int = 100000) -> DataFrame:
    """Iterate p <- P_ticket + M p from p = 0 until the largest relative change is below ``tolerance``.

    The update converges geometrically, so stopping at a relative change of
    1e-9 leaves an error of the same order.  Several rounds are planned
    together before each stored table to save round trips.
    """
    spark = states.sparkSession
    root = new_run_dir(spark, "absorption")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def step(prob: DataFrame) -> DataFrame:
        flow = moves.join(prob.select(F.col("eid").alias("dst"), "p"), "dst").groupBy("src").agg(
            F.sum(F.col("w") * F.col("p")).alias("_flow")
        )
        return states.join(flow.withColumnRenamed("src", "eid"), "eid", "left").select(
            "eid", (F.col("p_ticket") + F.coalesce("_flow", F.lit(0.0))).alias("p")
        )

    states = stored(states, "states")
    moves = stored(moves, "moves")
    prob = states.select("eid", F.col("p_ticket").alias("p"))
    done = 1
    block = 0
    while True:
        cur = prob
        for _ in range(rounds_per_store - 1):
            cur = step(cur)
        last = step(cur)
        block += 1
        nxt = stored(
            last.join(cur.withColumnRenamed("p", "_old"), "eid"), f"block-{block}"
        )
        done += rounds_per_store
        change = nxt.agg(
            F.max(F.abs(F.col("p") - F.col("_old")) / F.greatest(F.col("p"), F.lit(1e-300)))
        ).first()[0]
        prob = nxt.select("eid", "p")
        if change is None or change <= tolerance:
            break
        if done >= max_rounds:
            raise RuntimeError("ticket absorption did not converge")
    return states.join(prob, "eid").select(
        "eid", "reads", F.least(F.greatest(F.col("p"), F.lit(0.0)), F.lit(1.0)).alias("ticket_probability")
    )


def faq_ticket_absorption(spark: SparkSession, folder: str) -> DataFrame:
    """Per FAQ, the probability that a reader starting there ends up filing a ticket."""
    states, moves = chain(load_clean_events(spark, folder))
    return absorb(states, moves).withColumn("eid", F.when(F.col("eid") != "", F.expr("substring(eid, 2)")))
