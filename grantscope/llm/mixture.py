"""Mixing sources to target weights by fitting each source's word budget exactly.

Every source gets a word budget. A source takes all its documents as often as they fit
whole, and then a subset for the rest of the budget: the documents are counted by length,
an even share of each length is taken, and a bounded-knapsack search over the counts left
fills the remaining words. Which documents of a length are taken follows a seeded hash, so
reruns agree.

Null and empty texts have no words and are never taken. A null source is a source of its
own and comes last. Repeated rows count one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
#: A length's documents are spread over so many buckets, so that no task ranks a whole length.
BUCKETS = 4_096


def source_targets(totals: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """totals (source, source_size) with each source's target in words.

    Sources in code point order weigh ``weights``, repeating, and share ``budget`` times all
    words. A target stops at ``most`` times its source; what is cut off goes to the other
    sources by weight until no target is above its limit. One row per source is sorted here,
    never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    limited = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limit in the order of limit per weight; those before a source have reached theirs.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = budget * F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    full = F.col("limit") * F.sum("weight").over(after) <= F.col("weight") * left
    marked = limited.withColumn("full", full).withColumn("total", total)
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    share = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * rest / F.nullif(share, F.lit(0.0)))
    return marked.select("source", "source_size", target.alias("target"))


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, reserve: int = 20_000) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget``.

    An even share of every length comes first. Of the words left, all but about ``reserve``
    go to the longest documents; a search over sums reachable with the counts left settles
    the rest, exactly if any subset does, else as near below as possible.
    """
    take = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or not total:
        return take
    take = counts * min(budget, total) // total if total < 2**31 else np.array([int(c) * budget // total for c in counts])
    left = budget - int((lengths * take).sum())
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        more = min(int(counts[i] - take[i]), max(0, left - reserve) // int(lengths[i]) if lengths[i] else 0)
        take[i] += more
        left -= more * int(lengths[i])
    reached, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in order[::-1]:
        free, size = int(counts[i] - take[i]), int(lengths[i])
        part = 1
        while size and free and part * size <= left and not reached >> left & 1:
            part = min(part, free)
            new = (reached | reached << part * size) & mask
            if new != reached:
                steps.append((reached, i, part))
                reached = new
            free -= part
            part *= 2
    at = reached.bit_length() - 1
    for before, i, part in reversed(steps):
        if not before >> at & 1:
            take[i] += part
            at -= part * int(lengths[i])
    return take


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = 1.5,
    most: int = 2,
    seed: int = 11,
) -> DataFrame:
    """doc_id, source, size, source_size, target, taken and copies for every row of ``docs``.

    ``docs`` needs doc_id, text and source. ``copies`` says how often the mix holds the
    document, ``taken`` how many words that makes.
    """
    checkpoint_root(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    ticket = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = docs.select("doc_id", "source", size.alias("size"), ticket.alias("ticket"))
    sized = sized.withColumn("bucket", F.pmod("ticket", F.lit(BUCKETS))).checkpoint()
    cells = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    lengths = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, budget, float(most))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        total, target = int(rows["source_size"].iloc[0]), float(rows["target"].fillna(0).iloc[0])
        whole = int(min(target // total, most)) if total else 0
        rest = 0 if whole == most else round(target - whole * total)
        extra = fit_lengths(rows["size"].to_numpy(), rows["n"].to_numpy(), rest)
        return rows[["source", "size", "source_size", "target"]].assign(whole=whole, extra=extra)

    plans = (
        lengths.alias("length")
        .join(targets.alias("goal"), F.col("length.source").eqNullSafe(F.col("goal.source")))
        .select("length.source", "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(plan, "source string, size bigint, source_size bigint, target double, whole int, extra bigint")
    ).checkpoint()
    earlier = Window.partitionBy("cell.source", "cell.size").orderBy("cell.bucket").rowsBetween(Window.unboundedPreceding, -1)
    a, b = F.col("cell.source"), F.col("plan.source")
    wanted = (
        cells.alias("cell")
        .join(plans.alias("plan"), a.eqNullSafe(b) & (F.col("cell.size") == F.col("plan.size")))
        .withColumn("wanted", F.col("extra") - F.coalesce(F.sum("cell.n").over(earlier), F.lit(0)))
        .select("cell.source", "cell.size", "cell.bucket", "source_size", "target", "whole", "wanted")
    )
    place = F.row_number().over(Window.partitionBy("doc.source", "doc.size", "doc.bucket").orderBy("ticket", "doc_id"))
    same = a.eqNullSafe(F.col("doc.source"))
    for key in ("size", "bucket"):
        same &= F.col(f"cell.{key}") == F.col(f"doc.{key}")
    copies = F.col("whole") + (place <= F.col("wanted")).cast("int")
    return (
        sized.alias("doc")
        .join(wanted.alias("cell"), same)
        .withColumn("copies", copies)
        .select(
            "doc_id", "doc.source", "doc.size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
            (F.col("doc.size") * F.col("copies")).alias("taken"), "copies",
        )
    )
