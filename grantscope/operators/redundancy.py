"""Policy statements that another statement of the same principal makes superfluous.

Equal statements are compared once. One statement can cover another only if one of its
action patterns begins like the other's most specific action, up to the first wildcard, so
candidates come from a join on the service these beginnings name instead of all pairs. The few
that are left are compared pattern by pattern.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.graphs import cut_lineage
from grantscope.operators.patterns import all_covered
from grantscope.operators.policies import allow_default
from grantscope.session import checkpoint_root

PRINCIPAL = ["account_id", "attached_to"]
PLACE = ["policy_name", "version_id", "statement_pos"]


def _beginning(pattern: Column) -> Column:
    """The pattern's text before its first wildcard."""
    return F.regexp_extract(pattern, r"^[^*?]*", 0)


def _service(beginning: Column) -> Column:
    """The service with its colon; of a beginning that ends before the colon, the first letter."""
    return F.when(beginning.contains(":"), F.regexp_extract(beginning, "^[^:]*:", 0)).otherwise(F.left(beginning, F.lit(1)))


def _by_service(kinds: DataFrame) -> DataFrame:
    """Each statement under every service key that a statement covering it can have: three rows at most, as each holds all patterns."""
    # The longest beginning has the fewest patterns that could cover it.
    begins = F.array_max(F.transform("actions", lambda a: F.struct(F.length(_beginning(a)).alias("n"), _beginning(a).alias("text"))))["text"]
    text = F.col("text")
    return kinds.select(*PRINCIPAL, F.col("kind").alias("narrow"), "actions", "resources", begins.alias("text")).select(
        "*", F.explode(F.array_distinct(F.array(F.lit(""), F.left(text, F.lit(1)), _service(text)))).alias("service")
    )


def _really_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [batch.column(c).to_pylist() for c in ("wide_actions", "actions", "wide_resources", "resources")]
        found = [all_covered(a, b) and all_covered(c, d) for a, b, c, d in zip(*lists, strict=True)]
        yield batch.select([*PRINCIPAL, "wide", "narrow"]).filter(pa.array(found, pa.bool_()))


def redundant_statements(statements: DataFrame) -> DataFrame:
    """Allowing identity statements that can go without changing anyone's access, all at once.

    Of statements that cover each other, the first by name, version and position stays.
    covering_policy and covering_pos name a statement that stays and covers the row's.
    """
    checkpoint_root(statements.sparkSession)
    own = allow_default(statements, ["identity"]).filter((F.size("actions") > 0) & (F.size("resources") > 0)).select(
        *PRINCIPAL, F.struct(*PLACE).alias("place"), "has_condition",
        F.array_sort(F.array_distinct(F.transform("actions", F.lower))).alias("actions"),
        F.array_sort(F.array_distinct("resources")).alias("resources"),
    )
    kind = F.sha2(F.to_json(F.struct("actions", "resources", "has_condition")), 256)
    own = cut_lineage(own.withColumn("kind", kind).distinct())
    kinds = cut_lineage(own.groupBy(*PRINCIPAL, "kind").agg(
        F.min("place").alias("place"), *(F.first(c).alias(c) for c in ("has_condition", "actions", "resources"))
    ))

    narrow, text = _by_service(kinds), F.col("text")
    wide = kinds.filter(~F.col("has_condition")).select(
        *PRINCIPAL, F.col("kind").alias("wide"), F.col("actions").alias("wide_actions"), F.col("resources").alias("wide_resources"),
        F.array_distinct(F.transform("actions", _beginning)).alias("beginnings"),
    ).withColumn("service", F.explode(F.array_distinct(F.transform("beginnings", _service))))
    alike = F.exists("beginnings", lambda beginning: F.startswith(text, beginning))
    candidates = wide.join(narrow, [*PRINCIPAL, "service"]).filter("wide != narrow").filter(alike)
    covered = cut_lineage(candidates.mapInArrow(_really_covered, "account_id string, attached_to string, wide string, narrow string").distinct())

    # Kinds that cover each other are one group, known by its first statement.
    mutual = covered.join(covered.select(*PRINCIPAL, F.col("narrow").alias("wide"), F.col("wide").alias("narrow")), [*PRINCIPAL, "wide", "narrow"])
    places = kinds.select(*PRINCIPAL, F.col("kind").alias("wide"), "place")
    others = mutual.join(places, [*PRINCIPAL, "wide"]).select(*PRINCIPAL, F.col("narrow").alias("kind"), "place")
    firsts = kinds.select(*PRINCIPAL, "kind", "place").unionByName(others).groupBy(*PRINCIPAL, "kind").agg(F.min("place").alias("first"))
    strictly = covered.join(mutual, [*PRINCIPAL, "wide", "narrow"], "left_anti")
    below = strictly.select(*PRINCIPAL, F.col("narrow").alias("wide")).distinct()
    from_above = (
        strictly.join(below, [*PRINCIPAL, "wide"], "left_anti").join(firsts.withColumnRenamed("kind", "wide"), [*PRINCIPAL, "wide"])
        .groupBy(*PRINCIPAL, F.col("narrow").alias("kind")).agg(F.min("first").alias("above"))
    )
    stays = F.when(~F.col("has_condition"), F.col("first"))
    return (
        own.join(firsts, [*PRINCIPAL, "kind"]).join(from_above, [*PRINCIPAL, "kind"], "left")
        .withColumn("covering", F.coalesce("above", stays)).filter("covering IS NOT NULL AND covering != place")
        .select(*PRINCIPAL, "place.*", F.col("covering.policy_name").alias("covering_policy"), F.col("covering.statement_pos").alias("covering_pos"))
    )
