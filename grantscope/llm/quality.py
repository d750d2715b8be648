"""Quality rules as a ledger: every rule is measured once, its failures are bits of one number.

The ledger keeps each document's measurements and failure bits. A policy is a named set of
rules, so a new policy, or the effect of leaving a rule out, needs no second look at the
texts: both are bitwise operations on the ledger. All of it is built-in Spark functions.

Null, empty and blank texts have no words; their measurements are 0 and the rule for short
documents fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8

#: Name, and the condition under which a document fails; a rule's bit is its place here.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "10 * n_symbols > 2 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 6 * n_lines"),
    ("word_runs", "10 * n_same_words > 3 * n_words"),
    ("capitals", "10 * n_capitals > 5 * word_chars"),
    ("word_length", "word_chars > 25 * n_words"),
)
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "strict": tuple(name for name, _ in RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in rules)


def _repeated_words(words: str) -> str:
    """Words in runs of eight that occur twice or more in the array ``words``.

    Hashes of all runs are sorted to see which repeat; only a text where some do has its
    runs sorted again with their places. Binding arrays with transform(array(..)) makes
    Spark compute each of them once.
    """
    runs = f"transform(sequence(1, size({words}) - {WINDOW - 1}), i -> xxhash64(slice({words}, i, {WINDOW})))"
    same = "filter(s, (x, i) -> i > 0 and x = s[i - 1])"
    placed = "array_sort(transform(h, (x, i) -> struct(x as h, i as i)))"
    near = "(i > 0 and x.h = p[greatest(i - 1, 0)].h) or (i < size(p) - 1 and x.h = p[least(i + 1, size(p) - 1)].h)"
    places = f"array_sort(transform(filter(p, (x, i) -> {near}), x -> x.i))"
    covered = (
        f"aggregate(q, struct(0L as n, {-WINDOW} as last), (a, x) -> "
        f"struct(a.n + least({WINDOW}, x - a.last) as n, x as last), a -> a.n)"
    )
    counted = f"transform(transform(array({placed}), p -> {places}), q -> {covered})[0]"
    return (
        f"case when size({words}) < {WINDOW + 1} then 0L else "
        f"transform(array({runs}), h -> case when exists(transform(array(sort_array(h)), s -> size({same})), n -> n > 0)"
        f" then {counted} else 0L end)[0] end"
    )


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements that the rules use, for every row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.expr("filter(split(text, '\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]')")
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")
    )
    same = "transform(array(words), w -> size(filter(w, (x, i) -> i > 0 and x = w[greatest(i - 1, 0)])))[0]"

    def count(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)).cast("bigint")

    return rows.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        (F.length("text") - count(r"[\x20\x09-\x0D]")).cast("bigint").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(_repeated_words("words")).alias("n_repeat_words"),
        F.expr(same).cast("bigint").alias("n_same_words"),
        count(r"\p{Lu}").alias("n_capitals"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements with ``failed``, one bit for each rule that the document fails."""
    bits = " + ".join(f"if({condition}, {1 << i}L, 0L)" for i, (_, condition) in enumerate(RULES))
    return measure(docs).withColumn("failed", F.expr(bits))


def passes(policy: str, failed: str = "failed") -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it removes.

    ``rows`` is a ledger. Failure patterns are counted first, so one row per pattern is shuffled.
    """
    own = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    patterns = rows.groupBy(own.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        patterns.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*").groupBy("rule")
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("only_failing"),
        )
    )
