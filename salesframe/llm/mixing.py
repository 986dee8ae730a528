"""Mixing sources to target weights by hierarchical budgeting.

Documents are the leaves' content of a tree: domain, then language, then source.
A token budget is divided from the root down by weight.  A subtree that cannot
fill its share, even when its documents are repeated for the allowed epochs,
takes what it has, and its siblings share the rest by their weights; only what
they cannot take either is left to the level above.  Each leaf then takes its
documents in seeded random order, epoch by epoch, until its budget is used up.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesframe.llm.common import read_corpus, written

LEVELS = ["domain", "lang", "source"]
# Ranges of the random order for which tokens are summed up before single
# documents are looked at: only one range of a leaf is ever read in order.
RANGES = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """Weights by level and name (relative among siblings; 1 where not given),
    the token budget as a share of all tokens, the epochs allowed, the seed."""

    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    budget_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0


def token_count(text: Column) -> Column:
    """Tokens of a text as words and single symbols; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0)).cast("bigint")


def _weight(mixture: Mixture, level: str) -> Column:
    """The weight of a node at ``level`` by its name."""
    given = mixture.weights.get(level, {})
    if not given:
        return F.lit(1.0)
    return F.coalesce(F.create_map(*[F.lit(x) for item in given.items() for x in item])[F.col(level)], F.lit(1.0)).cast("double")


def _fill(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Divide each parent's ``share`` among its children by weight, up to their capacity.

    In the order in which children fill up (least capacity for their weight), a
    child is full if its part of what those before it leave reaches its
    capacity.  The others divide the rest.  Columns in: capacity, weight, share
    (of the parent); the child's own share replaces it.
    """
    order = Window.partitionBy(*parents).orderBy((F.col("capacity") / F.col("weight")).asc_nulls_last(), *LEVELS[:len(parents) + 1])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("share") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    part = F.col("weight") / F.sum("weight").over(onward)
    # Once a child is not filled up, neither are those after it, and all of
    # them divide the same rest.
    sized = nodes.select("*", (left * part >= F.col("capacity")).alias("full"))
    rest = F.col("share") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(Window.partitionBy(*parents)), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(Window.partitionBy(*parents))
    return sized.withColumn("share", F.when(F.col("full"), F.col("capacity")).otherwise(
        F.coalesce(rest * F.col("weight") / open_weight, F.lit(0.0)))).drop("full")


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``budget`` (double) to the leaves (domain, lang, source, tokens)."""
    capacity = F.sum("tokens").cast("double") * mixture.max_epochs
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * mixture.budget_share
    nodes = leaves.groupBy("domain").agg(capacity.alias("capacity")).withColumn("share", F.lit(float(total)))
    for depth in range(len(LEVELS)):
        parents = LEVELS[:depth]
        if depth:
            children = leaves.groupBy(*LEVELS[:depth + 1]).agg(capacity.alias("capacity"))
            nodes = children.join(nodes.select(*parents, "share"), parents)
        nodes = _fill(nodes.withColumn("weight", F.greatest(_weight(mixture, LEVELS[depth]), F.lit(1e-9))), parents)
    return leaves.join(nodes.select(*LEVELS, F.col("share").alias("budget")), LEVELS)


def mix(documents: DataFrame, domain: Column, mixture: Mixture = Mixture()) -> DataFrame:
    """Draw the mixture from ``documents`` (doc_id, text, lang, source).

    Returns the columns of ``documents`` as they are, and one row per document
    and epoch in which it is drawn, numbered in mix_epoch from 0; a column of that
    name is replaced.  Every leaf takes whole epochs and then, in the next epoch's
    random order, documents up to its budget.  The one that crosses the budget is
    taken if that comes closer to it.  A null lang, source or domain is a
    branch named ''.  Documents without tokens belong to every epoch taken.
    Rows with equal id and text stand together in the order.  Empty input gives
    an empty result.
    """
    branch = [F.coalesce(domain.cast("string"), F.lit("")).alias("domain"),
              F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
              F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")]
    whole = documents.drop("mix_epoch").select(F.struct("*").alias("row"), *branch, F.col("doc_id").cast("string").alias("id"),
                             token_count(F.col("text")).alias("tokens"), F.xxhash64("text").alias("content"))
    sizes = written(whole.drop("row"), "token-counts")
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(written(leaves, "leaves"), mixture) \
        .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int"))
    budgets = written(budgets.select(*LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")),
                      "leaf-budgets")
    # Each epoch has its own order; only the last, partial one needs it.
    place = F.xxhash64("id", "content", F.lit(mixture.seed), "epochs")
    within = F.pmod(F.shiftright(place, 40), F.lit(RANGES))
    placed = sizes.join(budgets, LEVELS).select(*LEVELS, "rest", "tokens", place.alias("place"), within.alias("range"))
    leaf = Window.partitionBy(*LEVELS)
    ranges = placed.groupBy(*LEVELS, "rest", "range").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(leaf.orderBy("range"))
    cut = written(ranges.select(*LEVELS, "range", "rest", (so_far - F.col("tokens")).alias("before"), so_far.alias("after"))
                  .where("after > rest").groupBy(*LEVELS)
                  .agg(F.min(F.struct("range", "before")).alias("first")).select(*LEVELS, "first.*"), "cuts")
    # Documents of the range in which the budget ends, in order.
    last = placed.join(cut, [*LEVELS, "range"]).groupBy(*LEVELS, "range", "rest", "before", "place") \
        .agg(F.sum("tokens").alias("tokens"))
    over = (F.col("before") + F.sum("tokens").over(leaf.orderBy("place"))) - F.col("rest")
    closer = (F.col("crossing.over") < F.col("crossing.tokens") - F.col("crossing.over")).cast("bigint")
    ended = last.select(*LEVELS, "place", "tokens", over.alias("over")).where("over > 0") \
        .groupBy(*LEVELS).agg(F.min(F.struct("place", "over", "tokens")).alias("crossing")) \
        .select(*LEVELS, (F.col("crossing.place") + closer).alias("end_place"))
    plan = written(budgets.join(cut.select(*LEVELS, F.col("range").alias("end_range")), LEVELS, "left")
                   .join(ended, LEVELS, "left"), "mixing-plan")
    # A leaf whose rest covers all of its tokens has no end: it is taken whole.
    partial = F.col("end_range").isNull() | (within < F.col("end_range")) | \
        ((within == F.col("end_range")) & (place < F.col("end_place")))
    drawn = F.when(partial & (F.col("rest") > 0), F.col("epochs") + 1).otherwise(F.col("epochs"))
    return whole.join(plan, LEVELS).where(drawn > 0) \
        .select("row", F.explode(F.sequence(F.lit(0), drawn - 1)).alias("mix_epoch")) \
        .select("row.*", "mix_epoch")


# The large crawl against the smaller collections, and languages within them.
CORPUS_MIXTURE = Mixture(weights={"domain": {"crawl": 0.4, "collected": 0.6},
                                  "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}, budget_share=0.8)


def corpus_domain() -> Column:
    """The corpus's two domains: src0 is the crawl, all others were collected."""
    return F.when(F.col("source") == "src0", "crawl").otherwise("collected")


def mixed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw the training mixture from all documents."""
    return mix(read_corpus(spark, source_dir, "documents"), corpus_domain(), CORPUS_MIXTURE)
