"""Mixing sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree.  Siblings share it by their weights; what a
short node can't fill goes to its siblings first, and only what they can't take
either goes back to the level above.  A source may be read several times
(epochs).  Its whole epochs are taken in full, and of the last one a prefix in
an order that the seed and the epoch's number decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.llm.common import fresh_name, read_documents
from tidewater.session import staged

LEVELS = ("domain", "lang", "source")
#: Relative weights of languages in the default mixture; a name that is not listed weighs 1.
LANGUAGE_WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def domain_of(source: Column) -> Column:
    """The default domain of a source: its name without trailing digits (``news7`` belongs to ``news``)."""
    return F.regexp_replace(source, r"\d+$", "")


def share(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``capacity``.

    Nodes fill up in the order of capacity per weight.  A node is full if the
    budget and the weights that are left when its turn comes would give it more
    than it can take; the others share the rest by weight.
    """
    ordered = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), *nodes.columns[:len(LEVELS)])
    before, all_nodes = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*parents)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weights = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    full = nodes.withColumn("full", F.col("capacity") * weights <= left * F.col("weight"))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(all_nodes), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_nodes)
    return full.withColumn("budget", F.when(F.col("full"), F.col("capacity"))
                           .otherwise(F.greatest(rest, F.lit(0.0)) * F.col("weight") / open_weight)).drop("full")


def leaf_budgets(leaves: DataFrame, budget: float | None, weights: dict[str, dict[str, float]],
                 max_epochs: int) -> DataFrame:
    """Budgets of all leaves, from their ``tokens``; without a ``budget``, as many tokens as there are."""
    leaves = leaves.withColumn("capacity", F.col("tokens") * float(max_epochs))
    total = leaves.agg((F.lit(budget) if budget is not None else F.sum("tokens")).cast("double").alias("budget"))
    given = leaves.select(F.lit(0).alias("root"), *leaves.columns)
    above = total.select(F.lit(0).alias("root"), "budget")
    for depth, level in enumerate(LEVELS):
        path, parents = ["root", *LEVELS[:depth + 1]], ["root", *LEVELS[:depth]]
        named = [F.lit(x) for pair in weights.get(level, {}).items() for x in pair]
        weight = F.coalesce(F.create_map(*named)[F.col(level)], F.lit(1.0)) if named else F.lit(1.0)
        nodes = given.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        above = share(nodes.join(above, parents), parents).select(*path, "budget")
    return above.join(given, ["root", *LEVELS]).drop("root", "capacity")


def mix_sources(docs: DataFrame, budget: float | None = None, weights: dict[str, dict[str, float]] | None = None,
                max_epochs: int = 4, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pick documents so that the mixture follows the weights; add ``epoch`` (from 0).

    ``budget`` is in words and defaults to the words of ``docs``; more than
    ``max_epochs`` times a source is never taken.  A document that several
    epochs take appears once for each.  The last prefix ends with the document
    that reaches the budget.  A null language or source is a group named by the
    empty text.  A text without words costs nothing and comes with each epoch
    up to the prefix.  A column ``domain`` of ``docs`` is used if there is one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    domain = F.col("domain") if "domain" in docs.columns else domain_of(F.col("source"))
    tree = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    names = {level: fresh_name(docs, f"{level}_name") for level in LEVELS}
    levels = {names[level]: F.coalesce(tree[level].cast("string"), F.lit("")) for level in LEVELS}
    stamp = F.xxhash64(F.col(id_col), text)

    words = staged(docs.select(*[column.alias(level) for level, column in zip(LEVELS, levels.values())],
                               stamp.alias("stamp"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("n")),
                   "mixing-words")
    leaves = words.groupBy(*LEVELS).agg(F.sum("n").alias("tokens"))
    plan = leaf_budgets(leaves, budget, weights or {}, max_epochs).withColumn(
        "epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int"))
    plan = staged(plan.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "mixing-budgets")

    def place(epochs: Column, of: Column) -> Column:
        return F.xxhash64(F.lit(seed), epochs, of)

    # The end of each prefix: first the cell of the order in which the budget ends, then the row within it.
    placed = words.join(plan, list(LEVELS)).select(*LEVELS, "n", "rest", place(F.col("epochs"), F.col("stamp")).alias("at"))
    placed = placed.withColumn("cell", F.shiftright("at", 52))
    cells = placed.groupBy(*LEVELS, "cell").agg(F.sum("n").alias("n"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*LEVELS).orderBy("cell")
    last = (cells.withColumn("before", F.sum("n").over(upto) - F.col("n"))
            .filter("before < rest and before + n >= rest").select(*LEVELS, "cell", "before"))
    inside = Window.partitionBy(*LEVELS).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.join(last, [*LEVELS, "cell"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
            .filter("before < rest").groupBy(*LEVELS).agg(F.max("at").alias("end")))
    plan = staged(plan.join(ends, list(LEVELS), "left").select(
        *[F.col(level).alias(names[level]) for level in LEVELS], F.col("epochs").alias("whole_epochs_"),
        F.col("end").alias("prefix_end_")), "mixing-plan")

    taken = F.col("whole_epochs_") + F.when(
        place(F.col("whole_epochs_"), stamp) <= F.col("prefix_end_"), 1).otherwise(0)
    return (docs.drop("epoch").withColumns(levels).join(plan, list(names.values()))
            .withColumn("epoch", F.explode(F.when(taken > 0, F.sequence(F.lit(0), taken - 1))))
            .drop("whole_epochs_", "prefix_end_", *names.values()))


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by the default language weights, as many words in all as there are."""
    return mix_sources(read_documents(spark, folder), weights=LANGUAGE_WEIGHTS).select(
        "doc_id", "lang", "source", "epoch")
