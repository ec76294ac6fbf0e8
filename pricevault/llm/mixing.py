"""Mixing sources to target weights by hierarchical budgeting.

A token budget is passed down a tree of domains, languages and sources in proportion to the
weights of siblings. A node that holds too few tokens for its share takes what it has, and
its siblings share the rest; only what a whole subtree lacks goes to the siblings above.
Each leaf then reads its documents in seeded epochs, each in an order of its own, up to its
budget: whole epochs first, then a prefix of the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricevault.llm.joins import join_sized

LEVELS = ("domain", "lang", "source")
SEED = 42
NO_NAME = "\x00"


def estimated_tokens(text: Column) -> Column:
    """A quarter of a text's bytes, rounded up; 0 for an empty or NULL text."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def allocate(leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[str, Mapping[str, float]],
             max_epochs: float) -> DataFrame:
    """Each leaf's ``budget`` of tokens; ``leaves`` has the ``levels`` and the ``tokens`` at hand.

    ``weights`` gives weights by level and name; a name without one weighs 1. A node without
    weight gets nothing. A leaf's budget is at most ``max_epochs`` times its tokens.
    """
    nodes = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    budget = min(float(budget), nodes.agg(F.sum("room")).head()[0] or 0.0)
    plan = None
    for depth, level in enumerate(levels):
        above, path = list(levels[:depth]), list(levels[:depth + 1])
        given = weights.get(level) or {}
        weight = F.lit(1.0)
        if given:
            named = F.create_map(*[F.lit(x) for name, w in given.items() for x in (name, float(w))])
            weight = F.coalesce(F.try_element_at(named, F.col(level)), F.lit(1.0))
        children = nodes.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight).filter("weight > 0")
        children = children.join(plan, above) if above else children.withColumn("budget", F.lit(budget))
        # In order of room per weight, children fill up one by one; the level that the rest reach is the highest.
        filling = Window.partitionBy(*above).orderBy(F.col("room") / F.col("weight"), level)
        full = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("level", (F.col("budget") - full) / left)
        height = F.max("level").over(Window.partitionBy(*above))
        plan = children.select(*path, F.greatest(F.lit(0.0), F.least("room", height * F.col("weight"))).alias("budget"))
    return plan


def mix(docs: DataFrame, levels: Mapping[str, str], budget_share: float = 1.0, weights: Mapping[str, Mapping[str, float]] | None = None,
        max_epochs: float = 4.0, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """``(row, epoch, place)``: the documents drawn, once for each epoch that reaches them.

    The budget is ``budget_share`` of all estimated tokens. ``levels`` maps the tree's levels,
    from the top, to SQL expressions over ``docs``; NULL is a name like any other. ``place`` orders an
    epoch. The document that crosses a leaf's budget is still drawn, and so are rows that tie
    with it, as repeated ids do. Documents without text cost nothing: they are drawn with the
    whole epochs and up to the last place of a prefix. No rows give none.

    A leaf of any size is cut in two steps: sums over hash ranges show the range where its
    budget ends, and only that range's documents are put in order.
    """
    names, levels = list(levels), {n: F.coalesce(F.expr(e).cast("string"), F.lit(NO_NAME)) for n, e in levels.items()}
    leaf = F.concat_ws("\x1f", *levels.values())
    slim = docs.select(*[c.alias(n) for n, c in levels.items()], leaf.alias("leaf"),
                       F.col(id_col).alias("id"), estimated_tokens(F.col(text_col)).alias("tokens"))
    leaves = slim.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = leaves.agg(F.sum("tokens")).head()[0] or 0
    plan = leaves.join(allocate(leaves, names, total * budget_share, weights or {}, max_epochs), names)
    share = F.when(F.col("tokens") > 0, F.col("budget") / F.col("tokens")).otherwise(F.lit(0.0))
    # Floating-point shares a hair below a whole epoch count as that epoch.
    epochs = F.floor(share + 1e-9).cast("int")
    plan = plan.select("leaf", epochs.alias("epochs"), F.greatest(F.lit(0.0), F.col("budget") - epochs * F.col("tokens")).alias("rest")).checkpoint()

    place = lambda id_, epoch: F.xxhash64(id_, F.lit(seed), epoch)
    cut = join_sized(slim.select("leaf", "id", "tokens"), plan.filter("rest > 0.5"), "leaf").select(
        "leaf", "tokens", "rest", place(F.col("id"), F.col("epochs")).alias("place"))
    cut = cut.withColumn("range", F.shiftright("place", 52))
    sums = cut.groupBy("leaf", "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    so_far = Window.partitionBy("leaf").orderBy("range")
    sums = sums.withColumn("end", F.sum("tokens").over(so_far)).withColumn("start", F.col("end") - F.col("tokens"))
    last = sums.filter("start < rest AND end >= rest").select("leaf", F.col("range").alias("last_range"), "start").checkpoint()
    within = join_sized(cut, last, "leaf").filter(F.col("range") == F.col("last_range"))
    reached = F.col("start") + F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place"))
    ends = within.withColumn("reached", reached).filter("reached >= rest").groupBy("leaf").agg(F.min("place").alias("last_place"))

    plan = plan.join(ends, "leaf", "left").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), F.col(id_col).alias("id"))
    drawn = F.filter(F.sequence(F.lit(0), F.col("epochs")), lambda e: (e < F.col("epochs")) | F.coalesce(
        place(F.col("id"), e) <= F.col("last_place"), F.lit(False)))
    drawn = join_sized(rows, plan, "leaf").select("row", "id", F.explode(drawn).alias("epoch"))
    return drawn.select("row", "epoch", place(F.col("id"), F.col("epoch")).alias("place"))
