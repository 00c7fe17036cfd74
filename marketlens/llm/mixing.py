"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent.  The exponent is found
by bisection, so that the weights reach a wanted entropy or no source repeats more often
than allowed.  The weights become token budgets, and each source fills its budget with
passes over its blocks, permuted anew in each pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlens.session import reliable_checkpoint

BLOCKS = 1024


def _section(good, low: float = 0.0, high: float = 1.0, points: int = 16, steps: int = 6) -> float:
    """Least exponent in [low, high] for which ``good`` holds, several midpoints to a step.

    ``good`` takes exponents and is false below some point and true from there on.
    """
    for _ in range(steps):
        grid = [low + (high - low) * i / points for i in range(points + 1)]
        first = next((i for i, ok in enumerate(good(grid)) if ok), points)
        low, high = grid[max(first - 1, 0)], grid[first]
    return high


def temperature(sources: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """Exponent for token counts ``sources(tokens)``: the most even mix that is allowed.

    ``repeats`` limits how often a source may pass, as a multiple of the largest source's
    passes.  ``entropy`` is the wanted entropy as a share of the greatest possible; the
    exponent is then the highest that reaches it.  One of the two is given.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    size = F.log(F.col("tokens"))
    some = sources.where("tokens > 0")
    least, most, n = some.agg(F.min(size), F.max(size), F.count("*")).first()
    if n < 2:
        return 1.0
    if repeats is not None:
        return _section(lambda grid: [(1 - a) * (most - least) <= math.log(repeats) for a in grid])

    def too_uneven(grid: list[float]) -> list[bool]:
        share = [F.exp(a * (size - most)) for a in grid]
        sums = some.agg(*[F.sum(s) for s in share], *[F.sum(s * (size - most)) for s in share]).first()
        heights = [math.log(z) - a * m / z for a, z, m in zip(grid, sums, sums[len(grid):], strict=False)]
        return [h < entropy * math.log(n) - 1e-12 for h in heights]

    return _section(too_uneven)


def mix_sources(docs: DataFrame, tokens_col: str, source_col: str = "source", id_col: str = "doc_id",
                entropy: float | None = None, repeats: float | None = None,
                budget: float | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each time it is to be read.

    ``epoch`` numbers a source's passes from 0, and ``position`` in [0, 1) orders the
    corpus: any stretch of it holds the sources at their weights.  ``budget`` is the number
    of tokens wanted; without it the largest source passes exactly once, so every document
    occurs.  A source's last pass stops at the document that would go over its budget.

    A NULL source is a source of its own.  A source without tokens passes once.  Repeated
    rows are rows like any other, and an empty table gives an empty corpus.

    A source is cut into ``BLOCKS`` blocks by id, so one that holds most of the corpus is
    spread over as many tasks, and the schedule has a bounded number of rows per source.
    """
    source = F.when(F.col(source_col).isNull(), "").otherwise(F.concat(F.lit("="), source_col))
    block = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BLOCKS))
    tokens = F.coalesce(F.col(tokens_col), F.lit(0)).cast("double")
    keyed = docs.select("*", source.alias("_source"), block.alias("_block"), tokens.alias("_tokens"))
    blocks = reliable_checkpoint(keyed.groupBy("_source", "_block").agg(F.sum("_tokens").alias("size")))
    sources = reliable_checkpoint(blocks.groupBy("_source").agg(F.sum("size").alias("tokens")))
    exponent = temperature(sources, entropy, repeats)

    most, total = sources.agg(F.max("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    if most is None:
        return docs.select("*", F.lit(0).alias("epoch"), F.lit(0.0).alias("position"))
    share = F.pow("tokens", F.lit(exponent))
    wanted = share * (most ** (1 - exponent) if budget is None else budget / total) if most else F.lit(0.0)
    passes = F.when(F.col("tokens") > 0, wanted / F.col("tokens")).otherwise(1.0)
    passes = F.round(passes, 9)  # a whole number of passes stays whole
    planned = sources.select("_source", "tokens", passes.alias("passes")).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes") - 1, F.lit(0)).cast("int")))
    )

    order = F.xxhash64(F.lit(seed), "epoch", "_source", "_block")
    before = Window.partitionBy("_source", "epoch").orderBy(order, "_block")
    schedule = (
        planned.join(blocks, "_source")
        .withColumn("start", F.sum("size").over(before) - F.col("size"))
        .withColumn("room", (F.col("passes") - F.col("epoch")) * F.col("tokens") - F.col("start"))
        .where((F.col("room") > 0) | (F.col("tokens") == 0))
        .withColumn("cut", F.col("room") < F.col("size") * (1 - 1e-6))
    )
    schedule = reliable_checkpoint(schedule)

    placed = keyed.join(schedule, ["_source", "_block"])
    within = F.pmod(F.xxhash64(F.lit(seed + 1), "epoch", id_col), F.lit(1 << 30)) / (1 << 30)
    last = Window.partitionBy("_source", "_block", "epoch").orderBy(within, id_col)
    whole = placed.where("not cut").withColumn("_read", F.lit(0.0))
    part = placed.where("cut").withColumn("_read", F.sum("_tokens").over(last)).where("_read <= room")
    at = (F.col("epoch") + (F.col("start") + within * F.least("size", "room")) / F.col("tokens")) / F.col("passes")
    position = F.when(F.col("tokens") > 0, F.least(at, F.lit(1 - 1e-12))).otherwise(within)
    return whole.union(part).select(*docs.columns, "epoch", position.alias("position"))
