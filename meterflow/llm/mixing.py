"""Temperature mixing: flatten the shares of sources and draw documents accordingly.

A source's weight is its share of tokens raised to an exponent between 0 (all sources
alike) and 1 (as they are), normalised.  The exponent is the largest one whose weights
reach a target entropy, lowered no further than a limit on repetition allows.

Weights become documents by blocks: a source's documents are dealt by hash into blocks of
bounded size and the blocks are put in a random order.  A source that may give two and a
half times its tokens gives every document twice, then its first blocks up to the budget;
in the last block documents are taken one by one.  All steps are DataFrame expressions.

Tokens are estimated from letters, so that scripts without blanks between words count in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tasks import table
from meterflow.session import checkpoint_root

#: Share of the highest possible entropy that the weights must reach.
TARGET_ENTROPY = 0.9
#: Times that a source may be repeated.
MAX_REPEATS = 4.0
#: Tokens in a block, about; a source has at most ``_MAX_BLOCKS``.
BLOCK_WORDS = 1_000_000
_MAX_BLOCKS = 65_536
_SECTIONS = 16


# Up to three Latin letters of a word, or any other visible character, make about one token;
# a Chinese, Japanese or Korean character makes about two.
_PIECE = r"\p{IsLatin}{1,3}|\S"
_EAST_ASIAN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}]"


def tokens_in(text: Column) -> Column:
    """Estimated tokens of a text, 1 at least, so that empty documents have a size too."""
    text = F.coalesce(text, F.lit(""))
    return F.greatest(F.lit(1), F.regexp_count(text, F.lit(_PIECE)) + F.regexp_count(text, F.lit(_EAST_ASIAN))).cast("long")


def draw_of(docs: DataFrame, seed: int) -> Column:
    """A number by which a document is drawn; it tells apart documents that share an id."""
    return F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])


def find_exponent(sources: DataFrame, budget_share: float, target_entropy: float = TARGET_ENTROPY,
                  max_repeats: float = MAX_REPEATS) -> float:
    """The exponent for ``sources`` (``share`` of each): see the module's description.

    Both conditions change steadily with the exponent.  Each pass over the sources tests
    the limits of 16 sections at once and keeps one section, until it is below 1e-6 wide.
    """
    logs = F.log("share")

    def search(meets, keep_low: bool) -> float:
        low, high = 0.0, 1.0
        while high - low > 1e-6:
            marks = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
            total = sources.agg(*[F.sum(F.exp(a * logs)).alias(f"z{k}") for k, a in enumerate(marks)],
                                *[F.sum(F.exp(a * logs) * logs).alias(f"l{k}") for k, a in enumerate(marks)],
                                *[F.max(F.exp((a - 1) * logs)).alias(f"r{k}") for k, a in enumerate(marks)],
                                F.count(F.lit(1)).alias("n")).first()
            if not total["n"]:
                return 1.0
            good = [meets(a, total[f"z{k}"], total[f"l{k}"], total[f"r{k}"], total["n"]) for k, a in enumerate(marks)]
            if keep_low and good[-1] or not keep_low and good[0]:
                return high if keep_low else low
            if not any(good):
                return low if keep_low else high
            k = max(i for i, g in enumerate(good) if g) if keep_low else min(i for i, g in enumerate(good) if g) - 1
            low, high = marks[k], marks[k + 1]
        return low if keep_low else high

    even = search(lambda a, z, l, r, n: math.log(z) - a * l / z >= target_entropy * math.log(n) - 1e-12, True)
    spared = search(lambda a, z, l, r, n: budget_share * r / z <= max_repeats, False)
    return max(even, spared)


def mix(docs: DataFrame, budget: int | None = None, target_entropy: float = TARGET_ENTROPY,
        max_repeats: float = MAX_REPEATS, seed: int = 42, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How often each document enters a mix of ``budget`` tokens (default: as many as there are).

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are not read.  Returns one
    row per input row: ``doc_id``, ``source``, ``words`` (its size, see ``tokens_in``), ``weight`` (the
    source's share of the mix), ``copies``, 0 for documents that the budget leaves out, and
    ``draw`` (see ``draw_of``).
    A null source is a source of its own.  Empty texts count as one token.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", tokens_in(F.col("text")).alias("words"),
                        draw_of(docs, seed).alias("draw")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("words").alias("have"))
    everything = totals.agg(F.sum("have")).first()[0] or 1
    sources = totals.withColumn("share", F.col("have") / F.lit(everything)).checkpoint()
    exponent = find_exponent(sources, (budget or everything) / everything, target_entropy, max_repeats)
    norm = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weighted = sources.select(
        "source", (F.pow("share", F.lit(exponent)) / norm).alias("weight"), "have",
        F.least(F.lit(_MAX_BLOCKS), F.ceil(F.col("have") / block_words)).alias("blocks"))
    weighted = weighted.withColumns({
        "wanted": F.col("weight") * (budget or everything),
        "rounds": F.floor(F.col("weight") * (budget or everything) / F.col("have"))})
    # Few sources: Spark broadcasts them if they are small, and splits the hot one if not.
    same = sized["source"].eqNullSafe(weighted["source"])
    dealt = (sized.join(weighted, same).drop(weighted["source"])
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 1), "draw"), F.col("blocks"))))
    blocks = dealt.groupBy("source", "block").agg(
        F.sum("words").alias("block_words"), F.first("wanted").alias("wanted"),
        F.first("rounds").alias("rounds"), F.first("have").alias("have"))
    earlier = (Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 2), "block"), "block")
               .rowsBetween(Window.unboundedPreceding, -1))
    room = blocks.select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "block_words",
        (F.col("wanted") - F.col("rounds") * F.col("have") - F.coalesce(F.sum("block_words").over(earlier), F.lit(0)))
        .alias("room"))
    placed = dealt.join(room, dealt["source"].eqNullSafe(room["_source"]) & (dealt["block"] == room["_block"]))
    # Only the block in which the budget ends needs its documents in order.
    whole = placed.where((F.col("room") <= 0) | (F.col("room") >= F.col("block_words"))).withColumn(
        "extra", (F.col("room") > 0).cast("long"))
    inside = Window.partitionBy("source", "block").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.where((F.col("room") > 0) & (F.col("room") < F.col("block_words"))).withColumn(
        "extra", (F.sum("words").over(inside) <= F.col("room")).cast("long"))
    return whole.unionByName(ends).select(
        "doc_id", "source", "words", "weight", (F.col("rounds") + F.col("extra")).alias("copies"), "draw")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often does each document enter a mix with more even sources?  See ``mix``."""
    return mix(table(spark, data_dir, "documents"))


def draw_mix(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` draws them; rows that repeat a document are drawn alike."""
    drawn = (mix(docs, seed=seed).where("copies > 0")
             .groupBy(F.col("source").alias("of"), F.col("draw").alias("same")).agg(F.max("copies").cast("int").alias("times")))
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("own"), draw_of(docs, seed).alias("draw"))
    return (rows.join(drawn, rows["own"].eqNullSafe(drawn["of"]) & (rows["draw"] == drawn["same"]))
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))
