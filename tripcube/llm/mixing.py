"""Mix sources of documents to target weights by Sainte-Laguë apportionment.

Every source gets a target in words from its weight.  The mix is dealt in
equal blocks of words: to sources, and within each source to its shards, each
block to the highest quotient weight / (2 * blocks so far + 1).  The documents
of a shard stand in a seeded random order, and the mix takes as many blocks of
that stream as the shard's quota says, going round a second time if need be.

Everything is DataFrame work.  A source of any size is spread over shards of
about equal size, and only one small row for each shard or source meets in one
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcube.session import stored

WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words, that is runs of other characters than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, seats: str, weight: str, key: str, group: list[str]) -> DataFrame:
    """``parties`` with ``quota``: how many of the group's ``seats`` each gets
    by highest quotients, ties to the smaller ``key``.

    The outcome is never further from a party's ideal share than half the
    number of parties times that share, plus one.  Seats below that range are
    given straight away; only those within it are ranked, a few per party."""
    all_of = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(all_of)), F.lit(0.0))
    near = (parties.withColumn("_share", share)
            .withColumn("_margin", F.ceil(F.col("_share") * F.count(F.lit(1)).over(all_of) / 2) + 1)
            .withColumn("_ideal", F.floor(F.col("_share") * F.col(seats)))
            .withColumn("_sure", F.when(F.col(weight) > 0, F.greatest(F.col("_ideal") - F.col("_margin"), F.lit(0)))
                        .otherwise(F.lit(0)))
            .withColumn("_open", F.col(seats) - F.sum("_sure").over(all_of)))
    seat = F.explode(F.sequence("_sure", F.col("_ideal") + F.col("_margin") + 1)).alias("_seat")
    ranked = (near.where(F.col(weight) > 0).select(*group, key, weight, "_open", seat)
              .withColumn("_rank", F.row_number().over(all_of.orderBy(
                  (F.col(weight) / (2 * F.col("_seat") + 1)).desc(), key, "_seat"))))
    won = (ranked.where("_rank <= _open").groupBy(*group, key).agg(F.count(F.lit(1)).alias("_won")))
    return (near.join(won, [*group, key], "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .drop("_share", "_margin", "_ideal", "_sure", "_open", "_won"))


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: its number by code point order (null last), size
    and target.  Targets divide ``share`` times all words by weight; what one
    source has above ``most`` times its size goes to the others by weight."""
    one = Window.partitionBy(F.lit(0))
    number = F.row_number().over(one.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", number)
               .withColumn("weight", F.array(*map(F.lit, weights))[F.pmod("source_no", F.lit(len(weights)))])
               .withColumn("cap", most * F.col("source_size")))
    # In the order in which sources reach their caps, the level at which each
    # would stand if all before it were full.
    order = one.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(one) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level)
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))
    return (sources.withColumn("final", F.min(free).over(one)["level"])
            .withColumn("target", F.coalesce(F.least(F.col("final") * F.col("weight"), "cap"), F.col("cap")))
            .select("source", "source_no", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
        block_words: int = 32, shard_words: int = 500_000, most_shards: int = 20_000, seed: int = 17,
        whole: bool = False) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``:
    ``taken`` counts the words that the mix takes from it, repeats included,
    at most ``most`` (2 at most) times its size.

    ``weights`` repeat over the sources in code point order.  A null source is
    a source, the last; null texts have size 0 and nothing is taken from them;
    rows that repeat an id stand for themselves.

    With ``whole`` there are also ``row``, the row itself, and ``times``, its
    words taken rounded to whole documents.  A source with a target, none of
    whose documents would be taken then, gives the one that comes nearest among
    the first of its shards.  Rows without words are taken once."""
    # Rows without an id are told apart by their texts; hashes skip nulls.
    told = ["doc_id", "source", word_count(F.col("text")).alias("size"),
            F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("unnamed")]
    sized = stored(docs.select(*told), "mix-sizes")
    targets = source_targets(sized, weights, share, most)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything)
    sources = stored(
        apportion(targets.withColumn("blocks", F.round(F.sum("target").over(everything) / block_words).cast("long"))
                  .withColumn("all", F.lit(0)), "blocks", "target", "source_no", ["all"])
        .select("source", "source_no", "source_size", "target", F.col("quota").alias("source_blocks"),
                F.greatest(F.ceil(F.col("source_size") / F.greatest(F.lit(shard_words), total / most_shards)),
                           F.lit(1)).alias("shards")), "mix-sources")
    named = sources.withColumnRenamed("source", "of")
    in_shards = lambda rows: (rows.join(named, F.col("source").eqNullSafe(F.col("of")))
                              .withColumn("shard", F.pmod(F.xxhash64("doc_id", "unnamed", F.lit(seed)), "shards"))
                              .withColumn("draw", F.xxhash64("doc_id", "unnamed", F.lit(seed + 1))))
    dealt = in_shards(sized)
    shards = dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("words"), F.first("source_blocks").alias("source_blocks"), F.first("target").alias("wanted"),
                                                       F.min(F.when(F.col("size") > 0, F.struct("draw", "doc_id", "size"))).alias("first"))
    # How much of its first document each shard takes; the source's best counts.
    part = F.when(F.col("first.size") > 0, F.struct((F.col("take") / F.col("first.size")).alias("part"), "shard"))
    best = F.max(part).over(Window.partitionBy("source_no"))
    quotas = stored(apportion(shards, "source_blocks", "words", "shard", ["source_no"])
                    .withColumn("take", F.least(F.col("quota") * block_words, F.floor(most * F.col("words"))))
                    .withColumn("best", best)
                    .select("source_no", "shard", "words", "take", F.coalesce(
                        (F.col("wanted") > 0) & (F.col("best.part") < 0.5) & (F.col("best.shard") == F.col("shard")),
                        F.lit(False)).alias("raised")), "mix-quotas")
    stream = (Window.partitionBy("source_no", "shard").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    end = F.col("end")
    covered = lambda shift: F.greatest(F.least(F.col("size"), F.col("take") - shift - end + F.col("size")), F.lit(0))
    rows = in_shards(docs.select(*told, F.struct(*docs.columns).alias("row"))) if whole else dealt
    taken = (rows.join(quotas, ["source_no", "shard"]).withColumn("end", F.sum("size").over(stream))
             .withColumn("taken", (covered(F.lit(0)) + covered(F.col("words"))).cast("long")))
    found = ["doc_id", "size", "source_size", "target", "taken"]
    if not whole:
        return taken.select(*found)
    first = F.col("raised") & (F.col("end") == F.col("size"))
    times = (F.when(F.col("size") == 0, F.lit(1)).when(first, F.lit(1))
             .otherwise(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int"))
    return taken.select(*found, "row", times.alias("times"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its words are
    taken, rounded to whole documents, so some stand twice and some not at
    all, but no source with a target is left out.  Rows without words stay
    once."""
    return (mix(docs, whole=True, **settings).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*"))
