"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a token target from its weight.  A source smaller than its
target is repeated: whole epochs come first, and the rest is a weighted sample
in which each document draws an exponential key divided by its quality weight
and the smallest keys are taken until their sizes fill the budget.  Documents too long
for the rest of it are passed over.

The prefix sum over keys runs in two levels, so no task sorts a whole source:
sizes are summed over narrow key ranges, and only the range that the budget ends
in is sorted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.staging import staged

#: Ranges of keys in the first level of the prefix sum: parts of a step of the logarithm.
#: The logarithm of an exponential key has a density of at most 1/e, whatever the quality
#: weight, so a range holds about one in 2,800 documents of its source at most.
RANGES_PER_STEP = 1024
#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight from 0.1 to 1 that falls with the share of ASCII digits and symbols."""
    letters = F.length(F.regexp_replace(text, r"[!-@\[-`{-~]+", ""))
    symbols = 1 - letters / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 2 * symbols), F.lit(0.1))


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: int = 3) -> DataFrame:
    """Share the total size among sources by weight.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Weights go
    to sources in code-point order, null last.  No target exceeds
    ``max_epochs`` times its source; the excess goes to the others by weight.
    Adds ``target``.  The level at which all targets add up is found from one
    running sum over the sources, those that reach their limit first coming first.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * float(max_epochs))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    so_far = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = limited.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        (F.sum("limit").over(so_far) - F.col("limit")).alias("full"),
        (F.sum("weight").over(everything) - F.sum("weight").over(so_far) + F.col("weight")).alias("open"),
    ).withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level")))
                  ).over(everything)["level"]
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).select(
        "source", "source_size", "target")


def draw_fitting(left: DataFrame, missing: DataFrame) -> DataFrame:
    """Go through the documents left of each source by key and draw those that fit what is missing.

    Returns ``source``, ``taken`` (``doc_id`` and ``key`` of the drawn) and ``rest``, what is
    missing after them.  What is missing only shrinks, so of each size the first documents
    are drawn, no more than fit together; only those are gathered.  Their number depends on what is
    missing, which is less than the longest document, and not on the size of the source.
    """
    small = left.alias("d").join(missing.alias("m"), F.expr("d.source <=> m.source")).where(
        "size <= missing").select("d.*", "missing")
    so_far = Window.partitionBy("source", "size").orderBy("key_range")
    ranges = (
        small.groupBy("source", "size", "key_range", "missing").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(so_far) - F.col("n")).where("(before + 1) * size <= missing")
    )
    first = small.alias("d").join(
        ranges.alias("r"), F.expr("d.source <=> r.source AND d.size = r.size AND d.key_range = r.key_range"), "left_semi")
    by_key = Window.partitionBy("source", "size").orderBy("key", "doc_id")
    return (
        first.groupBy("source", "missing", "key", "doc_id").agg(F.sum("size").alias("size"))
        .withColumn("place", F.row_number().over(by_key)).where("place * size <= missing")
        .groupBy("source", "missing").agg(F.sort_array(F.collect_list(F.struct("key", "doc_id", "size"))).alias("queue"))
        .withColumn("end", F.expr("""
            aggregate(queue, struct(missing AS rest, slice(queue, 1, 0) AS taken), (had, next) ->
                if(next.size <= had.rest,
                   struct(had.rest - next.size AS rest, concat(had.taken, array(next)) AS taken), had))"""))
        .select("source", "end.taken", "end.rest")
    )


def mix_sources(documents: DataFrame, weights=SOURCE_WEIGHTS, max_epochs: int = 3,
                size=word_count, quality=plain_share, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    ``documents`` has ``doc_id``, ``text`` and ``source``.  Returns a row per
    input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` (0 to ``max_epochs``) and ``taken`` (size times copies).  ``quality`` gives the
    positive weight of a document from its text, or from any other column, such as a
    classifier's score.  Keys
    come from a hash of doc_id and ``seed``, so reruns agree and rows that repeat a doc_id
    are taken alike.  A null source is
    a source of its own; empty and null texts have size 0.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    sized = documents.select(
        "doc_id", "source", size(F.col("text")).alias("size"),
        (-F.log(uniform) / quality(F.col("text"))).alias("key"))
    sized = staged(
        sized.withColumn("key_range", F.floor(F.log("key") * RANGES_PER_STEP)), "source-mix")

    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    nonempty = F.greatest("source_size", F.lit(1))
    sources = sources.withColumn("epochs", F.floor(F.col("target") / nonempty)).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    running = Window.partitionBy("source").orderBy("key_range")
    summed = ranges.withColumn("upto", F.sum("range_size").over(running))
    # One row per source: staged, its size is known and the documents meet it where they are.
    plan = staged(
        sources.alias("s").join(summed.alias("r"), F.expr("s.source <=> r.source AND upto > budget"), "left")
        .groupBy("s.source", "source_size", "target", "epochs", "budget")
        .agg(F.min(F.struct("key_range", (F.col("upto") - F.col("range_size")).alias("before"))).alias("end")),
        "source-plan")
    planned = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.*", "source_size", "target", "epochs", "budget",
        F.col("end.key_range").alias("end_range"), F.col("end.before").alias("before"))

    whole = planned.where("end_range IS NULL OR key_range <> end_range").withColumn(
        "drawn", F.expr("end_range IS NULL OR key_range < end_range") & (F.col("budget") > 0))
    order = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = planned.where("key_range = end_range").withColumn(
        "drawn", F.col("before") + F.sum("size").over(order) <= F.col("budget"))
    drawn = staged(whole.unionByName(last), "source-mix-draw")

    missing = staged(drawn.groupBy("source").agg(
        (F.first("budget") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("missing")),
        "source-missing")
    left = drawn.where("NOT drawn AND size > 0").select("source", "doc_id", "size", "key", "key_range")
    fitting = staged(draw_fitting(left, missing), "source-fitting")

    # What is still missing then is filled by the one document left that comes closest to it.
    rest = missing.alias("m").join(fitting.alias("f"), F.expr("m.source <=> f.source"), "left").select(
        "m.source", F.coalesce("rest", "missing").alias("missing"))
    more = fitting.select("source", F.explode("taken").alias("last")).select("source", "last.*")
    same = F.expr("d.source <=> t.source AND d.doc_id <=> t.doc_id AND d.key = t.key")
    off = F.abs(F.col("size") - F.col("missing"))
    closing = (
        left.alias("d").join(more.alias("t"), same, "left_anti")
        .join(rest.alias("m"), F.expr("d.source <=> m.source"))
        .where(off < F.col("missing")).groupBy("d.source")
        .agg(F.min(F.struct(off.alias("off"), "key", "doc_id")).alias("last"))
        .select("source", "last.doc_id", "last.key")
    )
    added = staged(more.select("source", "doc_id", "key").unionByName(closing), "source-closing")
    return (
        drawn.alias("d").join(added.withColumn("added", F.lit(True)).alias("t"), same, "left")
        .select("d.doc_id", "d.source", "size", "source_size", "target",
                (F.col("epochs") + F.expr("drawn OR coalesce(added, false)").cast("long")).alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(spark, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken")
