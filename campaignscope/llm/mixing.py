"""Mixing document sources to target shares by entropy balancing."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignscope.llm.storage import Workspace, read_documents

WEIGHTS = (5, 2, 1)            # shares of the sources in order of name, repeating
MOST_REPEATS = 3               # no document is taken more often than this
STEPS = 60
TOLERANCE = 1e-9
BINS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Size and target of each source, from columns source and size.

    Targets share the total size by weight. A target stops at ``MOST_REPEATS`` times its source's
    size, and what is over goes to the others by weight. With sources in order of how soon they
    reach that limit, the level at which the others stay is the largest of the running levels.
    One row per source passes through single-task windows.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    full = MOST_REPEATS * F.col("source_size")
    by_limit = Window.orderBy(full / F.col("weight"), "number")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sources.select("*", place.cast("long").alias("number"), weight.alias("weight")).withColumn("level", level)
        .withColumn("target", F.least(full.cast("double"), F.col("weight") * F.max("level").over(everything)))
        .select("number", "source", "source_size", "target")
    )


def _rate() -> Column:
    return F.least(F.lit(float(MOST_REPEATS)), F.pow(F.col("size") + F.lit(1.0), F.col("dual")))


def _solve(profile: pa.Table) -> pa.Table:
    """The dual variable of one source, by Newton steps from the number ``n`` of its documents of each size.

    A step that leaves the interval known to hold the solution is replaced by its middle.
    """
    sizes, target = np.asarray(profile["size"]).astype(float), profile["target"][0].as_py()
    all_words, logarithms = np.asarray(profile["n"]) * sizes, np.log1p(sizes)
    dual, low, high = 0.0, -40.0, math.log(MOST_REPEATS, 2)  # the highest takes even one-word documents as often as allowed
    for _ in range(STEPS):
        rates = np.minimum(MOST_REPEATS, (sizes + 1) ** dual)
        words = all_words * rates
        over, slope = words.sum() - target, (words * logarithms)[rates < MOST_REPEATS].sum()
        if abs(over) < TOLERANCE * target:
            break
        low, high = (dual, high) if over < 0 else (low, dual)
        step = dual - over / slope if slope else low
        dual = step if low < step < high else (low + high) / 2
    # Sums of doubles may differ in their last digits between runs; rounded duals don't.
    return pa.table({"number": profile["number"][:1], "dual": [round(float(dual), 7)]})


def _last_whole_bin(sized: DataFrame, need: DataFrame, column: str, alias: str) -> DataFrame:
    """For each source, the first bin that can't be taken whole, and what is still needed before it."""
    bins = sized.groupBy("number", column).agg(F.sum("size").alias("size")).join(need, "number")
    running = F.sum("size").over(Window.partitionBy("number").orderBy(column))
    return bins.withColumn("left", F.col("need") - running + F.col("size")).where(F.col("left") < F.col("size")).groupBy("number").agg(
        F.min(column).alias(alias), F.max_by("left", -F.col(column)).alias("need")
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """Decide how often to take each document so that every source reaches its target size.

    Among all document rates that give each source its target number of words, the method takes
    those closest to 1 in relative entropy, where a document counts by its words over their
    logarithm. The solution is a tilt of the form (words + 1) ** dual, limited to
    ``MOST_REPEATS``, with one dual variable per source. Rates are rounded to whole copies: the
    fraction is given to documents in order of a hash of their id until the source's target is
    met, so totals miss it by about one document.

    Input columns: doc_id, text, source; a null source is a source of its own, the last. Returns
    doc_id, size (words), source_size, target, copies and taken (copies times size), one row per
    input row. A null or empty text has size 0 and is taken once, at no cost.
    """
    work = Workspace(documents.sparkSession, "mixing")
    sizes = work.keep(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = work.keep(source_targets(sizes))
    numbered = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select("doc_id", "number", "size", "source_size", "target")
    # A source of n words has less than the square root of 2 n different sizes, so its counts fit in a task.
    profile = numbered.where("size > 0").groupBy("number", "size").agg(F.count("*").alias("n"), F.first("target").alias("target"))
    duals = work.keep(profile.groupBy("number").applyInArrow(_solve, "number long, dual double"))

    part = F.col("rate") - F.floor("rate")
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    rated = numbered.join(duals, "number", "left").withColumn("rate", F.when(F.col("size") > 0, F.coalesce(_rate(), F.lit(0.0))).otherwise(1.0))
    # 0 to 1, a half where the fraction would be met by chance alone; documents without a fraction come last.
    rated = rated.withColumn("place", F.when(part > 0, chance / (chance + part)).otherwise(1.0) * BINS)
    rated = rated.withColumn("bin", F.floor("place")).withColumn("fine_bin", F.floor((F.col("place") - F.col("bin")) * BINS))
    open_ = rated.where((F.col("bin") < BINS) & (F.col("size") > 0))
    need = rated.groupBy("number").agg((F.max("target") - F.sum(F.floor("rate") * F.col("size"))).alias("need"))
    coarse = work.keep(_last_whole_bin(open_, need, "bin", "edge"))
    inside = open_.join(coarse.select("number", F.col("edge").alias("bin")), ["number", "bin"], "left_semi")
    fine = work.keep(_last_whole_bin(inside, coarse.select("number", "need"), "fine_bin", "fine_edge").drop("need"))
    edge = F.coalesce("edge", F.lit(BINS))
    extra = (F.col("bin") < edge) | ((F.col("bin") == edge) & (F.col("fine_bin") < F.coalesce("fine_edge", F.lit(BINS))))
    copies = F.floor("rate") + F.when((F.col("bin") < BINS) & (F.col("size") > 0) & extra, 1).otherwise(0)
    return rated.join(coarse.drop("need"), "number", "left").join(fine, "number", "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of the folder goes into the mix of its sources."""
    return mix_sources(read_documents(spark, folder, "doc_id", "text", "source"))
