"""Evaluation metrics: recall among the riskiest rows, life stages and score histograms.

Recall at k: of n rows, k = max(1, floor(n * k_frac)) rows with the highest scores are
flagged, ties broken by device_id, timestamp, reading_id and label ascending, exactly k
rows even when scores tie at the cut. recall = flagged anomalies / all anomalies, 0.0
when there is none.

To find the k highest rows, each group's scores are first summed up in a small sketch, which gives
two scores that the k-th row lies between, and rows are counted by these. Only those in between
are ranked, by :func:`exact_positions`, so neither a large holdout nor a hot group is sorted as a
whole or ranked inside a single task. If many rows tie at the cut, they are ranked too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearwatch.operators.ordering import exact_positions
from wearwatch.session import scratch_path

TIE_BREAK = ("device_id", "timestamp", "reading_id", "label")
STAGES = ("early", "mid", "late")
HISTOGRAM_BINS = 40


def score_order(score_col: str = "score", tie_cols=TIE_BREAK) -> list[Column]:
    """Score descending, then the tie-break columns ascending."""
    return [F.col(score_col).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_cols]


def rank_by_score(scored: DataFrame, score_col: str = "score", group_cols=None,
                  tie_cols=TIE_BREAK, rank_col: str = "rank", size_col: str = "_n") -> DataFrame:
    """Exact 1-based rank by score inside each group, with the group's size."""
    return exact_positions(scored, score_order(score_col, tie_cols), list(group_cols or []),
                           rank_col, size_col)


def k_for(n: Column, k_frac: float) -> Column:
    """k = max(1, floor(n * k_frac))."""
    return F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(k_frac))).cast("long")


def safe_recall(caught: Column, total: Column) -> Column:
    return F.when(total > 0, caught.cast("double") / total.cast("double")).otherwise(F.lit(0.0))


#: Steps that the sketch of a group's scores tells apart; more give fewer rows to rank.
SKETCH_STEPS = 10_000


def around_cut(scored: DataFrame, score_col: str, k_frac: float, groups: list[str]) -> DataFrame:
    """Rows with the k of their group and what is known of their rank, from two narrow scans.

    Adds _n and _k, _above (rows of the group that surely come before the others) and _side: 1 for
    these rows, 0 for those that have to be ranked, -1 for those surely after the k-th. ``scored``
    is read several times, so it should be stored.
    """
    score = F.coalesce(F.col(score_col).cast("double"), F.lit(float("-inf")))
    share = [min(1.0, max(0.0, 1 - k_frac + step / SKETCH_STEPS)) for step in (-3, 3)]
    sketch = scored.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"),
                                         F.percentile_approx(score, share, SKETCH_STEPS).alias("_cut"))
    sketch = sketch.withColumn("_k", k_for(F.col("_n"), k_frac))

    def joined(small: DataFrame) -> DataFrame:
        if not groups:
            row = small.first()
            return scored.withColumns({c: F.lit(row and row[c]).cast(small.schema[c].dataType) for c in small.columns})
        renamed = small.withColumnsRenamed({g: f"_of_{g}" for g in groups})
        return scored.join(renamed, [scored[g].eqNullSafe(renamed[f"_of_{g}"]) for g in groups]).drop(
            *(f"_of_{g}" for g in groups))

    before, upto = F.count_if(score > F.col("_cut")[1]), F.count_if(score >= F.col("_cut")[0])
    counted = joined(sketch).groupBy(*groups, "_n", "_k", "_cut").agg(before.alias("_above"), upto.alias("_upto"))
    # Should the sketch miss the k-th row, the whole group is ranked.
    found = (F.col("_above") < F.col("_k")) & (F.col("_k") <= F.col("_upto"))
    cuts = counted.select(*groups, "_n", "_k", F.when(found, F.col("_above")).otherwise(F.lit(0)).alias("_above"),
                          F.when(found, F.col("_cut")[0]).alias("_low"), F.when(found, F.col("_cut")[1]).alias("_high"))
    return joined(cuts).withColumn("_side", F.when(score > F.col("_high"), 1).when(score < F.col("_low"), -1)
                                   .otherwise(0)).drop("_low", "_high")


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder."""
    path = scratch_path(rows.sparkSession, "scored")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def recall_at_k(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                k_frac: float = 0.10, group_cols=None, tie_cols=TIE_BREAK,
                recall_col: str = "recall") -> DataFrame:
    """rows, k, anomalies, caught and recall, per group (one row overall without groups)."""
    groups = list(group_cols or [])
    needed = list(dict.fromkeys(groups + [score_col, label_col] + list(tie_cols)))
    sided = around_cut(_stored(scored.select(*needed)), score_col, k_frac, groups)
    edge = exact_positions(sided.where("_side = 0").select(*needed, "_k", "_above"),
                           score_order(score_col, tie_cols), groups, "_rank")
    parts = sided.where("_side != 0").select(*groups, label_col, "_k", (F.col("_side") == 1).alias("_flagged")).unionByName(
        edge.select(*groups, label_col, "_k", (F.col("_rank") <= F.col("_k") - F.col("_above")).alias("_flagged")))
    out = parts.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.max("_k"), F.lit(1)).cast("long").alias("k"),
        F.coalesce(F.sum(label_col), F.lit(0)).cast("long").alias("anomalies"),
        F.coalesce(F.sum(F.when(F.col("_flagged"), F.col(label_col))), F.lit(0)).cast("long").alias("caught"))
    return out.select(*groups, "rows", "k", "anomalies", "caught",
                      safe_recall(F.col("caught"), F.col("anomalies")).alias(recall_col))


def recall_by_channel(scored: DataFrame, channel_col: str = "channel", score_col: str = "score",
                      label_col: str = "label", k_frac: float = 0.10, tie_cols=TIE_BREAK
                      ) -> DataFrame:
    """What each sensor channel adds to the riskiest rows, ranked together and alone.

    Per channel: rows, anomalies, flagged and caught among the top k of all channels ranked
    together, recall_at_10pct = caught / anomalies, and recall_alone, the recall when only
    the channel's own rows are ranked.
    """
    ranked = rank_by_score(scored, score_col, None, tie_cols)
    flagged = F.col("rank") <= k_for(F.col("_n"), k_frac)
    together = ranked.groupBy(channel_col).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label_col).cast("long").alias("anomalies"),
        F.count_if(flagged).alias("flagged"),
        F.coalesce(F.sum(F.when(flagged, F.col(label_col))), F.lit(0)).cast("long").alias("caught"))
    alone = recall_at_k(scored, score_col, label_col, k_frac, [channel_col], tie_cols,
                        recall_col="recall_alone").select(
        F.col(channel_col).alias("_channel"), "recall_alone")
    return together.join(alone, F.col(channel_col).eqNullSafe(F.col("_channel"))).select(
        channel_col, "rows", "anomalies", "flagged", "caught",
        safe_recall(F.col("caught"), F.col("anomalies")).alias("recall_at_10pct"), "recall_alone")


def top_fraction(scored: DataFrame, score_col: str = "score", k_frac: float = 0.10,
                 tie_cols=TIE_BREAK) -> DataFrame:
    """The k highest-scoring rows with their rank; exactly k rows."""
    sided = around_cut(_stored(scored), score_col, k_frac, []).where("_side >= 0").drop("_n", "_above", "_side")
    ranked = exact_positions(sided, score_order(score_col, tie_cols), None, "rank")
    return ranked.where(F.col("rank") <= F.col("_k")).drop("_k")


def stage_of(position: Column, n: Column) -> Column:
    """early if 3i <= n-1, mid if 3i <= 2(n-1), else late, for zero-based i = position-1."""
    i3 = (position - 1) * 3
    return (F.when(i3 <= n - 1, F.lit("early"))
            .when(i3 <= (n - 1) * 2, F.lit("mid"))
            .otherwise(F.lit("late")))


def life_stages(df: DataFrame, order: list[Column], group_cols=None,
                position_col: str = "position") -> DataFrame:
    """Add position (1-based, in ``order`` inside each group) and stage."""
    pos = exact_positions(df, order, list(group_cols or []), position_col, "_n")
    return pos.withColumn("stage", stage_of(F.col(position_col), F.col("_n"))).drop("_n")


def stages_only(df: DataFrame, order_cols, group_cols=None) -> DataFrame:
    """Add the life stage of every row, by its place in ascending ``order_cols`` order."""
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    return life_stages(df, order, group_cols).drop("position")


def complete_stages(report: DataFrame, keys: DataFrame, fill: dict) -> DataFrame:
    """One row for each key and each of the three stages; missing stages get ``fill``.

    ``keys`` holds the distinct group keys (possibly no columns, meaning one group).
    """
    names = F.explode(F.array(*[F.lit(s) for s in STAGES])).alias("stage")
    frame = keys.select(*keys.columns, names)
    join_cols = list(keys.columns) + ["stage"]
    return frame.join(report, join_cols, "left").fillna(fill)


def recall_by_life_stage(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                         k_frac: float = 0.10, group_cols=None,
                         stage_order=("timestamp", "device_id", "reading_id", "label"),
                         tie_cols=TIE_BREAK) -> DataFrame:
    """rows, anomalies and recall at k for the early, mid and late thirds.

    Stages are thirds of the rows in ``stage_order`` (inside each group when given); each
    third is then ranked by score on its own, with its own n and k.
    """
    groups = list(group_cols or [])
    staged = stages_only(scored, list(stage_order), groups)
    per_stage = recall_at_k(staged, score_col, label_col, k_frac, groups + ["stage"], tie_cols,
                            recall_col="recall_at_10pct")
    per_stage = per_stage.select(*groups, "stage", "rows", "anomalies", "recall_at_10pct")
    if groups:
        keys = scored.select(*groups).distinct()
    else:
        keys = scored.sparkSession.range(1).select()
    full = complete_stages(per_stage, keys, {"rows": 0, "anomalies": 0, "recall_at_10pct": 0.0})
    order = F.when(F.col("stage") == "early", 0).when(F.col("stage") == "mid", 1).otherwise(2)
    return full.select(*groups, "stage", "rows", "anomalies", "recall_at_10pct") \
        .orderBy(*groups, order)


def score_histogram(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Per class: ``bins`` equal-width bins over that class's own [min, max].

    A constant class is widened to [lo - 0.5, hi + 0.5]. Bin b covers
    [lo + (b-1)w, lo + bw); the last bin also holds the maximum. Every bin is reported,
    empty ones with 0 rows. The per-class range is one row per class, so it is broadcast.
    """
    ranges = scored.groupBy(label_col).agg(F.min(score_col).alias("_lo0"),
                                           F.max(score_col).alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    ranges = ranges.select(
        label_col,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def lower(b: Column) -> Column:
        return F.col("_lo") + (b - 1) * F.col("_w")

    def upper(b: Column) -> Column:
        return F.col("_lo") + b * F.col("_w")

    guess = F.least(F.lit(bins), F.greatest(
        F.lit(1), F.floor((F.col(score_col) - F.col("_lo")) / F.col("_w")).cast("int") + 1))
    rows = scored.select(label_col, score_col).join(F.broadcast(ranges), label_col)
    rows = rows.withColumn("_b", guess)
    # Settle rows that floating-point division put one bin off the edges as reported.
    rows = rows.withColumn("_b", F.when((F.col(score_col) < lower(F.col("_b"))) & (F.col("_b") > 1),
                                        F.col("_b") - 1)
                           .when((F.col(score_col) >= upper(F.col("_b"))) & (F.col("_b") < bins),
                                 F.col("_b") + 1)
                           .otherwise(F.col("_b")))
    counts = rows.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("rows"))
    all_bins = ranges.select(label_col, "_lo", "_w",
                             F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("_b"))
    out = all_bins.join(counts, [label_col, "_b"], "left")
    return out.select(
        F.col(label_col).cast("int").alias("label"), F.col("_b").alias("bin"),
        lower(F.col("_b")).alias("lower"), upper(F.col("_b")).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def approx_cutoff(scored: DataFrame, score_col: str = "score", k_frac: float = 0.10,
                  relative_error: float = 0.001) -> DataFrame:
    """One row: n and a score whose descending rank is within ``relative_error`` * n of k.

    Uses Spark's approximate percentile sketch, which merges per-partition summaries, so no
    sort of the whole table is needed.
    """
    accuracy = max(1, int(round(1.0 / relative_error)) * 10)
    q = F.lit(1.0 - k_frac)
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.percentile_approx(F.col(score_col), q, accuracy).alias("cutoff"))


def approx_recall_at_k(scored: DataFrame, score_col: str = "score", label_col: str = "label",
                       k_frac: float = 0.10, relative_error: float = 0.001) -> DataFrame:
    """rows, anomalies, cutoff, flagged, caught, recall using an approximate cut-off."""
    cutoff = approx_cutoff(scored, score_col, k_frac, relative_error).first().cutoff
    flagged = F.col(score_col) >= F.lit(cutoff)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(label_col), F.lit(0)).cast("long").alias("anomalies"),
        F.count(F.when(flagged, 1)).alias("flagged"),
        F.coalesce(F.sum(F.when(flagged, F.col(label_col))), F.lit(0)).cast("long").alias("caught"))
    return agg.select("rows", "anomalies", F.lit(cutoff).cast("double").alias("cutoff"),
                      "flagged", "caught",
                      safe_recall(F.col("caught"), F.col("anomalies")).alias("recall"))


def approx_top_fraction(scored: DataFrame, score_col: str = "score", k_frac: float = 0.10,
                        relative_error: float = 0.001) -> DataFrame:
    """Rows whose score reaches an approximate (1 - k_frac) quantile cut-off."""
    cutoff = approx_cutoff(scored, score_col, k_frac, relative_error).first().cutoff
    return scored.where(F.col(score_col) >= F.lit(cutoff))
