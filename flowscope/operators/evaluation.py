"""Classifier evaluation over scored rows (target, prediction 0/1, class-1 score).

Every metric derives from one aggregation (the confusion matrix) or, for the ROC
area, from one aggregation per distinct score plus a blocked prefix sum, so the
scored table is never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.operators.ordering import running_before


def confusion_matrix(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row: tn, fp, fn, tp; empty cells are 0."""
    t, p = F.col(target), F.col(prediction)
    return scored.agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the denominator is 0 (an undefined precision, recall or F1)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio(F.lit(2.0) * p * r, p + r)


def class_scores(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall and F1 columns added to a confusion-matrix row."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return (cm.withColumn("p1", _ratio(tp, tp + fp)).withColumn("r1", _ratio(tp, tp + fn))
            .withColumn("p0", _ratio(tn, tn + fn)).withColumn("r0", _ratio(tn, tn + fp))
            .withColumn("f1_1", _f1(F.col("p1"), F.col("r1"))).withColumn("f1_0", _f1(F.col("p0"), F.col("r0")))
            .withColumn("n0", tn + fp).withColumn("n1", fn + tp).withColumn("n", tn + fp + fn + tp))


def accuracy_f1(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """n_test, accuracy, support-weighted F1 and attack-class F1."""
    s = class_scores(confusion_matrix(scored, target, prediction))
    weighted = _ratio(F.col("f1_0") * F.col("n0") + F.col("f1_1") * F.col("n1"), F.col("n"))
    return s.select(F.col("n").alias("n_test"), _ratio(F.col("tn") + F.col("tp"), F.col("n")).alias("accuracy"),
                    weighted.alias("weighted_f1"), F.col("f1_1").alias("attack_f1"))


def classification_report(scored: DataFrame, target: str = "target", prediction: str = "prediction",
                          names: tuple[str, str] = ("Benign", "Attack")) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    s = class_scores(confusion_matrix(scored, target, prediction))

    def w(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("n0") + F.col(b) * F.col("n1"), F.col("n"))

    def row(label: str, p: Column, r: Column, f1: Column, n: Column) -> Column:
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        n.cast("long").alias("support"))

    c = F.col
    rows = F.array(
        row(names[0], c("p0"), c("r0"), c("f1_0"), c("n0")),
        row(names[1], c("p1"), c("r1"), c("f1_1"), c("n1")),
        row("macro avg", (c("p0") + c("p1")) / 2, (c("r0") + c("r1")) / 2, (c("f1_0") + c("f1_1")) / 2, c("n")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f1_0", "f1_1"), c("n")),
    )
    return s.select(F.explode(rows).alias("r")).select("r.*")


def label_report(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label of ``labels``: support, predicted, correct, precision, recall and F1 over rows with ``label`` and ``predicted``."""
    pairs = scored.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    sides = F.array(F.struct(F.col("label"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted")),
                    F.struct(F.col("predicted").alias("label"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted")))
    hit = F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)
    # Each correct pair appears on both sides; its first side counts it.
    long = pairs.select(F.posexplode(sides).alias("side", "s"), hit.alias("hit")).select("s.*", F.when(F.col("side") == 0, F.col("hit")).otherwise(0).alias("correct"))
    counts = long.groupBy("label").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")])
    full = labels.join(counts, "label", "left").select("label", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("support", "predicted", "correct")])
    full = full.withColumn("precision", _ratio(F.col("correct"), F.col("predicted"))).withColumn("recall", _ratio(F.col("correct"), F.col("support")))
    return full.withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def error_rates(scored: DataFrame, target: str = "target", prediction: str = "prediction") -> DataFrame:
    """False positive rate fp/(fp+tn) and false negative rate fn/(fn+tp); NULL when undefined."""
    cm = confusion_matrix(scored, target, prediction)
    return cm.select(
        F.try_divide(F.col("fp").cast("double"), (F.col("fp") + F.col("tn")).cast("double")).alias("fpr"),
        F.try_divide(F.col("fn").cast("double"), (F.col("fn") + F.col("tp")).cast("double")).alias("fnr"))


def roc_auc(scored: DataFrame, score: str = "attack_probability", target: str = "target",
            blocks: int = 1024) -> DataFrame:
    """Exact ROC area: the share of (positive, negative) pairs ranked correctly, ties counting half.

    Rows are reduced to one per distinct score with its positive and negative
    counts; negatives below each score come from a prefix sum computed in score
    blocks, so no task sees more than one block.  NULL when a class is empty.
    """
    t = F.col(target)
    g = scored.groupBy(F.col(score).alias("_s")).agg(F.count_if(t == 1).alias("_pos"),
                                                     F.count_if(t == 0).alias("_neg"))
    block = F.least(F.greatest(F.floor(F.col("_s") * F.lit(blocks)), F.lit(0)), F.lit(blocks))
    g = running_before(g, [], block, "_s", "_neg", "_below", how="sum")
    pairs = F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * F.lit(0.5)))
    return g.agg(F.sum("_pos").cast("long").alias("n_pos"), F.sum("_neg").cast("long").alias("n_neg"),
                 pairs.alias("_pairs")).select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"))
