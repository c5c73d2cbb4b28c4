"""URL filter: host and path rules, and a character language model for what they leave open.

URLs that a rule accepts or rejects train two Markov models over characters, one for
each side.  A character's probability comes from its longest context of up to two
characters, interpolated with the shorter ones in proportion to how often the context
was seen (Witten-Bell).  A URL's score is the mean log-likelihood ratio of its
characters.  The threshold is calibrated on ruled URLs held out of the training: it
separates the two sides' mean scores at equal distance in their own spreads.

All steps are DataFrame functions.  Characters form 40 classes, so the table of all
log ratios has 64,000 cells whatever the input, and scoring needs no join.

NULL URLs and URLs without "://" have an empty host and path and are judged by the
model alone; an empty URL scores 0.  Without ruled URLs of both sides every open URL is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.staging import stored

#: (verdict, host and its subdomains, start of the path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Characters with a class of their own, from 1; all others share class 0.  Class 39 stands before the first character.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789/."
CLASSES = 40
START = 39


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL."""
    found = F.instr(url, "://")
    rest = F.when(found > 0, F.substring(url, found + 3, F.length(url)))
    lower = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    out = None
    for verdict, domain, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        told = F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
        out = F.when(fits, told) if out is None else out.when(fits, told)
    return out if out is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def grams(url: Column) -> Column:
    """For each character the number of its class after the classes of the two before it."""
    classes = F.transform(F.array_remove(F.split(F.lower(F.coalesce(url, F.lit(""))), ""), ""), lambda c: F.instr(F.lit(ALPHABET), c))
    # The one-element array binds the classes, so that they are found once and not again for each character.
    return F.transform(F.array(classes), lambda known: F.transform(known, lambda c, i: (
        F.coalesce(F.get(known, i - 2), F.lit(START)) * CLASSES + F.coalesce(F.get(known, i - 1), F.lit(START))) * CLASSES + c))[0]


def log_ratios(ruled: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: log-probability of its last character among accepted URLs less that among rejected ones.

    The grid of all grams has 64,000 rows at any input size, so one task holds it and sums it by every context.
    """
    seen = ruled.select(F.explode("grams").alias("gram"), "allowed").groupBy("gram").agg(
        F.sum(F.col("allowed").cast("double")).alias("allow"), F.sum((~F.col("allowed")).cast("double")).alias("block"))
    grid = ruled.sparkSession.range(CLASSES**3).select(F.col("id").cast("int").alias("gram")).join(seen, "gram", "left").fillna(0.0).coalesce(1)
    grid = grid.withColumns({"last": F.col("gram") % CLASSES, "middle": F.floor(F.col("gram") / CLASSES) % CLASSES, "first": F.floor(F.col("gram") / CLASSES**2)})
    for side in ("allow", "block"):
        below = F.lit(1.0 / CLASSES)
        for context in ([], ["middle"], ["first", "middle"]):
            # Each pair of a shorter context and a character stands in the grid once for each longer context.
            times = CLASSES ** (2 - len(context))
            grid = grid.withColumn("n", F.sum(side).over(Window.partitionBy(*context, "last")))
            around = Window.partitionBy(*context)
            grid = grid.withColumns({"total": F.sum(side).over(around), "kinds": F.sum((F.col("n") > 0).cast("double")).over(around) / times})
            grid = grid.withColumn(f"{side}_{len(context)}", (F.col("n") + (F.col("kinds") + 1) * below) / (F.col("total") + F.col("kinds") + 1))
            below = F.col(f"{side}_{len(context)}")
    return grid.select("gram", F.log(F.col("allow_2") / F.col("block_2")).alias("ratio"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page."""
    url = F.col("url").cast("string")
    host, path = split_url(url)
    rows = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("ruled", rule_of(F.col("host"), F.col("path"), rules)).withColumn("grams", grams(F.col("url")))
    ruled = rows.filter("ruled is not null").select("url", "grams", (F.col("ruled.verdict") == "allow").alias("allowed"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    table = stored(log_ratios(ruled.filter(~held_out)), "grams")
    ratios = table.agg(F.transform(F.array_sort(F.collect_list(F.struct("gram", "ratio"))), lambda x: x.ratio)).scalar()
    total = F.aggregate("grams", F.lit(0.0), lambda so_far, gram: so_far + F.get(F.col("ratios"), gram))
    score = total / F.greatest(F.size("grams"), F.lit(1))
    sides = {r.allowed: r for r in ruled.filter(held_out).withColumn("ratios", ratios).withColumn("score", score).groupBy("allowed").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    threshold = float("-inf")
    if len(sides) == 2:
        low, high = sides[False], sides[True]
        weight = (low.spread + 1e-9) / (low.spread + high.spread + 2e-9)
        threshold = low.mean + weight * (high.mean - low.mean)
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return rows.withColumn("ratios", ratios).withColumn("score", score).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", judged).alias("verdict"), "score")
