"""Documents with unusual text statistics, by minimum-covariance-determinant estimates.

Fixed rules fail texts that are very short or repeat themselves. The others are
described by a vector of transformed statistics and compared with documents of the
same language and source. The estimate of a group's mean and covariance uses only the
three quarters of its documents nearest to it: it starts from medians and quartile
ranges and repeats "measure distances, keep the nearest, estimate again" (the
concentration steps of the MCD estimator). A document far from the estimate, by
Mahalanobis distance, is rejected.

Everything is expressed in DataFrame functions. Groups are aggregated, never
gathered, so a source with a third of all documents is no burden.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
NEAREST = 0.75
STEPS = 3
LEAST_GROUP = 100
#: Tables of more groups than this are joined by a shuffle.
MOST_BROADCAST = 100_000
#: Statistics and the variation allowed for in each besides a group's own.
SPREADS = {"word_length": 0.08, "symbol_share": 0.05, "dup_line_share": 0.15, "repeat_share": 0.15}
AXES = range(len(SPREADS))
#: Median and upper 0.005 % point of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN, CHI2_FAR = 3.357, 24.5


def _has_word(line: Column) -> Column:
    return F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add word and repetition counts of ``text`` to the rows' ``doc_id``, ``lang`` and ``source``.

    Words are runs of characters other than ASCII white space; a null text has none.
    ``n_repeat_words`` counts the words inside windows of eight words that occur twice
    or more in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (docs.select("doc_id", "lang", "source", text.alias("text"))
            .withColumn("words", F.array_remove(F.split("text", SPACE), ""))
            .withColumn("lines", F.filter(F.split("text", "\n"), _has_word)))
    rows = rows.select(
        "doc_id", "lang", "source", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long")
        .alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    rows = rows.withColumn("windows", F.when(
        F.col("n_words") > WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("words", i, WINDOW)))))
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeated, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    neighbours = F.zip_with(
        F.slice("sorted", 1, F.size("sorted") - 1), F.slice("sorted", 2, F.size("sorted") - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(
            F.array().cast("array<int>")))
    rows = rows.withColumn("places", F.sort_array(F.array_distinct(F.flatten(neighbours))))
    steps = F.zip_with(F.slice("places", 1, F.size("places") - 1),
                       F.slice("places", 2, F.size("places") - 1),
                       lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(WINDOW).cast("long"), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop(
        "words", "windows", "sorted", "places")


def _vectors(statistics: DataFrame) -> DataFrame:
    """The transformed statistics x0..x3 of each row, and the group it is compared with.

    ``groups`` lists all groups whose estimate the row belongs to: its source in its language,
    its language, and all rows. ``group`` is the first of them with enough documents, so a
    document of a small source is judged by its whole language, not by its own few neighbours.
    """
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = [F.log(letters / words), F.sqrt(F.col("n_symbols") / letters),
              F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / words]
    rows = statistics.withColumns({
        "_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
        **{f"x{i}": v.cast("double") for i, v in enumerate(values)}})
    usable = rows.where("not base_failed")
    by_source = usable.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_same_source"))
    by_lang = by_source.groupBy("_lang").agg(F.sum("_same_source").alias("_same_lang"))
    fine = F.concat_ws("\x01", "_lang", "_source")
    return (rows.join(F.broadcast(by_source) if _few(by_source) else by_source, ["_lang", "_source"], "left")
            .join(F.broadcast(by_lang) if _few(by_lang) else by_lang, "_lang", "left")
            .withColumn("group", F.when(F.col("_same_source") >= LEAST_GROUP, fine)
                        .when(F.col("_same_lang") >= LEAST_GROUP, F.concat(F.lit("\x02"), "_lang")).otherwise(""))
            .withColumn("groups", F.array(fine, F.concat(F.lit("\x02"), "_lang"), F.lit(""))))


def _few(rows: DataFrame) -> bool:
    """Whether a table of groups is small enough to be sent to every task."""
    return rows.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST


def _distance(estimates: DataFrame, rows: DataFrame, to_rows: Callable) -> DataFrame:
    """Add the squared Mahalanobis distance from the group's estimate.

    The covariance is factorised by Cholesky's method on the small table of estimates.
    """
    factor: dict[tuple[int, int], str] = {}
    for i in AXES:
        for j in range(i + 1):
            rest = reduce(lambda total, k: total - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j),
                          F.col(f"c{j}{i}"))
            factor[i, j] = f"l{i}{j}"
            estimates = estimates.withColumn(
                f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    joined = rows.join(to_rows(estimates.select("group", *(f"m{i}" for i in AXES), *factor.values())),
                       "group", "left")
    for i in AXES:
        rest = reduce(lambda total, j: total - F.col(f"l{i}{j}") * F.col(f"y{j}"), range(i),
                      F.col(f"x{i}") - F.col(f"m{i}"))
        joined = joined.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    distance = reduce(add, (F.col(f"y{i}") * F.col(f"y{i}") for i in AXES))
    return joined.withColumn("distance", distance).select(*rows.columns, "distance")


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Medians and squared quartile ranges, as an estimate without correlations."""
    quartiles = rows.groupBy("group").agg(*(
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in AXES))
    return quartiles.select("group", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in AXES), *(
        (F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + spread ** 2 if i == j
         else F.lit(0.0)).alias(f"c{j}{i}")
        for i, spread in enumerate(SPREADS.values()) for j in range(i + 1)))


def _next_estimate(rows: DataFrame, estimates: DataFrame, to_rows: Callable) -> DataFrame:
    """Means and covariances of the rows nearest to the estimate (one concentration step)."""
    near = _distance(estimates, rows, to_rows)
    limits = near.groupBy("group").agg(F.percentile_approx("distance", NEAREST, 1000).alias("limit"))
    return near.join(to_rows(limits), "group").where("distance <= limit").groupBy("group").agg(
        *(F.avg(f"x{i}").alias(f"m{i}") for i in AXES),
        *((F.covar_pop(f"x{j}", f"x{i}") + (spread ** 2 if i == j else 0.0)).alias(f"c{j}{i}")
          for i, spread in enumerate(SPREADS.values()) for j in range(i + 1)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Statistics of every row and whether its text is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. ``base_failed`` marks texts with fewer than 20 words or more than 30 %
    repeated words; they are not kept. Of the others, those with a ``distance`` beyond
    the far end of a chi-squared distribution are not kept. A null language or source
    is a group like any other, and every row is judged by itself, so repeated rows get
    equal verdicts.
    """
    checkpoint_root(docs.sparkSession)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = _vectors(text_statistics(docs).withColumn("base_failed", failed).checkpoint()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "group", "groups", *(f"x{i}" for i in AXES)).checkpoint()
    judged_by = rows.select("group").distinct().checkpoint()
    small = _few(judged_by)
    usable = (rows.where("not base_failed").select(F.explode("groups").alias("group"), *(f"x{i}" for i in AXES))
              .join(F.broadcast(judged_by) if small else judged_by, "group", "left_semi"))
    # One row per group: sent to the rows, so that a large group stays spread over its tasks.
    to_rows = F.broadcast if small else (lambda table: table)
    estimates = _first_estimate(usable).checkpoint()
    for _ in range(STEPS):
        estimates = _next_estimate(usable, estimates, to_rows).checkpoint()
    # Estimates from the nearest rows are too narrow for the others; medians show by how much.
    widths = _distance(estimates, usable, to_rows).groupBy("group").agg(F.greatest(
        F.percentile_approx("distance", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("width"))
    judged = _distance(estimates, rows, to_rows).join(to_rows(widths), "group", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), F.col("distance") / F.col("width")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.col("distance") <= CHI2_FAR)).alias("kept"),
        "distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict for every document."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
