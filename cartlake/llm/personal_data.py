"""Personal data in texts: exact patterns, and look-alikes found by boosted trees.

E-mail addresses, IPv4 addresses, payment cards and phone numbers that satisfy their
pattern and check are always reported, and so are secrets that a text assigns to a telling
name, such as ``token = "..."``. Broader generators propose further, possibly
overlapping spans: numbers with any separators, long codes, words with an "at" sign.
Gradient-boosted trees learn from format and context which candidates look like
confirmed data. Candidates scored as high as nearly all confirmed ones are redacted
too, such as card numbers with a mistyped digit.

Matching, features and scoring are DataFrame functions throughout.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import checkpoint_root

#: Patterns in the order of the report. Possessive repeats and the look-behinds (or \\G, the end
#: of the last match) change no match but keep the search linear in long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A long code behind the name of a secret and an equals sign or colon.
SECRET = (r"(?<![A-Za-z0-9+/_=-])(?<=(?i:token|secret|passwd|password|key)[\"']{0,1}\x20{0,1}[=:]\x20{0,1}[\"']{0,1})"
          r"[A-Za-z0-9+/_=-]{16,}+")
CONFIRMED = PATTERNS | {"secret": SECRET}
GENERATORS = {
    "number": r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "code": r"(?:(?<![A-Za-z0-9+/_=-])|\G)[A-Za-z0-9+/_=-]{16,}+",
    "address": r"(?:(?<![^\x20\x09-\x0D])|\G)[^\x20\x09-\x0D@]*+@[^\x20\x09-\x0D]*+",
}
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TRAINING_SPANS = 20_000
CONFIRMED_SHARE = 0.95
FEATURES = ["size", "digits", "letters", "dots", "dashes", "spaces", "brackets", "plus", "at",
            "longest", "after_letter", "after_digit", "after_mark", "assigned"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Luhn check: from the right, every second digit counts as the digit sum of its double."""
    def weigh(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + weigh(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        return F.when(digits.between(13, 19), _passes_luhn(_digits(value))).otherwise(False)
    return digits.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(kind: str, pattern: str) -> Column:
    """All leftmost matches of a pattern in ``text``: kind, start, end, value and surroundings.

    Positions are code points, end exclusive: the text between matches and the matches
    take turns, so their lengths add up to the positions.
    """
    may_match = F.col("text").rlike("@" if kind in ("email", "address") else
                                    "[A-Za-z0-9+/_=-]{16}" if kind in ("code", "secret") else "[0-9]")
    parts = F.zip_with(F.split("text", pattern, -1),
                       F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                         part["value"].alias("value"), F.right(part["gap"], F.lit(8)).alias("before"))
        return F.struct(end.alias("at"), F.when(
            part["value"].isNotNull(), F.array_append(state["found"], found)).otherwise(state["found"])
            .alias("found"))

    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("found")), step,
                        lambda state: state["found"])
    return F.when(may_match, found).otherwise(empty)


def _confirmed(kind: str, pattern: str) -> Column:
    return F.filter(_matches(kind, pattern), lambda span: _valid(kind, span["value"]))


def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _features(spans: DataFrame) -> DataFrame:
    value = F.col("span.value")

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{characters}]", ""))

    before = F.col("span.before")
    longest = F.array_max(F.transform(F.split(value, "[^0-9]+"), F.length))
    columns = [F.length(value), count("0-9"), count("A-Za-z"), count("."), count(r"\-"), count(r"\x20"),
               count("()"), count("+"), count("@"), longest, before.rlike("[A-Za-z]$"),
               before.rlike("[0-9]$"), before.rlike(r"[^A-Za-z0-9\x20\x09-\x0D]$"),
               before.rlike("[=:]")]
    named = spans.withColumns({name: F.coalesce(column.cast("double"), F.lit(0.0))
                               for name, column in zip(FEATURES, columns)})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(named)


def _look_alikes(candidates: DataFrame) -> DataFrame:
    """Candidates outside confirmed spans that the trees score as high as confirmed ones.

    The trees are fitted on about ``TRAINING_SPANS`` candidates, chosen by a hash; the
    threshold is passed by ``CONFIRMED_SHARE`` of the confirmed candidates not used there.
    """
    size = candidates.count()
    drawn = F.pmod(F.xxhash64("row", "span.start", "span.end"), F.lit(1_000_003)) / 1_000_003
    share = TRAINING_SPANS / max(size, 1)
    data = _features(candidates).withColumn("fits", drawn < min(share, 0.7))
    known = data.where("fits").agg(F.min("label"), F.max("label")).first()
    if known[0] == known[1]:
        return candidates.where(F.lit(False))
    trees = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(data.where("fits"))
    scored = trees.transform(data).withColumn("score", vector_to_array("probability")[1])
    threshold = scored.where("label = 1 and not fits").agg(
        F.percentile_approx("score", 1 - CONFIRMED_SHARE, 10_000)).first()[0]
    if threshold is None:
        return candidates.where(F.lit(False))
    return scored.where((F.col("label") == 0) & (F.col("score") >= threshold)).select(
        *candidates.columns)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Confirmed spans and look-alikes of every row's text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, null texts count
    as empty, and every row is answered by itself. Returns ``doc_id``, ``confirmed`` (an
    array of ``kind``, ``start``, ``end``, ``value`` and ``before``, by kind, then start)
    and ``likely`` (the same for look-alikes, by start). Positions are code points, end
    exclusive.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    found = docs.select("doc_id", text).select(
        "doc_id",
        F.flatten(F.array(*(_confirmed(k, p) for k, p in CONFIRMED.items()))).alias("confirmed"),
        F.flatten(F.array(*(_matches(k, p) for k, p in GENERATORS.items()))).alias("candidates"))
    rows = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    overlaps = F.exists("confirmed", lambda s: (s["start"] < F.col("span.end"))
                        & (s["end"] > F.col("span.start")))
    candidates = (rows.select("row", "confirmed", F.explode("candidates").alias("span"))
                  .select("row", "span", overlaps.cast("double").alias("label")).checkpoint())
    likely = (_look_alikes(candidates).groupBy("row")
              .agg(F.sort_array(F.collect_set(F.struct("span.start", "span"))).alias("likely"))
              .select("row", F.col("likely.span").alias("likely")))
    return rows.join(likely, "row", "left").select(
        "doc_id", "confirmed", F.coalesce("likely", F.slice("confirmed", 1, 0)).alias("likely"))


def redact(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every confirmed or likely value replaced by ``[kind]``.

    Rows that share a ``doc_id``, or have none, lose the values found in any of them.
    """
    values = find_personal_data(docs).select("doc_id", F.concat("confirmed", "likely").alias("spans"))
    hidden = values.where(F.size("spans") > 0).groupBy(F.col("doc_id").alias("of")).agg(
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    text = F.aggregate(F.coalesce("spans", F.array().cast(
        "array<struct<kind:string,start:int,end:int,value:string,before:string>>")), F.col("text"),
        lambda t, s: F.replace(t, s["value"], F.concat(F.lit("["), s["kind"], F.lit("]"))))
    return docs.select("doc_id", "text").join(hidden, F.col("doc_id").eqNullSafe(F.col("of")), "left").select(
        "doc_id", text.alias("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts, a digest of the four basic kinds, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    kinds = F.transform("confirmed", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}")
              for k in CONFIRMED]
    basic, every = F.filter("confirmed", lambda s: s["kind"] != "secret"), F.concat("confirmed", "likely")
    return found.select("doc_id", *counts[:-1], F.sha2(_spans(basic), 256).alias("base_sha256"),
                        _spans(every).alias("spans"), counts[-1], F.size(every).cast("long").alias("n_spans"))
