"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (address parts, check digits, lengths) give the base spans,
which always count.  Looser patterns propose further spans, which may overlap.  Boosted trees
that learned from what passes and fails the strict checks judge these by format and context,
and those above a calibrated probability are added.  All of it is DataFrame and SQL functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glucose_engine.llm.staging import stage, table

KINDS = ["email", "ip", "card", "phone"]

#: Stretches of text that hold every span of some kinds.  A repeat marked ++ never gives back what it
#: took, and a stretch starts only where none could have started before, so long runs take linear time.
STRETCHES = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9._%+@-]++",
    "number": r"(?<![0-9+])\(?[0-9+][0-9 ().+-]{6,}+",
}
PATTERNS = {
    "email": ("address", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": ("number", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("number", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("number", r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Phone numbers as written within a country.
NATIONAL = {
    "American": r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
    "French": r"0[1-9](?:[ .-][0-9]{2}){4}",
    "German or British": r"(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}[ .-])(?:[0-9]{6,8}|[0-9]{2,4}(?:[ .-][0-9]{2,4}){1,3})",
    "Spanish": r"(?:[6-9][0-9]{2}(?:(?:[ .-][0-9]{3}){2}|(?:[ .-][0-9]{2}){3})|[89][1-8][ .-][0-9]{3}(?:[ .-][0-9]{2}){2})",
}
#: What may be personal data too: addresses without a full domain, numbers in national or dotted form.
LOOSE = {
    "email": ("address", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"),
    "card": ("number", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,7}(?![0-9])"),
    "phone": ("number", rf"(?<![0-9])(?:{'|'.join(NATIONAL.values())})(?![0-9])"),
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Most spans that the trees learn from: those whose values have the smallest hashes.
LEARNED = 20_000
#: Share of chosen spans that must be right on spans kept back from learning.
PRECISION = 0.99
CONTEXT = 24
FEATURES = ["kind_no", "length", "digits", "groups", "longest", "variety", "plus", "first", "cue", "joined"]


def with_cuts(rows: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """``rows`` with, for each pattern, the array of its matches: value, length of the gap before it, text beside it."""
    hint = {"address": F.col(text).contains("@"), "number": F.col(text).rlike("[0-9+][0-9 ().+-]{6}")}
    for name, pattern in patterns.items():
        worth = hint.get(name, F.lit(True))
        rows = rows.withColumns(
            {"values": F.when(worth, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), "gaps": F.when(worth, F.split(text, pattern, -1))}
        )
        each = F.arrays_zip("values", "gaps", F.slice("gaps", F.lit(2), F.size("gaps")).alias("next"))
        cut = F.transform(
            F.slice(each, F.lit(1), F.size("values")),
            lambda x: F.struct(
                x["values"].alias("value"),
                F.length(x["gaps"]).alias("gap"),
                F.right(x["gaps"], F.lit(CONTEXT)).alias("left"),
                F.left(x["next"], F.lit(CONTEXT)).alias("right"),
            ),
        )
        rows = rows.withColumn(name, F.when(F.size("values") > 0, cut)).drop("values", "gaps")
    return rows


def located(rows: DataFrame, keys: list[str], cuts: str) -> DataFrame:
    """One row per match in ``cuts``, with its start in code points: the sum of all gaps and matches before it."""
    before = Window.partitionBy(*keys).orderBy("match").rowsBetween(Window.unboundedPreceding, -1)
    each = rows.select(*keys, F.posexplode(cuts).alias("match", "cut")).select(*keys, "match", "cut.*")
    return each.withColumn("start", F.coalesce(F.sum(F.length("value") + F.col("gap")).over(before), F.lit(0)) + F.col("gap")).drop("gap")


def text_stretches(rows: DataFrame) -> DataFrame:
    """One row per stretch in the cuts of ``rows``, named by ``stretch``."""
    out = None
    for name in STRETCHES:
        found = located(rows, ["row"], name).withColumn("stretch", F.lit(name))
        out = found if out is None else out.unionByName(found)
    return out


def matches(stretches: DataFrame, patterns: dict[str, tuple[str, str]]) -> DataFrame:
    """All matches of the patterns within stretches: row, kind, start, end, value and the text beside them."""
    keys = ["row", "part", "base", "before", "after"]
    named = stretches.select("row", "stretch", F.col("match").alias("part"), F.col("start").alias("base"), F.col("left").alias("before"), F.col("right").alias("after"), F.col("value").alias("text"))
    out = None
    for kind, (stretch, pattern) in patterns.items():
        found = located(with_cuts(named.where(F.col("stretch") == stretch), "text", {kind: pattern}), keys, kind).select(
            "row",
            F.lit(kind).alias("kind"),
            (F.col("base") + F.col("start")).alias("start"),
            (F.col("base") + F.col("start") + F.length("value")).alias("end"),
            "value",
            F.right(F.concat("before", "left"), F.lit(CONTEXT)).alias("left"),
            F.left(F.concat("right", "after"), F.lit(CONTEXT)).alias("right"),
        )
        out = found if out is None else out.unionByName(found)
    return out


def passes() -> Column:
    """Whether a match of a strict pattern is valid for its kind."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    return (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context of each span as numbers."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    groups = F.filter(F.split("value", "[^A-Za-z0-9]+", -1), lambda x: x != "")
    return spans.withColumns(
        {
            "kind_no": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double"),
            "length": F.least(F.length("value"), F.lit(100)).cast("double"),
            "digits": F.least(F.length(digits), F.lit(100)).cast("double"),
            "groups": F.least(F.size(groups), F.lit(100)).cast("double"),
            "longest": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)).cast("double"),
            "variety": F.size(F.array_distinct(F.split(F.left("value", F.lit(100)), ""))).cast("double"),
            "plus": F.col("value").startswith("+").cast("double"),
            "first": F.coalesce(F.left(digits, F.lit(1)).try_cast("double"), F.lit(-1.0)),
            "cue": F.concat_ws(" ", "left", "right").rlike("(?i)mail|phone|call|tel|fax|card|visa|address|host|contact").cast("double"),
            "joined": (F.col("left").rlike(r"[\p{L}\p{N}]$") | F.col("right").rlike(r"^[\p{L}\p{N}]")).cast("double"),
        }
    )


def assembled(spans: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(spans))


def fit_judge(strict: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees that tell valid spans from failed ones, and for each kind the probability from which on they are right.

    ``strict`` has matches of the strict patterns with ``valid``.  The trees learn from a sample
    of three quarters of the values; all spans of the others set the probabilities.  A kind has none if
    no probability is precise enough for it.  None if there is nothing to tell apart, or if no kind has one.
    """
    strict = strict.withColumns({"label": F.col("valid").cast("double"), "fold": F.pmod(F.xxhash64("value", F.lit(1)), F.lit(4))})
    known = strict.where("fold > 0").dropDuplicates(["kind", "value"]).orderBy(F.xxhash64("value"), "value", "kind").limit(LEARNED)
    learned = stage(assembled(known).select("features", "label"), "span-features")
    if learned.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(learned)
    chance = F.floor(vector_to_array("probability")[1] * 100).cast("int").alias("chance")
    bins = model.transform(assembled(strict.where("fold = 0"))).groupBy("kind", chance).agg(F.count(F.lit(1)), F.sum("label")).orderBy(F.desc("chance")).collect()
    thresholds, seen = {}, {kind: (0, 0.0) for kind in KINDS}
    for kind, at, n, good in bins:
        all_, right = seen[kind] = (seen[kind][0] + n, seen[kind][1] + good)
        if right >= PRECISION * all_:
            thresholds[kind] = max(at / 100, 0.5)
    return (model, thresholds) if thresholds else None


def added_spans(loose: DataFrame, base: DataFrame, judge: tuple[GBTClassificationModel, dict[str, float]]) -> DataFrame:
    """Loose matches that the trees accept: of those that overlap, the likeliest, and none that touches a base span."""
    model, thresholds = judge
    sure = reduce(or_, [(F.col("kind") == kind) & (F.col("chance") >= least) for kind, least in thresholds.items()])
    likely = model.transform(assembled(loose)).withColumn("chance", vector_to_array("probability")[1]).where(sure)
    every = likely.select("row", "kind", "start", "end", "chance").unionByName(base.select("row", "kind", "start", "end", F.lit(2.0).alias("chance")))
    # Spans that overlap, directly or through others, form an island; base spans win theirs.
    order = Window.partitionBy("row").orderBy("start", "end", "kind", "chance")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    every = every.withColumn("reach", reach).withColumn("island", F.sum(F.when(F.col("start") < F.col("reach"), 0).otherwise(1)).over(order))
    best = Window.partitionBy("row", "island").orderBy(F.desc("chance"), "start", "kind")
    return every.withColumn("place", F.row_number().over(best)).where("place = 1 and chance <= 1").select("row", "kind", "start", "end")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind_no"])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_spans(documents: DataFrame) -> DataFrame:
    """One row per document: valid spans by kind, their digest, and all spans with those added by the trees.

    ``documents`` needs doc_id and text; other columns are ignored.  A null text has no
    spans.  An added span never overlaps a base span or another added one.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    rows = stage(with_cuts(rows, "text", STRETCHES).drop("text"), "number-stretches")
    stretches = stage(text_stretches(rows), "stretches")
    strict = stage(matches(stretches, PATTERNS).withColumn("valid", passes()), "strict-spans")
    base = strict.where("valid").select("row", "kind", "start", "end")
    judge = fit_judge(strict)
    spans = base.withColumn("base", F.lit(True))
    if judge:
        spans = spans.unionByName(added_spans(matches(stretches, LOOSE), base, judge).withColumn("base", F.lit(False)))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    spans = spans.withColumn("span", F.struct("start", number.alias("kind_no"), "end"))
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    found = spans.groupBy("row").agg(
        *counts, span_text(F.collect_list(F.when(F.col("base"), F.col("span")))).alias("base_spans"), span_text(F.collect_list("span")).alias("spans")
    )
    return rows.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce("base_spans", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the table ``documents``."""
    return personal_spans(table(spark, folder, "documents"))
