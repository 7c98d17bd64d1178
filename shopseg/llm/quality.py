"""Quality rules: fixed limits, then outliers among documents of the same language and source.

What is normal differs between sources, so each language and source gets a robust
estimate of its own: the minimum covariance determinant. From the median and the
quartiles on, the estimate is repeated over the three quarters of documents
nearest to it, until its determinant no longer falls. The fewer documents a source
has, the more its estimate leans on that of its language, and this on that of all.
Documents too far from the estimate, by Mahalanobis distance, are rejected.
Everything here is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import stored, table

SPACE = r"[ \\t\\n\\x0B\\f\\r]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Share of a group that estimates rest on, and how many documents the estimate of the wider group counts for.
CORE, WIDER = 0.75, 200
#: Standard deviations that a statistic has at least, so that near-equal documents do not make outliers of tables or lists.
LEAST_SPREAD = (0.15, 0.15, 0.15, 0.15)
#: Squared distance beyond which a document is an outlier; a normal vector of four exceeds it once in 10 million.
FARTHEST = 39.0
MEDIAN_SQUARE = 3.357
VECTOR = ("x0", "x1", "x2", "x3")
PAIRS = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the word, character, symbol and repetition counts of each whole text; a missing text has none."""
    text = f"coalesce(`{text_col}`, '')"
    # transform(array(x), y -> ...)[0] computes x once, however often y is used.
    repeats = """
        transform(array(words), w -> transform(array(sort_array(
            if(size(w) < 3, array(), transform(sequence(0, size(w) - 3),
                i -> struct(xxhash64(w[i], w[i + 1], w[i + 2]) as h, i as at))))),
            s -> transform(array(sort_array(transform(filter(s,
                (x, i) -> coalesce(get(s, i - 1).h = x.h, false) or coalesce(get(s, i + 1).h = x.h, false)),
                x -> x.at))),
            p -> aggregate(transform(p, (x, i) -> least(3, coalesce(get(p, i + 1), x + 3) - x)), 0, (a, b) -> a + b)
        )[0])[0])[0]"""
    lines = rf"filter(split({text}, '\n'), x -> x rlike '[^ \\t\\n\\x0B\\f\\r]')"
    return (docs.withColumn("words", F.expr(f"array_remove(split({text}, '{SPACE}'), '')"))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.expr("length(array_join(words, ''))").cast("long"))
            .withColumn("n_symbols", F.expr(f"length({text}) - length(regexp_replace({text}, '[#*$%&|<>]+', ''))")
                        .cast("long"))
            .withColumn("n_dup_lines", F.expr(f"transform(array({lines}), x -> size(x) - size(array_distinct(x)))[0]")
                        .cast("long"))
            .withColumn("n_repeat_words", F.expr(repeats).cast("long")).drop("words"))


def vector() -> list[F.Column]:
    """Transformed statistics: logarithm of the mean word length, and roots of shares, which evens their spread."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log((F.col("word_chars") + 1) / words), F.sqrt(F.col("n_symbols") / words),
            F.sqrt(10 * F.col("n_dup_lines") / words), F.sqrt(F.col("n_repeat_words") / words)]


def factored(estimates: DataFrame) -> DataFrame:
    """Replaces covariances ``c_ij`` by their Cholesky factor ``l_ij``, and adds ``log_det``."""
    for i, j in PAIRS:
        known = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        rest = F.col(f"c{i}{j}") - known
        floor = LEAST_SPREAD[i] ** 2
        estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if i == j
                                         else rest / F.col(f"l{j}{j}"))
    log_det = sum((2 * F.log(f"l{i}{i}") for i in range(len(VECTOR))), F.lit(0.0))
    return estimates.withColumn("log_det", log_det)


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance of each row to the estimate of its peers."""
    rows = rows.join(estimates.drop(*(f"c{i}{j}" for i, j in PAIRS)), "peers", "left")
    for i in range(len(VECTOR)):
        known = sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"y{i}", (F.col(VECTOR[i]) - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"y{i}") ** 2 for i in range(len(VECTOR))), F.lit(0.0)))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Location ``m_i`` and scatter ``c_ij`` of the vectors of each group of ``peers``, ``n`` rows, and their median distance."""
    quartiles = rows.groupBy("peers").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in VECTOR))
    start = quartiles.select("peers", *(F.col(x)[1].alias(f"m{i}") for i, x in enumerate(VECTOR)),
                             *((((F.col(VECTOR[i])[2] - F.col(VECTOR[i])[0]) / 1.349) ** 2 if i == j else F.lit(0.0))
                               .alias(f"c{i}{j}") for i, j in PAIRS))
    estimates, before = stored(factored(start), "estimates"), None
    while True:
        measured = with_distance(rows, estimates).select("peers", *VECTOR, "distance")
        limits = stored(measured.groupBy("peers").agg(F.percentile_approx("distance", CORE).alias("limit")), "limits")
        core = measured.join(limits, "peers").where("distance <= limit")
        step = core.groupBy("peers").agg(*(F.avg(x).alias(f"m{i}") for i, x in enumerate(VECTOR)),
                                         *(F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i, j in PAIRS))
        estimates = stored(factored(step), "estimates")
        now = estimates.agg(F.sum("log_det")).first()[0]
        if now is None or before is not None and now > before - 0.01:
            break
        before = now
    # The core is narrower than the whole; the median distance says by how much.
    spread = with_distance(rows, estimates).groupBy("peers").agg(F.percentile_approx("distance", 0.5).alias("median"),
                                                                       F.count("*").alias("n"))
    return stored(estimates.join(spread, "peers"), "settled-estimates")


def steadied(own: DataFrame, wider: DataFrame) -> DataFrame:
    """Estimates of groups, each averaged with that of the group ``wider`` has for it, which counts for ``WIDER`` documents."""
    values = [*(f"m{i}" for i in range(len(VECTOR))), *(f"c{i}{j}" for i, j in PAIRS), "median"]
    both = own.join(wider.select(F.col("peers").alias("wider"), *(F.col(x).alias(f"wider_{x}") for x in values)), "wider")
    part = F.col("n") / (F.col("n") + WIDER)
    return both.select("peers", "n", *((part * F.col(x) + (1 - part) * F.col(f"wider_{x}")).alias(x) for x in values))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` of each row.

    ``base_failed`` says that a text has under 50 words, or that over half of them lie in
    three-word passages it holds more than once. The others are compared with
    those of their language and source, steadied by their language and by all documents
    where these are few. A missing language or source is a group like others.
    A missing text fails. Repeated rows are judged each.
    """
    missing = F.lit("\0")
    lang, source = F.coalesce(lang_col, missing), F.coalesce(source_col, missing)
    counted = with_counts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), lang.alias("lang"),
                                      source.alias("source"))).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed)
                     .withColumns(dict(zip(VECTOR, vector(), strict=True))), "text-counts")
    of_source, of_lang = F.concat_ws("\1", F.lit("source"), "lang", "source"), F.concat_ws("\1", F.lit("language"), "lang")
    levels = F.explode(F.array(of_source, of_lang, F.lit("all")))
    found = robust_estimates(counted.where("not base_failed").select(levels.alias("peers"), *VECTOR))
    kind, lang_of = F.substring_index("peers", "\1", 1), F.concat_ws("\1", F.lit("language"), F.split("peers", "\1")[1])
    of_langs = steadied(found.where(kind == "language").withColumn("wider", F.lit("all")), found.where("peers = 'all'"))
    of_sources = steadied(found.where(kind == "source").withColumn("wider", lang_of), of_langs)
    judged = with_distance(counted.withColumn("peers", of_source), stored(factored(of_sources), "steadied-estimates"))
    judged = judged.withColumn("distance", F.col("distance") / F.greatest(F.col("median") / MEDIAN_SQUARE, F.lit(1.0)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= FARTHEST, F.lit(True))
    return judged.select(F.col("id").alias(id_col), *COUNTS, "base_failed", "distance", kept.alias("kept"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge(table(spark, tables_dir, "documents"))
