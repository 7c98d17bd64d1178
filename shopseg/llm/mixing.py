"""Mixing documents to target weights along a tree, such as domain, language and source.

A budget of tokens is passed down the tree. Siblings share their parent's budget by
weight. One that holds less than its share gives the rest to its siblings, and only
what a whole subtree cannot fill reaches the level above. A leaf then takes whole
epochs, and of the last one the first documents in a seeded order. Which these are
is one cut-off for each leaf, so choosing them is a filter. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import stored, table

Weights = dict[tuple[str, ...], float]


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Weights, smoothing: float, total: float | None,
                 epochs: int) -> DataFrame:
    """Adds ``budget`` to the leaves, which have the columns ``levels`` and ``tokens``.

    A node that ``weights`` doesn't name, by its path from the top, weighs its tokens to
    the power ``smoothing``. Nodes of weight 0 get nothing.
    """
    spark = leaves.sparkSession
    named = spark.createDataFrame([(list(k), float(v)) for k, v in weights.items()], "path array<string>, given double")
    for i in range(len(levels)):
        path = F.array(*levels[:i + 1])
        size = F.sum("tokens").over(Window.partitionBy(*levels[:i + 1]))
        leaves = (leaves.withColumn("path", path).join(F.broadcast(named), "path", "left")
                  .withColumn(f"w{i}", F.coalesce("given", F.pow(size, F.lit(smoothing)))).drop("path", "given"))
    allowed = F.forall(F.array(*(f"w{i}" for i in range(len(levels)))), lambda w: w > 0)
    leaves = leaves.withColumn("room", F.when(allowed, epochs * F.col("tokens")).otherwise(0).cast("double"))
    room = F.sum("room").over(Window.partitionBy())
    leaves = leaves.withColumn("budget", room if total is None else F.least(room, F.lit(float(total))))
    if total is None:
        leaves = leaves.withColumn("budget", F.least("budget", F.sum("tokens").over(Window.partitionBy())))
    for i in range(len(levels)):
        node, parent = levels[:i + 1], levels[:i]
        nodes = leaves.groupBy(*node).agg(F.sum("room").alias("room"), F.first("budget").alias("above"),
                                          F.first(f"w{i}").alias("w")).where("room > 0")
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("w"), *node)
        taken = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight = F.sum("w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # Shares rise while siblings are filled up, in order of room for their weight, and fall after that.
        nodes = nodes.withColumn("share", (F.col("above") - taken) / weight)
        share = F.max("share").over(Window.partitionBy(*parent))
        nodes = nodes.select(*node, F.least("room", share * F.col("w")).alias("budget"))
        leaves = leaves.drop("budget").join(nodes, node, "left").na.fill(0.0, ["budget"])
    return leaves.select(*levels, "tokens", "documents", "budget")


def mix(docs: DataFrame, levels: list[str], tokens: F.Column, weights: Weights | None = None, smoothing: float = 0.7,
        total: float | None = None, epochs: int = 4, seed: int = 0, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``epoch`` (from 0), once for each epoch that takes them.

    ``levels`` are columns from the top of the tree down, ``tokens`` is a row's number of tokens, ``total``
    the tokens to take (as many as there are if not given) and ``epochs`` how often a row is taken at most.
    The document at which a leaf's budget ends is taken whole. Missing values
    of a level form a node named "". Rows without tokens are taken with their neighbours in the order;
    repeated rows are taken or left together. A column ``epoch`` of ``docs`` is replaced.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    keyed = docs.drop("epoch").withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit("")) for n, c in
                                            zip(names, levels, strict=True)})
    sizes = stored(keyed.select(*names, F.col(id_col).alias("id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("n")),
                   "document-sizes")
    leaves = stored(sizes.groupBy(*names).agg(F.sum("n").cast("double").alias("tokens"),
                                              F.count(F.lit(1)).alias("documents")), "leaves")
    budgets = stored(leaf_budgets(leaves, names, weights or {}, smoothing, total, epochs)
                     .withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                                 .otherwise(0))
                     .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "budgets")

    def place(epoch: str, id_column: str) -> F.Column:
        return F.xxhash64(F.lit(seed), F.col(epoch), F.col(id_column))

    # The running total is taken bucket by bucket of the seeded order; only the bucket where it ends is sorted.
    # A leaf has as many buckets as a bucket has documents, so both stay small in a large leaf.
    bucket = F.floor((F.col("place") / 2.0**64 + 0.5) * F.ceil(F.sqrt("documents")))
    ordered = (sizes.join(budgets.where("rest >= 1"), names).withColumn("place", place("whole", "id"))
               .withColumn("bucket", bucket).select(*names, "bucket", "place", "n", "rest"))
    sums = stored(ordered.groupBy(*names, "bucket", "rest").agg(F.sum("n").alias("n")), "bucket-sums")
    up_to = Window.partitionBy(*names).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (sums.withColumn("before", F.sum("n").over(up_to) - F.col("n"))
            .where("before < rest and before + n >= rest").select(*names, "bucket", "before"))
    running = Window.partitionBy(*names, "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cut = (ordered.join(stored(last, "last-buckets"), [*names, "bucket"])
           .withColumn("before", F.col("before") + F.coalesce(F.sum("n").over(running), F.lit(0)))
           .where("before < rest").groupBy(*names).agg(F.max("place").alias("cut")))
    plan = stored(budgets.join(cut, names, "left").select(*names, "whole", "cut"), "cut-offs")
    taken = keyed.join(plan.withColumnsRenamed({"whole": "__whole", "cut": "__cut"}), names)
    copies = F.col("__whole") + F.when(place("__whole", id_col) <= F.col("__cut"), 1).otherwise(0)
    taken = taken.withColumn("__copies", copies.cast("int")).where("__copies > 0")
    return taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1))).drop(
        *names, "__whole", "__cut", "__copies")


def about_tokens(text_col: str = "text") -> F.Column:
    """A text's tokens, estimated as a quarter of its bytes."""
    return F.ceil(F.octet_length(text_col) / 4)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents by domain, language and source, as large as the corpus.

    English gets half of each domain. Documents name no domain, so sources are dealt to four.
    """
    docs = table(spark, tables_dir, "documents").withColumn("n_tokens", about_tokens())
    domain = F.concat(F.lit("domain"), F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(4)))
    shares = {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}
    weights = {(f"domain{i}", lang): share for i in range(4) for lang, share in shares.items()}
    mixed = mix(docs.withColumn("domain", domain), ["domain", "lang", "source"], F.col("n_tokens"), weights, seed=1)
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")
