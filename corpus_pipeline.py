"""From raw documents to packed training sequences: each stage reads what the one before has written.

``run`` applies the stages to the table ``documents`` of a folder. The first gives each row a key, ``row_key``, as
ids may be missing or repeated. All but the last return documents with the same columns. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.common import stored, table
from shopseg.llm.mixing import about_tokens, mix
from shopseg.llm.packing import pack_tokens
from shopseg.llm.quality import judge
from shopseg.llm.simhash_dedup import near_duplicate_groups
from shopseg.llm.suffix_dedup import without_repeats

END_ID = 2
SEQUENCE_TOKENS = 1024


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Adds ``row_key``, which no two rows share. It ascends by id; rows without an id come last."""
    docs = docs.withColumn("row_key", F.monotonically_increasing_id())
    docs = docs.orderBy(F.col("doc_id").asc_nulls_last(), "row_key")
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without those of the column ``row_key`` of ``rows``."""
    return docs.join(stored(rows.select("row_key"), "rejected-documents"), "row_key", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives each row its key and drops documents that the quality rules reject."""
    docs = with_row_keys(docs)
    return without(docs, judge(docs, id_col="row_key").where("not kept"))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(docs, shingle=3, most_bits=3, id_col="row_key")
    return without(docs, groups.where("row_key != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 50 bytes and more that an earlier document holds, and documents of which nothing is left.

    Characters that a cut would split are dropped; all else stays as it was.
    """
    left = without_repeats(docs, id_col="row_key", whole_characters=True).where("octet_length(kept) > 0 or n_bytes = 0")
    left = left.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Evens out languages and sources: large ones give way to small ones, which are read twice at most."""
    # Ids place documents alike wherever this runs; rows without one are placed each by its key.
    placed = docs.withColumn("place_id", F.coalesce("doc_id", -1 - F.col("row_key")))
    mixed = mix(placed, ["lang", "source"], about_tokens(), smoothing=0.9, epochs=2, seed=1, id_col="place_id")
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of all documents into sequences: which piece lies where."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_tokens(docs, path, END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_first_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the last stage makes of the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
