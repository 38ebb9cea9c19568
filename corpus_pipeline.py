"""Cleans a document corpus for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes it as Parquet to the shared folder and
hands what it reads back to the next stage. All stages but the last return the columns of ``docs`` and drop the rows
they reject.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontaminate import leaked_items, whole_items
from tidewater.llm.language import UNKNOWN, language_of, learn_languages
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.pieces import encode_pieces
from tidewater.llm.toxicity import learn_toxicity, toxicity_of
from tidewater.session import run_folder

#: Documents in a learned language have nearly all of what its texts usually know, those in another one mostly below a third.
LEAST_KNOWN = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are not more probably toxic than clean.

    A null or empty text is judged like any other; repeated rows share their verdict. Without labels nothing is toxic.
    """
    chain = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), ["quality", "toxic"])
    return docs.where(toxicity_of(spark, chain)["toxic"] <= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is more probable than all others together and knows what they are made of.

    Texts without a letter, null ones among them, have no language and go.
    """
    name = "_found"
    while name in docs.columns:
        name += "_"
    lang, score, known = (F.col(f"{name}.{field}") for field in ("lang", "score", "known"))
    sure = (lang != UNKNOWN) & (score >= 0.5) & (known >= LEAST_KNOWN)
    return docs.withColumn(name, language_of(spark, learn_languages(docs))).where(sure).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Documents without words or without an id stay. Rows with the same id are one document and stay or go together.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no benchmark item is found; a null or empty text holds none."""
    items = whole_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaked_items(spark, items)) == 0)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each remaining document and the bytes each piece stands for; a null text is encoded as an empty one."""
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select("doc_id", "ids", "ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. An empty table passes through all of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
