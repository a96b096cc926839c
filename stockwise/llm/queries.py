"""Each operator applied to a whole table of a folder, with the settings for production."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm import decontamination, language_id, language_model, mixing, near_duplicates, phrases, pseudonyms, quality_model, resampling, sharding, url_filter, vector_search
from stockwise.llm import quality_rules as rules

KEY_SETTING = "spark.stockwise.pseudonymKey"  # set your own, and keep it secret
SHARDS = 8
WEIGHTS, SHARE = (3, 1, 2), 1.5  # weights of the sources in turn; words of the mix for each word of the corpus

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return rules.judge_quality(table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document are passages of benchmark items, and of how many items."""
    found = decontamination.hits(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of nearly equal texts that it belongs to."""
    return near_duplicates.classes(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix with weighted sources takes."""
    drawn = mixing.mix(table(spark, root, "documents"), WEIGHTS, SHARE)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, with shards of nearly equal bytes."""
    placed = sharding.assign_shards(table(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms of the same format.

    Without a key in ``KEY_SETTING`` the run draws one that nobody gets to know: its
    pseudonyms can't be undone, and differ from those of other runs.
    """
    return pseudonyms.pseudonymise(table(spark, root, "documents"), spark.conf.get(KEY_SETTING, None) or token_hex(32))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labelled ones."""
    labels = table(spark, root, "labels").filter(~held_out(5, 0))
    scored = quality_model.score_quality(table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    found = language_id.identify(docs, docs.filter(~held_out(4, 2)))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document, by a language model learned from six sevenths of them."""
    scored = language_model.score_texts(table(spark, root, "documents"), ~held_out(7, 2))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), *scored.columns[1:])


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return phrases.collocations(table(spark, root, "documents"))


def resembling_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much every document resembles the benchmark, and the rank of the twentieth that is drawn for it."""
    drawn = resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors closest to every fiftieth of the embeddings."""
    return vector_search.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
