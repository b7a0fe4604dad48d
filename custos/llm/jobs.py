"""The training-data jobs: each applies one operator to whole tables of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custos.llm.decontaminate import find_passages
from custos.llm.embedding_pairs import near_duplicates
from custos.llm.jaccard_join import similar_documents
from custos.llm.mixing import words_taken
from custos.llm.phrases import top_phrases
from custos.llm.piece_codec import decode_ids, encode_texts
from custos.llm.quality import fit_quality, score_quality
from custos.llm.sharding import assign_shards
from custos.llm.spelling import count_words, group_variants, letter_runs
from custos.llm.token_counts import count_tokens
from custos.llm.token_store import read_tokens, tokenizer_path, write_tokens
from custos.llm.toxicity import score_toxicity
from custos.sources.tables import read_table
from custos.workspace import new_run_dir


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return words_taken(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with shards near equal in bytes."""
    return assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word shingles, directly or through others."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the token store."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of each document, and whether it exceeds 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path("piece_bpe_32k.model")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))


def _held_out() -> Column:
    """Whether a row's label is kept from the models, so that their scores can be judged on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_held_out()).select("doc_id", F.col(name).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a score of 0.7 or more counts as good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, _labels(spark, data_dir, "quality")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose quality score is 0.5 or more, learned from ``labels`` (``doc_id, quality``)."""
    network = fit_quality(docs, labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label")))
    names = [F.col(f"`{c}`") for c in docs.columns]
    return score_quality(docs.select(F.struct(*names).alias("row"), "text"), network).where("score >= 0.5").select("row.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a score of 0.3 or more counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _labels(spark, data_dir, "toxic"))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the more frequent spelling that each seems to vary.

    One run of letters in 199 loses a letter, chosen by a checksum of document and
    run, so that typing errors are present at a known rate.
    """
    runs = letter_runs(read_table(spark, data_dir, "documents"))
    named = runs.withColumn("check", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary")))
    lost = F.expr("cast(check % char_length(run) as int)")
    mistyped = F.concat(F.substring("run", F.lit(1), lost), F.substring("run", lost + 2, F.char_length("run")))
    return group_variants(count_words(named.select(F.when(F.col("check") % 199 == 0, mistyped).otherwise(F.col("run")).alias("word"))))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return top_phrases(read_table(spark, data_dir, "documents"))


def pieces_and_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of each document's SentencePiece ids, and the checksum of the text they decode to."""
    path = tokenizer_path("piece_bpe_32k.model")
    tokens = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), path).select("doc_id", "ids")
    return decode_ids(tokens, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
