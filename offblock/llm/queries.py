"""Queries that apply the corpus operators to the `documents` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.llm.exact_dedup import mark_exact_duplicates
from offblock.llm.jaccard import Similarity, mark_near_duplicates
from offblock.llm.katz import score_documents, train_katz
from offblock.llm.line_dedup import remove_duplicate_units
from offblock.llm.mixing import cyclic_weights, mix_sources
from offblock.llm.quality import THRESHOLD, fit_quality, score_quality
from offblock.llm.tables import read_documents, read_labels, tokenizer_file
from offblock.llm.tokens import BytePairEncoding, read_token_files, write_token_files
from offblock.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the id of the document kept from its exact-duplicate group."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", _sha256(F.coalesce("text", F.lit("")))
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_documents(spark, data_dir)
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3, cut_last=True
    ).report()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs at 85% Jaccard similarity of four-word shingles."""
    marked = mark_near_duplicates(
        read_documents(spark, data_dir), Similarity(words=4, percent=85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "component_size")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with previously seen lines and passages removed, along with the removed spans."""
    return remove_duplicate_units(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier fitted on the labels of an 80% training split."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=5)
    scored = score_quality(
        docs, fit_quality(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    return scored.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and token id checksum."""
    output_dir = output_dir or scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        output_dir,
        tokenizer_file(TOKENIZER_FILE),
        END_ID,
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, and return the digests of its token ids and decoded bytes."""
    encoding = BytePairEncoding.from_file(tokenizer_file(RANKS_FILE))
    ids_string = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": _sha256(ids_string),
    }
    encoded = encoding.encode(read_documents(spark, data_dir)).withColumns(digests)
    decoded = encoding.decode(encoded, keep=["doc_id", *digests])
    return decoded.select(
        "doc_id", *digests, _sha256(F.col("decoded")).alias("decoded_sha256")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each text's log probability under a trigram model trained on 90% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(one_in=10)
    model = train_katz(
        docs.filter(~held_out), model_dir or scratch_path(spark, "model")
    )
    train_tokens = F.lit(model.summary().tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model, smoothing=0.1)
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _is_held_out(one_in: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % one_in)
        .eqNullSafe(0)
        .alias("held_out")
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
