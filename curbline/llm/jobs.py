"""Jobs that run each text operator with production settings on the tables in a data directory.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import resharding
from curbline.llm.chat import expand_replies
from curbline.llm.decontamination import find_overlap
from curbline.llm.documents import in_fold, text_or_empty
from curbline.llm.language_model import score_texts
from curbline.llm.line_dedup import remove_repeated_runs
from curbline.llm.near_dedup import near_duplicate_groups
from curbline.llm.packing import pack_documents
from curbline.llm.quality import evaluate_quality, plan_cascade
from curbline.llm.token_counts import count_tokens
from curbline.llm.tokenizer import Tokenizer
from curbline.llm.toxicity import fit_toxicity, score_toxicity
from curbline.sources.filesystem import join_path
from curbline.sources.tables import read_table, table_path
from curbline.workspace import unique_temp_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 24


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a hidden Markov model trained on six of seven folds."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7))


def format_chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with the preceding turns as context."""
    return expand_replies(read_table(spark, data_dir, "conversations"))


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on the positive labels in four of five folds.

    Negative labels are used only to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    is_toxic = F.col("toxic") == 1
    prior = labels.agg(F.avg(is_toxic.cast("int"))).first()[0] or 0.0
    model = fit_toxicity(docs.filter(~held_out), labels.filter(is_toxic), prior)
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` using the production tokenizer; return chunks with token ids and checksums."""
    tokenizer = Tokenizer.named(PACKING_TOKENIZER, tokenizer_dir, by_word=True)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate an earlier one and report their original line ranges."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_length = docs.select(
        "doc_id", "text", F.length(text_or_empty()).alias("chars")
    )
    removed_chars = (F.col("chars") - F.length(text_or_empty())).cast("long")
    return remove_repeated_runs(docs_with_length).select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed_runs"
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document. Runs sharing a ``cache_dir`` tokenize only new texts."""
    tokenizer = Tokenizer.named(COUNTING_TOKENIZER, tokenizer_dir, by_word=True)
    cache_dir = cache_dir or unique_temp_path(spark, "token-cache")
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, cache_dir
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def reshard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the table into 24 shards of equal byte size and return each document's assignment.

    The rewritten files and the new manifest are stored under ``output_dir``.
    """
    output_dir = output_dir or unique_temp_path(spark, "shards")
    old_manifest = resharding.build_manifest(
        spark, table_path(data_dir, "documents"), SHARDS
    )
    new_manifest = resharding.reshard(
        spark, old_manifest, [1] * SHARDS, join_path(output_dir, "files")
    )
    resharding.write_manifest(spark, new_manifest, join_path(output_dir, "manifest"))
    return resharding.read_shards(spark, new_manifest).select(
        "doc_id",
        resharding.row_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's basic metrics and whether it passes the cascade of quality rules.

    ``base_failed`` flags documents that are too short or consist mostly of repeated phrases.
    """
    docs = read_table(spark, data_dir, "documents")
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    results = evaluate_quality(docs, plan_cascade(docs), metrics)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")
