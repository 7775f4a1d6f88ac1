"""Jobs that run the corpus operators with production settings on the full tables in an input directory."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martloom.functions.columns import alias_columns
from martloom.llm import chat, repair
from martloom.llm.boilerplate import remove_boilerplate
from martloom.llm.digests import compute_digests_by_key
from martloom.llm.extraction import extract_main_text, learn_weights
from martloom.llm.language import identify_languages, train_identifier
from martloom.llm.lexical import ranked_search
from martloom.llm.licenses import CORE_NOTICES, scan_licenses
from martloom.llm.mixing import MixtureLevel, mix_to_weights
from martloom.llm.packing import split_into_chunks, pack_best_fit
from martloom.llm.quality import evaluate_quality
from martloom.llm.search import top_inner_products
from martloom.llm.sharding import shuffle_into_shards
from martloom.llm.simhash import find_near_duplicate_groups
from martloom.llm.tokens import TokenEncoder
from martloom.operators.joins import join_lookup
from martloom.sources.scratch import materialize
from martloom.sources.tables import table_path

NUM_NEIGHBORS = 5
QUERY_SAMPLE_INTERVAL = 50
MATCHES_PER_ITEM = 20
QUANTIZATION_STEPS = 256
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

# Default mixture config. Documents have no domain column, so it is derived from the source; unlisted sources are "web".
DOMAIN_SOURCES = {
    "curated": ("src1", "src2", "src3", "src4"),
    "community": ("src5", "src6", "src7", "src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "curated": 0.25, "community": 0.25}
LANGUAGE_WEIGHTS = {"en": 3.0}


def build_mixture_levels() -> list[MixtureLevel]:
    """Build the default levels: configured domain weights, English at 3x, and equal source weights per language."""
    domain = lit("web")
    for name, sources in DOMAIN_SOURCES.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source"),
    ]


def load_token_encoder(tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the tokenizer used for training sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return TokenEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def tokenize_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split them into chunks that fit in a training sequence."""
    return split_into_chunks(
        docs_df, load_token_encoder(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, table_name))


def compute_chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return the sizes and digests of its turns and loss-span text."""
    formatted = col("formatted")
    loss_text = array_join(chat.extract_trained_texts(formatted, col("loss_spans")), "")
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_df = chat.format_chats(turns_df).withColumns(
        {"turns": chat.parse(formatted), "loss": loss_text}
    )
    return parsed_df.select(
        "conv_id",
        *alias_columns(
            n_turns=size("turns").cast("long"),
            turns_sha256=sha2(array_join(serialized_turns, ""), 256),
        ),
        *alias_columns(
            loss_chars=length("loss").cast("long"), loss_sha256=sha2("loss", 256)
        ),
        *alias_columns(formatted_chars=length(formatted).cast("long")),
        "n_escaped",
    )


def run_chat_formatting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return chat.format_chats(read_corpus_table(spark, input_dir, "conversations"))


def run_vector_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every 50th embedding, find the five other embeddings with the highest inner product after quantization."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(QUANTIZATION_STEPS * value))

    embeddings_df = read_corpus_table(spark, input_dir, "embeddings")
    quantized_df = embeddings_df.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return top_inner_products(
        quantized_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        quantized_df,
        NUM_NEIGHBORS,
    )


def run_boilerplate_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    return remove_boilerplate(read_corpus_table(spark, input_dir)).select(
        "doc_id", "source", "text", "n_removed"
    )


def run_quality_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's text statistics and check whether they are typical for its language and source."""
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_quality(read_corpus_table(spark, input_dir))
    return evaluated_df.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def build_shard_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards with equal row counts and list each document's position, size and checksum."""
    sharded_df = shuffle_into_shards(
        read_corpus_table(spark, input_dir).select("doc_id", "text"),
        NUM_SHARDS,
        key=["doc_id"],
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def run_language_identification(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs_df = read_corpus_table(spark, input_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs_df.select("doc_id", "text"), train_identifier(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def run_simhash_clustering(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_corpus_table(spark, input_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def run_document_mixing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with the default weights, using each document at most twice."""
    levels = build_mixture_levels()
    return mix_to_weights(read_corpus_table(spark, input_dir), levels).withColumn(
        "domain", levels[0].names
    )


def build_packing_manifest(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and list each chunk's position and checksum."""
    chunks_df = tokenize_documents(read_corpus_table(spark, input_dir), tokenizer_dir)
    return pack_best_fit(
        chunks_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def build_license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licenses, their terms, and where the three core notices occur in the text."""
    scanned_df = scan_licenses(
        read_corpus_table(spark, input_dir).select("doc_id", "text")
    )
    core_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*CORE_NOTICES)
    )
    return scanned_df.withColumn("core", core_findings).select(
        "doc_id",
        "n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.word").alias("first_word"),
        array_max("core.word").alias("last_word"),
        array_join(sort_array(array_distinct(flatten("core.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def build_repair_audits(turns_df: DataFrame, conversations_df: DataFrame) -> DataFrame:
    """Repair the turns and return the faults, cost, edits and digest for each ``conv_id`` in ``conversations_df``.

    ``audit`` holds the initials of the edits, and ``repaired_sha256`` is the digest of the repaired ``role:text``
    lines. A conversation without turns has no faults, edits or lines.
    """
    lines = transform(
        repair.filter_retained_edits(),
        lambda edit: concat(edit["role"], lit(":"), edit["text"]),
    )
    serialized_df = repair.plan_repairs(turns_df).withColumn(
        "listing", array_join(lines, "\n")
    )
    is_single_segment = col("segment") == 0
    # Only the few multi-segment conversations keep their text beyond this point.
    plan_df = materialize(
        serialized_df.select(
            *("conv_id", "segment", "cost"),
            transform("edits", lambda edit: edit.dropFields("text")).alias("edits"),
            *alias_columns(
                sha256=when(is_single_segment, sha2("listing", 256)),
                listing=when(~is_single_segment, col("listing")),
            ),
        )
    )
    multi_segment_digests_df = compute_digests_by_key(
        plan_df.filter(~is_single_segment).select("conv_id", "segment", "listing"), "\n"
    )
    digests_df = (
        plan_df.filter(is_single_segment)
        .select("conv_id", "sha256")
        .unionByName(multi_segment_digests_df)
        .toDF("conv_id", "repaired_sha256")
    )
    segment_audits = sort_array(
        collect_list(struct("segment", array_join("edits.edit", "").alias("audit")))
    )
    audits_df = plan_df.groupBy("conv_id").agg(
        array_join(segment_audits["audit"], "").alias("audit")
    )

    report_df = repair.build_fault_report(plan_df)
    result_df = conversations_df.select("conv_id").distinct()
    for lookup_df in (report_df, audits_df, digests_df):
        result_df = join_lookup(result_df, lookup_df, ["conv_id"])
    return result_df.fillna(
        dict.fromkeys(report_df.columns[1:], 0)
        | {"audit": "", "repaired_sha256": sha256().hexdigest()}
    )


def run_conversation_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the minimum-cost repair to each conversation and return the resulting turns."""
    turns_df = read_corpus_table(spark, input_dir, "conversations")
    return repair.apply_repair_plan(materialize(repair.plan_repairs(turns_df)))


def run_text_extraction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from the pages with article markup."""
    pages_df = read_corpus_table(spark, input_dir, "pages")
    return extract_main_text(pages_df, learn_weights(pages_df)).select(
        "page_id", "url", "text", "n_chars"
    )


def find_benchmark_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by lexical relevance."""
    benchmark_df = read_corpus_table(spark, input_dir, "benchmark")
    return ranked_search(
        benchmark_df, read_corpus_table(spark, input_dir), MATCHES_PER_ITEM
    )
