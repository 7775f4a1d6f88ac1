"""Build packed training sequences from raw documents.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/martloom corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, including extra columns of any name, and empty input yields empty output. Null ids and sources are
treated as ordinary values. Each stage's output is written to Parquet and read back, so losing an executor never
requires recomputing more than one stage.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, when

from martloom.llm import jobs
from martloom.llm.boilerplate import remove_boilerplate
from martloom.llm.frames import WORD_PATTERN, pack_rows, unpack_rows
from martloom.llm.language import (
    LanguageIdentifier,
    identify_languages,
    train_identifier,
)
from martloom.llm.mixing import mix_to_weights
from martloom.llm.packing import pack_best_fit
from martloom.llm.simhash import drop_near_duplicates
from martloom.session import build_session
from martloom.sources.files import HadoopFileSystem
from martloom.sources.scratch import new_scratch_path
from martloom.sources.tables import table_path
from martloom.sources.warehouse import Table, Warehouse

log = logging.getLogger("martloom.corpus")

LANGUAGE_MODEL = "language_model"
# Set below 0.5 to retain texts that mix two known languages.
MIN_LANGUAGE_SCORE = 0.35


def _select_text_and_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Pack each row, exposing only ``text`` and the named columns, so operator output cannot overwrite input columns.

    The text is cleared in the packed row to avoid shuffling it twice.
    """
    packed = pack_rows(docs, **{name: col(name) for name in ("text", *names)})
    return packed.withColumn("row", col("row").withField("text", lit("")))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop texts that match no known language.

    Loads the identifier from ``language_model`` in the input directory, or trains one on the labelled documents.
    If neither is available, the score filter is skipped and texts are labelled ``und``. Null texts and texts
    without letters are always dropped. Duplicate rows are kept or dropped together.
    """
    model_path = f"{sf_dir}/{LANGUAGE_MODEL}"
    identifier = (
        LanguageIdentifier.load(spark, model_path)
        if HadoopFileSystem(spark).exists(model_path)
        else train_identifier(docs)
    )
    is_recognized = col("score") >= MIN_LANGUAGE_SCORE
    if not identifier.families:
        log.warning(
            "no document has a language label and %s does not exist, so no language is identified",
            model_path,
        )
        is_recognized = col("text").rlike(r"\p{L}")
    predictions = identify_languages(_select_text_and_columns(docs), identifier)
    return unpack_rows(
        predictions.filter(is_recognized), text=col("text"), lang=col("lang_pred")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, update ``n_chars`` if present, and drop documents left with no words.

    The first document containing such a line keeps it, so a widely mirrored article is not lost entirely. Retained
    exact duplicates remain identical so the next stage can detect them. Duplicate rows and texts that were already
    null or blank are preserved.
    """
    cleaned = remove_boilerplate(
        _select_text_and_columns(docs, "doc_id", "source"), keep_first=True
    )
    is_modified = col("n_removed") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        cleaned.filter(~is_modified | col("text").rlike(WORD_PATTERN)), **updates
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Duplicate rows cluster together, as do texts with no words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the default mixture weights, keeping its total size.

    An upsampled document repeats with the same id, and documents with no words are dropped. No tokenizer runs in the
    JVM, so size is measured in UTF-8 bytes, which approximate byte-level token counts better than words do.
    """
    docs_with_words = _select_text_and_columns(docs, "doc_id", "lang", "source").filter(
        col("text").rlike(WORD_PATTERN)
    )
    mixed = mix_to_weights(
        docs_with_words, jobs.build_mixture_levels(), tokens=octet_length("text")
    )
    return unpack_rows(mixed, text=col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ids, sequence and offset.

    Null text is treated as empty, and duplicate rows are numbered.
    """
    packed = pack_best_fit(jobs.tokenize_documents(docs), jobs.SEQUENCE_TOKENS)
    return packed.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subdirectory of ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. If it already contains completed stages, the run resumes after them. Raises ValueError
    if the input path or size has changed since the earlier run.
    """
    fs = HadoopFileSystem(spark)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "corpus"))
    input_path = table_path(sf_dir, "documents")
    marker_path = f"{warehouse.root}/_input.txt"
    fingerprint = f"{input_path} of {fs.size(input_path)} bytes"
    if not fs.exists(marker_path):
        fs.create_text(marker_path, fingerprint)
    if (saved_fingerprint := fs.read_text(marker_path)) != fingerprint:
        raise ValueError(
            f"{warehouse.root} holds the stages of {saved_fingerprint}; choose another folder for {fingerprint}"
        )

    docs = jobs.read_corpus_table(spark, sf_dir)
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and warehouse.exists(Table(name))
        docs = (
            warehouse.read(Table(name))
            if resuming
            else warehouse.replace(Table(name), stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="folder for the result of each stage; a stopped run goes on where it was",
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    options = parser.parse_args()
    run(
        build_session("martloom corpus", options.local_cores),
        options.input_dir,
        options.output_dir,
    )
