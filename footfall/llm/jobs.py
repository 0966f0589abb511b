"""Corpus jobs. Each applies one operator with its default settings to a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from footfall.llm.chats import format_chats
from footfall.llm.copy_groups import label_duplicates
from footfall.llm.corpus import read_conversations, read_documents, sanitise_text
from footfall.llm.exact_copies import find_exact_duplicate_groups, normalise_text
from footfall.llm.fingerprints import Fingerprinter, fingerprint_to_hex
from footfall.llm.languages import fit_language_model
from footfall.llm.mixing import with_mix_schedule
from footfall.llm.near_copies import NearDuplicateFinder
from footfall.llm.packing import SequencePacker
from footfall.llm.secret_scan import SECRET_PATTERNS, find_secret_spans
from footfall.llm.token_counts import (
    max_chars_within_budget,
    prefix_token_counts,
    count_tokens,
)
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.vocabulary import Vocabulary
from footfall.sinks.scratch import resolve_output_dir


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint as a hex string."""
    docs = read_documents(spark, data_dir).withColumn(
        "fingerprint", Fingerprinter().of("text")
    )
    return docs.select("doc_id", fingerprint_to_hex("fingerprint").alias("fingerprint"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of a longer one as ChatML, with assistant spans as ``start:end``."""
    chats = format_chats(read_conversations(spark, data_dir))
    return chats.withColumn(
        "trained_spans", _format_spans(col("trained_spans"), "start", "end")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, with a third of the corpus ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_language_model(docs.filter(~held_out))
    return docs.withColumn("found", model.identify("text")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans(col("found.spans"), "lang", "start", "end").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the canonical document among its exact duplicates, ignoring ASCII case."""
    docs = read_documents(spark, data_dir)
    labelled = label_duplicates(
        docs.withColumn("text_sha256", sha2(normalise_text(), 256)),
        find_exact_duplicate_groups(docs),
    )
    return labelled.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downweights large sources, and whether it is included."""
    return with_mix_schedule(read_documents(spark, data_dir)).select(
        "doc_id", "source", "mix.*"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as encoded token ids and return an index of the files with checksums of the decoded ids."""
    path = (resolve_output_dir(spark, output_dir) / "tokens").path
    write_token_files(
        read_documents(spark, data_dir),
        path,
        Vocabulary.load(spark, tokenizer, tokenizer_dir),
        end_id,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its near-duplicate cluster, identified by the canonical document's id."""
    docs = read_documents(spark, data_dir)
    return label_duplicates(docs, NearDuplicateFinder().groups(docs)).select(
        "doc_id",
        col("keep_id").alias("class_id"),
        col("group_size").alias("class_size"),
        "kept",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secret spans in each document, with counts and a digest of those matching a known pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return (
        read_documents(spark, data_dir)
        .withColumn("spans", find_secret_spans("text"))
        .select(
            "doc_id",
            *[
                size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in known_kinds
            ],
            sha2(
                _format_spans(filter_spans(*known_kinds), "kind", "start", "end"), 256
            ).alias("base_sha256"),
            _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
        )
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its ids."""
    pieces = SequencePacker().pack(
        read_documents(spark, data_dir),
        Vocabulary.load(spark, tokenizer, tokenizer_dir),
        end_id,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's token count, whether it exceeds ``limit``, and how many characters fit within it."""
    counts = col("counts")
    return (
        read_documents(spark, data_dir)
        .withColumn(
            "counts",
            prefix_token_counts(
                "text", Vocabulary.load(spark, tokenizer, tokenizer_dir)
            ),
        )
        .select(
            "doc_id",
            octet_length(sanitise_text()).cast("long").alias("n_bytes"),
            count_tokens(counts).alias("n_tokens"),
            (count_tokens(counts) > limit).alias("over_limit"),
            max_chars_within_budget(counts, limit).alias("chars_within_limit"),
        )
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between the fields of each span."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", *[span[name] for name in fields])),
        ",",
    )
