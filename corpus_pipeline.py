"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the data directory. All but the last return
a subset of their input rows, unchanged, including extra columns of any name. No stage depends on cleaning done
upstream. Each processes texts of any length without truncation and returns no rows for an empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from footfall.llm.copy_groups import drop_duplicates
from footfall.llm.corpus import CheckpointManager, read_documents
from footfall.llm.exact_copies import find_exact_duplicate_groups
from footfall.llm.languages import fit_language_model, filter_by_language_score
from footfall.llm.mixing import select_mixed_documents
from footfall.llm.near_copies import NearDuplicateFinder
from footfall.llm.packing import SequencePacker
from footfall.llm.vocabulary import Vocabulary

TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts with no letters or no dominant language.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still scored; other
    nulls have no effect. Duplicate rows are kept or dropped together. Ties go to the more frequent language.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, ignoring ASCII case, and keep the row with the largest id.

    Null and empty texts form one group, and null ids sort lowest. Ties on id and text are broken by the
    remaining columns, so exactly one row is kept.
    """
    return drop_duplicates(docs, find_exact_duplicate_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest id in each group of near-duplicates.

    Null, empty and blank texts form one group, and texts under five words match only if their words are identical.
    Null ids sort lowest. Ties on id and text are broken by the remaining columns, so exactly one row is kept.
    """
    return drop_duplicates(docs, NearDuplicateFinder().groups(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, treating null as a source, and downsample the large ones to their target weight.

    Every source keeps at least one row. A null or empty text counts as one character, a null id is treated like
    any other id, and duplicate rows are counted separately and placed consecutively.
    """
    return select_mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each contiguous batch of the mix independently, so its sequences preserve the target source proportions.

    A null or empty text yields only the end token, and long texts are split into chunks. Rows with null or duplicate
    ids are all packed. If sequences tie on cost, the chunk goes to the first. Only id and text are read.
    """
    packer = SequencePacker()
    chunks = packer.pack(
        docs, Vocabulary.load(spark, TOKENIZER), END_ID, batch=packer.in_stored_order()
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each output to the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    with CheckpointManager(spark, "corpus") as checkpoints:
        for _, stage in PIPELINE_STAGES:
            docs = checkpoints.save(stage(spark, docs, sf_dir))
            checkpoints.keep_only(docs)
        return checkpoints.result(docs)
