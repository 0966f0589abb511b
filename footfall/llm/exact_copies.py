"""Exact copies, found by comparing recipes of content-defined chunks. It uses built-in functions only.

A text is cut where its own content says so, and each distinct chunk gets an identifier that is verified
against the chunk's characters. Two texts are then equal exactly if their lists of identifiers are. Chunks
cross the network once, to be verified, and only after each task has dropped its repeats; everything after
that moves identifiers, which take about a hundredth of the space.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    col,
    collect_set,
    count_if,
    get,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.arrays import let
from footfall.llm.copy_groups import build_duplicate_groups
from footfall.llm.corpus import CheckpointManager, document_key, sanitise_text

# Up to the end of a sentence or line, or 256 characters where none comes.
_SEGMENT_PATTERN = r"[^.\n]{0,255}(?s:.)"


def normalise_text(text: Column | str = "text") -> Column:
    """A text as it is compared: null is empty, and A to Z, but no other letters, are in lower case."""

    def lower_case(whole: Column) -> Column:
        # Both give the same for ASCII, where the first is many times faster.
        is_ascii = length(whole) == octet_length(whole)
        return when(is_ascii, lower(whole)).otherwise(
            translate(whole, string.ascii_uppercase, string.ascii_lowercase)
        )

    return let(sanitise_text(text), lower_case)


def split_into_chunks(text: Column, chunk_bytes: int) -> Column:
    """A text as an array of one or more chunks of about ``chunk_bytes``, which joined give the text again.

    A segment's own hash decides whether a chunk ends after it, so an edit changes only the chunks around it.
    """

    def cut_after(segment: Column, index: Column) -> Column:
        return when(
            pmod(xxhash64(segment), chunk_bytes) < octet_length(segment), index + 1
        )

    def chunks_of(segments: Column) -> Column:
        def chunk(start: Column, end: Column) -> Column:
            return array_join(F.slice(segments, start + 1, end - start), "")

        return let(
            array_union(
                array_compact(transform(segments, cut_after)), array(size(segments))
            ),
            lambda ends: transform(
                ends, lambda end, index: chunk(zeroifnull(get(ends, index - 1)), end)
            ),
        )

    return let(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), chunks_of)


def find_exact_duplicate_groups(
    docs: DataFrame, chunk_bytes: int = 2048, digest_bits: int = 64
) -> DataFrame:
    """The groups of documents whose ``normalised`` texts are identical, for ``label_copies`` or ``drop_copies``.

    Null and empty texts form one group. Repeats of a document count towards the size of its group. The result
    does not depend on the two settings: chunks whose digests collide are told apart by their characters.
    """
    chunks = (
        docs.select(document_key().alias("document"), "text")
        .select(
            "document",
            posexplode_outer(split_into_chunks(normalise_text(), chunk_bytes)).alias(
                "position", "chunk"
            ),
        )
        .withColumn("digest", shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits))
    )
    with CheckpointManager(docs.sparkSession, "exact-copies") as steps:
        identified = chunks.join(
            steps.save(_find_digest_collisions(chunks)), ["digest", "chunk"], "left"
        )
        entry = struct(
            "position",
            struct("digest", zeroifnull("variant").alias("variant")).alias(
                "identifier"
            ),
        )
        recipes = identified.groupBy("document").agg(
            sort_array(collect_set(entry)).identifier.alias("recipe"),
            count_if(col("position") == 0).alias("rows"),
        )
        return steps.result(
            steps.save(build_duplicate_groups(steps.save(recipes), "recipe"))
        )


def _find_digest_collisions(chunks: DataFrame) -> DataFrame:
    """The few distinct chunks that share a digest, each with a ``variant`` number that completes its identifier."""
    by_digest = chunks.groupBy("digest").agg(collect_set("chunk").alias("chunks"))
    variants = posexplode(sort_array("chunks")).alias("variant", "chunk")
    return by_digest.filter(size("chunks") > 1).select("digest", variants)
