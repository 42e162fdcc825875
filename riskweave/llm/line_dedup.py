"""Removing passages that a document shares with an earlier one.

Single lines are often common: headings, notices, phrases.  So documents meet through rare
hashes, those of neighbouring lines that together have as many words as a passage: for each
line the shortest such stretch that begins there, and the shortest that ends there.  Every
common passage is covered by stretches like these.  A stretch found in several documents
links each later one to the earliest, so any number of holders gives as many links.

The stretches that two documents share are then aligned by patience sorting: taken in the
order of the later document, each goes to the rising run of places in the earlier one that
it continues best.  Stretches that follow each other in both documents form a block, and
blocks are deleted from the later document.  Passages in another order or repeated ones
make runs of their own, so they go as well.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import text_slices
from riskweave.llm.spans import texts_between
from riskweave.session import ensure_checkpoint_dir

#: Words that a common block must have to be deleted.  Shorter ones are usual phrases and notices.
BLOCK_WORDS = 30
#: A hash that more than this share of all stretches have is joined without a shuffle.
COMMON_SHARE = 1 / 5000

BLOCKS = "array<struct<start: int, end: int, lines: int>>"
STRETCH = "hash binary, first int, top int, bottom int, start int, end int"


def stretches(text: str, block_words: int) -> Iterator[tuple]:
    """Stretches of lines with at least ``block_words`` words, as STRETCH.

    ``first`` counts lines that aren't blank.  ``top`` to ``bottom`` counts all lines and
    ``start`` to ``end`` characters; both include blank lines that follow.
    """
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    words = np.cumsum([0] + [len(lines[i].split()) for i in filled])
    if words[-1] < block_words:
        return
    hashes = [hashlib.blake2b(lines[i].strip().encode("utf-8", "replace"), digest_size=16).digest() for i in filled]
    starts = np.cumsum([0] + [len(line) + 1 for line in lines])
    begin = np.searchsorted(words, words[words <= words[-1] - block_words] + block_words)
    end = np.searchsorted(words, words[words >= block_words] - block_words, "right") - 1
    found = {(first, int(last)) for first, last in enumerate(begin)}
    found |= {(int(first), last) for last, first in enumerate(end, len(words) - len(end))}
    for first, last in sorted(found):
        top, bottom = filled[first], filled[last] if last < len(filled) else len(lines)
        joined = hashlib.blake2b(b"".join(hashes[first:last]), digest_size=16).digest()
        yield joined, first, top, bottom, int(starts[top]), int(starts[bottom])


def align(shared: list[tuple]) -> list[tuple]:
    """Blocks that two documents share, as (top, bottom, start, end) in the later one.

    ``shared`` has the first line in the earlier and in the later document of each common
    stretch, and its top, bottom, start and end.
    """
    longest = {}
    for earlier, later, *place in sorted(shared):
        longest[later, earlier] = place
    tops: list[int] = []  # the last place of each rising run in the earlier document, sorted
    runs: list[tuple] = []  # the last place in the later document and the block there
    blocks = []
    for (later, earlier), place in sorted(longest.items()):
        run = max(bisect_left(tops, earlier) - 1, 0)
        rises = bool(tops) and tops[run] < earlier
        if rises and (tops[run] + 1, runs[run][0] + 1) == (earlier, later):
            block = runs[run][1]
            block[1], block[3] = max(block[1], place[1]), max(block[3], place[3])
        else:
            block = list(place)
            blocks.append(block)
        tops[run : run + rises], runs[run : run + rises] = [earlier], [(later, block)]
    return [tuple(block) for block in blocks]


def merged(blocks: list[tuple]) -> list[dict]:
    """``blocks`` with several earlier documents, put together where they touch or overlap."""
    whole: list[list] = []
    for top, bottom, start, end in sorted(blocks):
        if whole and top <= whole[-1][1]:
            whole[-1][1], whole[-1][3] = max(whole[-1][1], bottom), max(whole[-1][3], end)
        else:
            whole.append([top, bottom, start, end])
    return [{"start": start, "end": end, "lines": bottom - top} for top, bottom, start, end in whole]


def _stretches(docs: DataFrame, block_words: int) -> DataFrame:
    document = docs.schema["document"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [list(stretches(text, block_words)) for text in part.column("text").to_pylist()]
            owner = np.repeat(np.arange(part.num_rows), [len(rows) for rows in found])
            columns = list(zip(*(row for rows in found for row in rows))) or [[]] * len(types)
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([part.column("document").take(pa.array(owner)), *arrays], names=names)

    names = ["document", *(field.split()[0] for field in STRETCH.split(", "))]
    types = [pa.binary()] + [pa.int32()] * (len(names) - 2)
    return docs.select("document", "text").mapInArrow(run, f"document {document}, {STRETCH}")


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(document, stretches shared with any partner) to (document, blocks)."""
    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "lines": pa.int32()}))
    for batch in batches:
        found = []
        for rows in batch.column("shared").to_pylist():
            partners = defaultdict(list)
            for row in rows:
                partner, *places = row.values()
                partners[tuple(partner.values())].append(tuple(places))
            found.append(merged([block for shared in partners.values() for block in align(shared)]))
        yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(found, kind)], names=["document", "blocks"])


def repeated_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``document`` and ``blocks``: the places (``start``, ``end``, ``lines``) shared with earlier ones.

    ``docs`` has ``document``, a struct that sorts earlier documents first, and ``text``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = _stretches(docs, block_words).checkpoint()
    holders = (
        found.groupBy("hash")
        .agg(F.min(F.struct("document", "first")).alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
        .checkpoint()
    )
    # fewer than 1 / COMMON_SHARE hashes can be this common
    common = F.col("n") > found.count() * COMMON_SHARE
    known = holders.where(common).select("hash", F.col("holder").alias("known"))
    marked = found.join(F.broadcast(known), "hash", "left")
    others = marked.where("known is null").drop("known").join(holders.where(~common).drop("n"), "hash")
    shared = marked.where("known is not null").withColumnRenamed("known", "holder").unionByName(others)
    place = F.struct(
        F.col("holder.document").alias("partner"), F.col("holder.first").alias("earlier"), "first", "top", "bottom", "start", "end"
    )
    return (
        shared.where(F.col("document") != F.col("holder.document"))
        .groupBy("document")
        .agg(F.collect_set(place).alias("shared"))
        .mapInArrow(_aligned, f"document {docs.schema['document'].dataType.simpleString()}, blocks {BLOCKS}")
    )


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with common blocks deleted from ``text``, and ``n_removed``, the lines deleted.

    A document is later than those with a smaller ``doc_id``, or with the same one and a
    smaller digest of the text; documents without an id come first.  A block is deleted only
    if one earlier document holds all its lines in a row, blank ones aside.  Blank lines
    after deleted ones go too.  A text of which nothing is left becomes empty; null texts
    stay null.  Rows with equal id and text are one document here and change alike.  An
    existing ``n_removed`` is replaced, other columns are kept.
    """
    key = F.struct(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(F.col(text)).alias("digest"),
    )
    rows = docs.drop("n_removed").select(F.struct("*").alias("row"), F.col(text).alias("text"), key.alias("document"))
    found = repeated_blocks(rows.where("text is not null").select("document", "text"), block_words)
    # a block at the end takes the line break before it along
    last = lambda block: block["end"] > F.length("text")
    spans = F.transform(
        "blocks",
        lambda block: F.struct(
            F.when(last(block), F.greatest(block["start"] - 1, F.lit(0))).otherwise(block["start"]).alias("start"),
            F.least(block["end"], F.length("text")).alias("end"),
        ),
    )
    left = F.array_join(texts_between(F.col("text"), F.col("spans")), "")
    edited = rows.join(found, "document", "left").withColumn("spans", spans)
    lines = F.aggregate("blocks", F.lit(0), lambda total, block: total + block["lines"])
    return edited.select(
        F.col("row").withField(text, F.when(F.col("spans").isNotNull(), left).otherwise(F.col("text"))).alias("row"),
        F.coalesce(lines, F.lit(0)).alias("n_removed"),
    ).select("row.*", "n_removed")
