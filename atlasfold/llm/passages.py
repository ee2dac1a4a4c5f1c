"""Finding passages that several texts share, from seeds: keys that equal passages have at the same place.

1. Every text gives its seeds, a small share of its words: a key, a place, and
   a hash of all that stands around the place.
2. Keys that only one text has are dropped.
3. Where several texts have the same around a seed, that is a shared passage.
4. Of the seeds left, and of one for each such passage, the words around them
   are fetched from the texts.  The seeds of a key meet there and are compared.

A key with very many of these is cut into parts, and every two parts meet in a
task of their own, so no two seeds of a key miss each other.  Passages are
ranges of words, counted from 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasfold.llm.components import connected_components
from atlasfold.llm.decontamination import words_of
from atlasfold.llm.tables import distinct_texts, one_text_each, saved, text_key
from atlasfold.llm.words import Words, by_bytes, mix, range_hashes, split_words, whole_groups

PASSAGE_WORDS = 50
#: Seeds of a key that meet in one task, about 20 MB.
GROUP_SEEDS = 50_000
#: Row, first value, end, the other text.
Meeting = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Method:
    """How an operator chooses and compares seeds."""

    #: The values that are compared, such as words or shingles, and each row's first one.
    values: Callable[[Words], tuple[np.ndarray, np.ndarray]]
    #: Row, key and place of each seed, and how many values before the place and from it on belong to its surroundings.
    seeds: Callable[[Words], tuple[np.ndarray, ...]]
    #: From the group, lowest and highest text, and surroundings of seeds: what seeds of one group share.
    meetings: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[Meeting]]
    #: The most values before a place and from it on, below 256.
    left: int
    right: int
    #: Values of the shortest passage; it has PASSAGE_WORDS words.
    width: int


def batch_of(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def all_seeds(documents: DataFrame, method: Method) -> DataFrame:
    """(key, text_id, place, same) of every seed; ``place`` also holds the extent of the surroundings in its low 16 bits."""

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=1 << 21):
            words = split_words(batch.column("text"))
            values, first = method.values(words)
            row, key, place, before, after = method.seeds(words)
            at = first[row] + place
            same = mix(range_hashes(values, at - before, at + after) + (before * 256 + after).astype(np.uint64))
            packed = (place << 16) | (before << 8) | after
            yield batch_of(key=key.view(np.int64), text_id=batch.column("text_id").to_numpy()[row], place=packed, same=same.view(np.int64))

    schema = "key long, text_id long, place long, same long"
    return distinct_texts(documents).mapInArrow(seeded, schema)


def shared_passages(documents: DataFrame, method: Method) -> DataFrame:
    """(text_id, first_word, end_word, other_id): passages that each text shares with another one, overlaps with the same one merged."""
    every = saved(all_seeds(documents, method))
    keys = every.groupBy("key").agg(F.min("text_id").alias("lowest"), F.max("text_id").alias("highest"))
    found = saved(every.join(keys.where("lowest < highest").select("key"), "key"))
    alike = found.groupBy("key", "same").agg(
        F.min("text_id").alias("lowest"), F.max("text_id").alias("highest"), F.min_by("place", "text_id").alias("place"), F.count("*").alias("n")
    )
    alike = saved(alike)
    place, before, after = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    other = F.when(F.col("text_id") == F.col("lowest"), F.col("highest")).otherwise(F.col("lowest")).alias("other_id")
    extra = PASSAGE_WORDS - method.width
    enough = (F.col("lowest") < F.col("highest")) & (before + after >= method.width)
    equal = found.join(alike.where(enough).select("key", "same", "lowest", "highest"), ["key", "same"]).select(
        "text_id",
        (place - before).alias("first_word"),
        (place + after + extra).alias("end_word"),
        other,
    )
    kinds = alike.select("key", F.col("lowest").alias("text_id"), "highest", "place")
    within = alike.where("lowest = highest and n > 1").select("key", "same", F.col("place").alias("met_at"))
    again = found.join(within, ["key", "same"]).where("place != met_at").select("text_id", "place", "met_at")
    return merged(equal.union(compared(documents, kinds, again, method)))


def compared(documents: DataFrame, kinds: DataFrame, again: DataFrame, method: Method) -> DataFrame:
    """(text_id, first_word, end_word, other_id): what texts share around seeds with different surroundings.

    ``kinds`` has one seed for each kind of surroundings, with the lowest and the
    ``highest`` text that have it; ``again`` has the further places where a
    single text has the same around as where its seed stands, ``met_at``.
    """
    extra = PASSAGE_WORDS - method.width
    groups = kinds.groupBy("key").agg(F.min("text_id").alias("first_text"), F.max("highest").alias("last_text"), F.count("*").alias("n"))
    parts = F.when(F.col("n") > GROUP_SEEDS, F.ceil(2 * F.col("n") / GROUP_SEEDS)).otherwise(1).cast("int").alias("parts")
    groups = groups.where("n > 1 and first_text < last_text").select("key", parts)
    seed = F.struct("key", "place", "parts", "highest")
    wanted = saved(kinds.join(groups, "key").groupBy("text_id").agg(F.collect_set(seed).alias("seeds")))

    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=1 << 21):
            lists = batch.column("seeds")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            own = dict(zip(("key", "place", "parts", "highest"), lists.flatten().flatten()))
            values = surroundings(*method.values(split_words(batch.column("text"))), row, own["place"].to_numpy(), method)
            edges = pa.py_buffer((np.arange(len(values) + 1) * values.shape[1] * 4).astype(np.int32))
            around = pa.Array.from_buffers(pa.binary(), len(values), [None, edges, pa.py_buffer(values)])
            columns = [own["key"], own["parts"], own["highest"], pa.array(batch.column("text_id").to_numpy()[row]), own["place"], around]
            yield pa.RecordBatch.from_arrays(columns, ["key", "parts", "highest", "text_id", "place", "around"])

    schema = "key long, parts int, highest long, text_id long, place long, around binary"
    placed = wanted.join(one_text_each(documents, wanted), "text_id").mapInArrow(surrounded, schema)
    met = placed.withColumn("group", F.explode(part_pairs("key", "parts", F.xxhash64("text_id", "place"))))
    met = met.select("group", "text_id", "highest", "place", "around").repartition("group").sortWithinPartitions("group")

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", enough=1 << 22):
            group, text, highest, place = (table.column(c).to_numpy() for c in ("group", "text_id", "highest", "place"))
            around = b"".join(table.column("around").to_pylist())
            values = np.frombuffer(around, dtype=np.uint32).reshape(len(text), -1)
            for one, start, end, other_id in method.meetings(group, text, highest, values):
                begin = (place[one] >> 16) - method.left
                yield batch_of(text_id=text[one], first_word=begin + start, end_word=begin + end + extra, other_id=other_id, place=place[one])

    met = saved(met.mapInArrow(matched, "text_id long, first_word long, end_word long, other_id long, place long"))
    # What a text shares at one place, it shares wherever it has the same around.
    shift = (F.shiftright("place", 16) - F.shiftright("met_at", 16)).alias("shift")
    again = again.select("text_id", F.col("met_at").alias("place"), shift).distinct()
    moved = met.join(again, ["text_id", "place"]).select("text_id", F.col("first_word") + F.col("shift"), F.col("end_word") + F.col("shift"), "other_id")
    return met.drop("place").union(moved)


def passage_classes(documents: DataFrame, method: Method) -> DataFrame:
    """(doc_id, first_word, end_word, class_id): each document's passages that other documents share, overlapping ones merged.

    Documents that share a passage are of one class, named by its lowest doc_id.
    A text that several documents have is, if it is long enough, one passage.
    """
    place, before, after = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255), F.col("place").bitwiseAND(255)
    found = seeds_in_several_texts(all_seeds(documents, method))
    equal = found.where((F.col("lowest") < F.col("highest")) & (before + after >= method.width)).select(
        "text_id",
        (place - before).alias("first_word"),
        (place + after + PASSAGE_WORDS - method.width).alias("end_word"),
        F.col("lowest").alias("other_id"),
    )
    again = found.where("lowest = highest and nth > 1").select("text_id", "place", "met_at")
    spans = equal.union(saved(compared(documents, found.where("nth = 1"), again, method)))
    roots = connected_components(saved(spans.select(F.col("text_id").alias("a"), F.col("other_id").alias("b")).distinct()))

    narrow = documents.select("doc_id", text_key().alias("text_id"), F.octet_length("text").alias("bytes"))
    texts = saved(narrow.groupBy("text_id").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n"), F.max("bytes").alias("bytes")))
    copied = texts.where((F.col("n") > 1) & (F.col("bytes") >= 2 * PASSAGE_WORDS - 1))
    whole = one_text_each(documents, copied).select("text_id", F.lit(0).cast("long"), F.size(words_of(F.col("text"))).cast("long").alias("end_word"))
    passages = merged(spans.drop("other_id").union(whole.where(F.col("end_word") >= PASSAGE_WORDS)), "text_id")

    rooted = texts.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left").select("text_id", "lowest", F.coalesce("root", "text_id").alias("root"))
    names = rooted.groupBy("root").agg(F.min("lowest").alias("class_id"))
    named = saved(passages.join(rooted, "text_id").join(names, "root").select("text_id", "first_word", "end_word", "class_id"))
    return narrow.select("doc_id", "text_id").join(named, "text_id").drop("text_id")


def seeds_in_several_texts(seeds: DataFrame) -> DataFrame:
    """The seeds whose key several texts have, each with what is known of those with the same surroundings.

    ``lowest`` and ``highest`` are the texts that have them; ``nth`` numbers the
    seeds, and ``met_at`` is the place of the first.
    """
    # In this order each group below is read as it comes, after a single shuffle.
    ordered = seeds.repartition("key").sortWithinPartitions("key", "same", "text_id", "place")
    of_key, alike = Window.partitionBy("key"), Window.partitionBy("key", "same")
    several = ordered.withColumn("several", F.min("text_id").over(of_key) < F.max("text_id").over(of_key)).where("several").drop("several")
    in_turn = alike.orderBy("text_id", "place")
    facts = {"nth": F.row_number().over(in_turn), "met_at": F.first("place").over(in_turn)}
    facts |= {"lowest": F.min("text_id").over(alike), "highest": F.max("text_id").over(alike)}
    return saved(several.withColumns(facts).drop("same"))


def part_pairs(key: str, parts: str, number: Column) -> Column:
    """The groups that a row of ``key`` joins, so that it meets the rows of all ``parts``; ``number`` tells its own part."""
    own = F.pmod(number, F.col(parts)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col(parts) - 1), lambda part: (part != own) | (F.col(parts) == 1))
    return F.transform(others, lambda part: F.xxhash64(key, F.least(part, own), F.greatest(part, own)))


def surroundings(values: np.ndarray, first: np.ndarray, row: np.ndarray, place: np.ndarray, method: Method) -> np.ndarray:
    """A matrix of the 32-bit values around each place; 0 where the surroundings have ended."""
    offset = np.arange(-method.left, method.right)
    at = (first[row] + (place >> 16))[:, None] + offset
    there = (offset >= -((place >> 8) & 255)[:, None]) & (offset < (place & 255)[:, None])
    return np.where(there, values[np.clip(at, 0, len(values) - 1)].astype(np.uint32) | np.uint32(1), np.uint32(0))


def merged(spans: DataFrame, *by: str) -> DataFrame:
    """Overlapping or touching spans as one, for each text and other text or as ``by`` says."""
    by = by or ("text_id", "other_id")
    once = spans.select(*by, "first_word", "end_word").distinct()
    order = Window.partitionBy(*by).orderBy("first_word", "end_word")
    reach = F.max("end_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = once.withColumn("opens", (F.coalesce(reach, F.lit(-1)) < F.col("first_word")).cast("int"))
    counted = opens.withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    together = counted.groupBy(*by, "passage")
    return together.agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")).drop("passage")


def document_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """(doc_id, first_word, end_word, other_doc_id) per document, passage and other text.

    other_doc_id is the lowest id among the documents of the other text.  A text
    that several documents have is, if it is long enough, a passage of its own
    as a whole, beside those it shares with other texts.  It is shared with the
    lowest of these documents; for that one, with the highest.
    """
    passages = saved(passages)
    narrow = documents.select("doc_id", text_key().alias("text_id"), F.octet_length("text").alias("bytes"))
    ids = F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest")
    texts = saved(narrow.groupBy("text_id").agg(*ids, F.count("*").alias("n"), F.max("bytes").alias("bytes")))
    copied = texts.where((F.col("n") > 1) & (F.col("bytes") >= 2 * PASSAGE_WORDS - 1))
    sizes = one_text_each(documents, copied).select("text_id", F.size(words_of(F.col("text"))).cast("long").alias("end_word"))
    whole = sizes.where(F.col("end_word") >= PASSAGE_WORDS).join(texts, "text_id")
    whole = whole.select("text_id", F.lit(0).cast("long").alias("first_word"), "end_word", F.col("lowest").alias("other_doc_id"), "highest")
    names = texts.select(F.col("text_id").alias("other_id"), F.col("lowest").alias("other_doc_id"))
    found = passages.join(names, "other_id").drop("other_id").withColumn("highest", F.col("other_doc_id"))
    other = F.when(F.col("doc_id") == F.col("other_doc_id"), F.col("highest")).otherwise(F.col("other_doc_id")).alias("other_doc_id")
    found = saved(found.unionByName(whole))
    return narrow.select("doc_id", "text_id").join(found, "text_id").select("doc_id", "first_word", "end_word", other)
