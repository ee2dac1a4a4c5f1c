"""Finding and removing benchmark passages in training documents.

Every window of ten consecutive words of a benchmark item is looked for in
every document.  The windows form a hash table that is broadcast: each window
is filed under its longest word, the one least likely to be common.  Documents
are split into words once, and only where a word is on file are the ten words
around it compared.  Everything runs as DataFrame functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
read as a-z.  An item of fewer than ten words is one window; an item without
words has none.  Null texts have no words.  Repeated rows get equal results.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasfold.llm.tables import saved, text_key

WINDOW_WORDS = 10
#: Windows in one broadcast table, about 200 MB; larger benchmarks take several passes over the documents.
BROADCAST_WINDOWS = 500_000

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word with the characters before it.
_PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What follows the last word.
_TAIL = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z"


def words_of(text: Column) -> Column:
    """The words of a text as an array, empty for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, _GAP), "")


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row (anchor, place, window, items) per distinct window; ``place`` is where its longest word stands."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(size)).alias("window")
    )
    longest = F.array_max(
        F.transform("window", lambda w, i: F.struct(F.length(w).alias("n"), w.alias("word"), i.alias("place")))
    )
    return (
        windows.groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
        .select(longest.alias("top"), "window", "items")
        .select(F.col("top.word").alias("anchor"), F.col("top.place").alias("place"), "window", "items")
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row (text_id, hit_words, items) for each distinct text that holds a benchmark window.

    ``hit_words`` are the numbers, from 0, of all words inside an occurrence.
    """
    windows = saved(benchmark_windows(benchmark, size))
    passes = 1 + windows.count() // BROADCAST_WINDOWS
    texts = documents.select(text_key().alias("text_id"), words_of(F.col("text")).alias("words"))
    positions = texts.select("text_id", "words", F.posexplode("words").alias("at", "word"))

    def scan(part: int) -> DataFrame:
        table = windows.where(F.pmod(F.hash("anchor"), F.lit(passes)) == part)
        same = (F.col("word") == F.col("anchor")) & (F.col("at") >= F.col("place"))
        same &= F.slice("words", F.greatest(F.col("at") - F.col("place") + 1, F.lit(1)), F.size("window")) == F.col("window")
        return positions.join(F.broadcast(table), same).select(
            "text_id", (F.col("at") - F.col("place")).alias("start"), F.size("window").alias("length"), "items"
        )

    found = reduce(DataFrame.union, [scan(part) for part in range(passes)])
    inside = F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    return (
        found.groupBy("text_id")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            "text_id",
            F.array_distinct(F.flatten(inside)).alias("hit_words"),
            F.array_distinct(F.flatten("items")).alias("items"),
        )
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, the words inside benchmark windows and the items they come from."""
    hits = benchmark_hits(documents, benchmark)
    counted = documents.select("doc_id", text_key().alias("text_id"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    items = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<string>")), lambda i: i.cast("string")))
    return counted.join(hits.withColumn("items", F.col("items").cast("array<string>")), "text_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("hit_words"), F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def remove_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hits = saved(benchmark_hits(documents, benchmark).select("text_id"))
    rows = documents.select(F.struct("*").alias("row"), text_key().alias("text_id"))
    return rows.join(hits, "text_id", "left_anti").select("row.*")


def remove_spans(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents; words inside benchmark windows are cut out, with the characters just before them."""
    hits = saved(benchmark_hits(documents, benchmark).select("text_id", "hit_words"))
    pieces = F.regexp_extract_all("row.text", F.lit(_PIECE), F.lit(0))
    left = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("hit_words", i)), "")
    cut = F.when(F.col("hit_words").isNull(), F.col("row.text")).otherwise(F.concat(left, F.regexp_extract("row.text", _TAIL, 0)))
    joined = documents.select(F.struct("*").alias("row"), text_key().alias("text_id")).join(hits, "text_id", "left")
    return joined.select(*[cut.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns])
