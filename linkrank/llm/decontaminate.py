"""Find benchmark items inside documents with a positional inverted index.

The index holds a posting (document, position) for every occurrence of a word that a benchmark
item contains.  A phrase is found from its rarest words: their posting lists, each shifted by the
word's place in the item, are intersected, and the few places left are compared word by word.
Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import hinted, join_documents, keyed_rows, once, read_table, text_hash
from linkrank.session import materialize

# ASCII characters that separate words; every other character belongs to a word.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The index keeps each document's word count as a posting of this term, which is never a word.
LENGTH_TERM = ""


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items with at least one word: item (a key), item_id, item_words, n_item."""
    return (
        benchmark.select(
            F.xxhash64("item_id", "text").alias("item"),
            F.col("item_id").cast("string").alias("item_id"),
            words_of(F.col("text")).alias("item_words"),
        )
        .distinct()
        .withColumn("n_item", F.size("item_words"))
        .filter("n_item > 0")
    )


def positional_index(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Postings (doc_id, text_hash, position, term) of the items' words, as a kept table.

    Each document also has one posting of LENGTH_TERM, whose position is its number of words.
    """
    vocabulary = items.select(F.explode("item_words").alias("term")).unionByName(
        items.sparkSession.range(1).select(F.lit(LENGTH_TERM).alias("term"))
    )
    postings = documents.select(
        "doc_id",
        text_hash().alias("text_hash"),
        F.posexplode(F.array_append(words_of(F.col("text")), LENGTH_TERM)).alias("position", "term"),
    )
    return materialize(postings.join(hinted(vocabulary.distinct()), "term"))


def rare_probes(index: DataFrame, items: DataFrame, window: int, terms: int) -> DataFrame:
    """The item positions to look up: the ``terms`` rarest words of every window of an item.

    Windows that hold a word which no document contains can't occur and are left out.
    """
    frequency = index.groupBy("term").agg(F.count("*").alias("frequency"))
    length = F.least(F.lit(window), "n_item")
    places = items.select("item", "n_item", F.posexplode("item_words").alias("place", "term"))
    windows = places.join(frequency, "term", "left").select(
        "item",
        "place",
        "term",
        F.least(F.lit(terms), "n_item").alias("needed"),
        F.coalesce("frequency", F.lit(0)).alias("frequency"),
        F.explode(
            F.sequence(F.greatest(F.lit(0), F.col("place") - length + 1), F.least("place", F.col("n_item") - length))
        ).alias("first"),
    )
    of_window = Window.partitionBy("item", "first")
    return (
        windows.withColumn("rarest", F.min("frequency").over(of_window))
        .withColumn("rank", F.row_number().over(of_window.orderBy("frequency", "place")))
        .filter((F.col("rarest") > 0) & (F.col("rank") <= terms))
        .select("item", "place", "term", "needed")
        .distinct()
    )


def aligned_places(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Intersect the shifted posting lists: (doc_id, text_hash, item, shift, found, needed).

    ``shift`` is where the item's first word would stand in the document, and ``found`` the number
    of probed words that stand where this shift puts them.
    """
    return (
        index.join(hinted(probes), "term")
        .groupBy("doc_id", "text_hash", "item", (F.col("position") - F.col("place")).alias("shift"))
        .agg(F.count("*").alias("found"), F.first("needed").alias("needed"))
    )


def _runs(words: Column, shift: Column, window: int) -> Column:
    """Maximal ranges [begin, end) of a document's words that windows of the shifted item cover."""
    length = F.least(F.lit(window), F.col("n_item"))

    def equal(first: Column) -> Column:
        begin = shift + first
        ours = F.slice(words, F.greatest(begin, F.lit(0)) + 1, length)
        return (begin >= 0) & (ours == F.slice("item_words", first + 1, length))

    def ranges(found: Column) -> Column:
        begins = F.filter(found, lambda x: ~F.array_contains(found, x - 1))
        ends = F.filter(found, lambda x: ~F.array_contains(found, x + 1))
        return F.zip_with(begins, ends, lambda b, e: F.struct((shift + b).alias("begin"), (shift + e + length).alias("end")))

    return once(F.filter(F.sequence(F.lit(0), F.col("n_item") - length), equal), ranges)


def phrase_matches(
    documents: DataFrame, items: DataFrame, index: DataFrame, window: int = 10, terms: int = 2
) -> DataFrame:
    """Exact occurrences of ``window`` consecutive item words in documents.

    Rows are (doc_id, text_hash, item_id, begin, end): a maximal range of document words that
    occurrences of the item's windows cover.  An item of fewer words is a single window.  A text is
    split into words once for each item that may occur in it, however many places it has.
    """
    places = (
        aligned_places(index, rare_probes(index, items, window, terms))
        .filter("found >= needed")
        .groupBy("doc_id", "text_hash", "item")
        .agg(F.collect_list("shift").alias("shifts"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(F.struct("item", "shifts")).alias("places"))
    )
    places = hinted(materialize(places))
    texts = documents.select("doc_id", text_hash().alias("text_hash"), "text")
    runs = once(words_of(F.col("text")), lambda words: F.flatten(F.transform("shifts", lambda shift: _runs(words, shift, window))))
    return (
        join_documents(texts, places)
        .select("doc_id", "text_hash", "text", F.explode("places").alias("at"))
        .select("doc_id", "text_hash", "text", "at.item", "at.shifts")
        .join(hinted(items), "item")
        .select("doc_id", "text_hash", "item_id", F.explode(runs).alias("run"))
        .select("doc_id", "text_hash", "item_id", "run.begin", "run.end")
        .distinct()
    )


def proximity_matches(
    items: DataFrame, index: DataFrame, window: int = 10, terms: int = 2, slack: int = 5, share: float = 0.8
) -> DataFrame:
    """Items whose rare words stand near their places in a document, though others lie between.

    Rows are (doc_id, text_hash, item_id, shift, found, probed): at least ``share`` of the item's
    probed words are found at shifts that differ by at most ``slack`` words.
    """
    probes = materialize(rare_probes(index, items, window, terms))
    near = (
        Window.partitionBy("doc_id", "text_hash", "item").orderBy("shift").rangeBetween(0, slack)
    )
    best = Window.partitionBy("doc_id", "text_hash", "item").orderBy(F.desc("found"), "shift")
    probed = probes.groupBy("item").agg(F.count("*").alias("probed"))
    return (
        aligned_places(index, probes)
        .withColumn("found", F.sum("found").over(near))
        .withColumn("rank", F.row_number().over(best))
        .filter("rank = 1")
        .join(probed, "item")
        .filter(F.col("found") >= share * F.col("probed"))
        .join(items.select("item", "item_id"), "item")
        .select("doc_id", "text_hash", "item_id", "shift", "found", "probed")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row for each document: how much of it occurs in benchmark items, and in which.

    Columns: doc_id, text_hash, n_words, n_hit (words inside an occurrence of an item's window),
    n_items, item_ids (sorted as strings) and contaminated.  A null or empty text has no words.
    Repeated rows each keep their row.  Items without an id count as hits but have no id to list.
    Other columns of either table are ignored.
    """
    items = materialize(benchmark_items(benchmark))
    index = positional_index(documents, items)
    earlier = Window.partitionBy("doc_id", "text_hash").orderBy("begin", "end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hits = (
        phrase_matches(documents, items, index, window)
        .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("begin", covered)))
        .groupBy("doc_id", "text_hash")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    lengths = index.filter(F.col("term") == LENGTH_TERM)
    return (
        join_documents(lengths, hits, "left")
        .select(
            "doc_id",
            "text_hash",
            F.col("position").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        .withColumn("n_items", F.size("item_ids").cast("long"))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` without those that hold a benchmark item's words, ``window`` in a row."""
    found = contamination(documents, benchmark, window).filter("contaminated").select("doc_id", "text_hash")
    return join_documents(keyed_rows(documents), hinted(materialize(found)), "left_anti").select("row.*")


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's overlap with the benchmark items, by windows of ten words."""
    found = contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
