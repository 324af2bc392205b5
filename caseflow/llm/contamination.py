"""Find benchmark passages in training documents with a positional inverted index.

The index stores a posting (term, doc_id, pos) for each occurrence of a benchmark
term.  A passage is looked up from the rarest terms of each of its windows:
their postings, shifted by the terms' offsets, are intersected first, and only
the few alignments left are checked against the postings of all other terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.text import lower_ascii, small_side, stored

# Words are runs of letters and digits; every non-ASCII character counts as a letter.
TERM_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """Array of the lower-cased words of ``text``; null has none."""
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), TERM_GAP), lambda t: t != "")


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Stored postings (term, doc_id, pos) of the ``vocabulary`` (term) in ``docs``."""
    words = docs.select("doc_id", F.posexplode(terms(F.col("text"))).alias("pos", "term"))
    return stored(words.join(small_side(vocabulary), "term", "left_semi").select("term", "doc_id", "pos"))


def item_terms(items: DataFrame) -> DataFrame:
    """Stored rows (text_id, item_id, n, i, term) for each word of each item.

    Items that repeat as a whole are taken once; ``text_id`` tells apart
    different texts under one item_id.  A null item_id is an empty one.
    """
    distinct = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    words = distinct.select(F.monotonically_increasing_id().alias("text_id"), "item_id", terms(F.col("text")).alias("words"))
    return stored(words.select("text_id", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("i", "term")))


def window_anchors(words: DataFrame, frequency: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window of ``window`` words: (text_id, i1, term1, i2, term2).

    An item shorter than a window is one window.  A window of one word has
    that word twice.
    """
    ahead = Window.partitionBy("text_id").orderBy("i").rowsBetween(0, window - 1)
    word = F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "i", "term")
    rarest = F.slice(F.array_sort(F.collect_list(word).over(ahead)), 1, 2)
    return (
        words.join(frequency, "term", "left")
        .select("text_id", "i", "n", rarest.alias("r"))
        .where(F.col("i") <= F.greatest(F.col("n") - window, F.lit(0)))
        .select("text_id", F.col("r")[0].alias("a"), F.element_at("r", -1).alias("b"))
        .select("text_id", F.col("a.i").alias("i1"), F.col("a.term").alias("term1"), F.col("b.i").alias("i2"), F.col("b.term").alias("term2"))
        .distinct()
    )


def phrase_hits(postings: DataFrame, words: DataFrame, window: int) -> DataFrame:
    """Document words inside an occurrence of an item's window: (doc_id, pos, item_id, text_id, shift).

    ``shift`` is the position in the document at which the item's text would start.
    """
    frequency = stored(postings.groupBy("term").agg(F.count(F.lit(1)).alias("frequency")))
    anchors = stored(window_anchors(words, frequency, window))
    next_rare = postings.join(small_side(anchors.select(F.col("term2").alias("term")).distinct()), "term", "left_semi")
    aligned = (
        postings.join(small_side(anchors), postings["term"] == anchors["term1"])
        .select("doc_id", "text_id", (F.col("pos") - F.col("i1")).alias("shift"), F.col("term2").alias("term"), F.col("i2"))
        .withColumn("pos", F.col("shift") + F.col("i2"))
        .join(next_rare, ["doc_id", "pos", "term"], "left_semi")
        .select("doc_id", "text_id", "shift")
        .distinct()
    )
    aligned = stored(aligned)
    found_in = small_side(aligned.select("doc_id").distinct())
    expected = aligned.join(small_side(words), "text_id").withColumn("pos", F.col("shift") + F.col("i"))
    matched = expected.join(postings.join(found_in, "doc_id", "left_semi").distinct(), ["doc_id", "pos", "term"], "left_semi")
    # Neighbouring words that match share i minus their rank.
    ranked = Window.partitionBy("doc_id", "text_id", "shift").orderBy("i")
    run = Window.partitionBy("doc_id", "text_id", "shift", "run")
    return (
        matched.withColumn("run", F.col("i") - F.row_number().over(ranked))
        .withColumn("length", F.count(F.lit(1)).over(run))
        .where(F.col("length") >= F.least(F.lit(window), F.col("n")))
        .select("doc_id", "pos", "item_id", "text_id", "shift")
    )


def proximity_matches(postings: DataFrame, words: DataFrame, rarest: int = 5, missing: int = 1, span: int = 50) -> DataFrame:
    """Documents that hold an item's rarest terms close together, in any order: (doc_id, item_id, start).

    Of the item's ``rarest`` rarest distinct terms among those that the index has, all
    but ``missing`` have to occur within ``span`` words, from position ``start`` on.  So it finds passages that
    were reworded between their telling words.  Items with fewer known terms are left to the exact search.
    """
    frequency = postings.groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))
    by_rarity = Window.partitionBy("text_id").orderBy("frequency", "term")
    chosen = (
        words.select("text_id", "item_id", "term")
        .distinct()
        .join(frequency, "term")
        .withColumn("rank", F.row_number().over(by_rarity))
        .withColumn("known", F.count(F.lit(1)).over(Window.partitionBy("text_id")))
        .where((F.col("rank") <= rarest) & (F.col("known") >= rarest))
        .select("text_id", "item_id", "term")
    )
    ahead = Window.partitionBy("doc_id", "text_id").orderBy("pos").rangeBetween(0, span - 1)
    return (
        postings.join(small_side(stored(chosen)), "term")
        .withColumn("near", F.size(F.collect_set("term").over(ahead)))
        .where(F.col("near") >= rarest - missing)
        .groupBy("doc_id", "item_id")
        .agg(F.min("pos").alias("start"))
    )


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10, nearby: bool = False) -> DataFrame:
    """Documents with benchmark passages: doc_id, n_hit words and the sorted item_ids.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item.  Null and empty texts match nothing.  Rows that share a doc_id count
    as one document; a null doc_id cannot be reported and is left out.  With ``nearby`` come the
    items of :func:`proximity_matches`, as near_ids, also of documents without a passage.
    """
    words = item_terms(items)
    postings = positional_index(docs.where(F.col("doc_id").isNotNull()), words.select("term").distinct())
    hits = phrase_hits(postings, words, window)
    by_word = hits.groupBy("doc_id", "pos").agg(F.collect_set("item_id").alias("item_ids"))
    found = by_word.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")
    )
    if not nearby:
        return found
    near = proximity_matches(postings, words).groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("near_ids"))
    return found.join(near, "doc_id", "full")


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row for every document: its words, words hit, a hash over the items found, and how many items it may reword.

    ``n_near_items`` counts the items of :func:`proximity_matches`; exact passages are among them.  Rows are told apart by
    id and text, so those with a null or repeated doc_id are judged on their own.
    """
    key = F.xxhash64("doc_id", "text")
    found = contaminated_documents(docs.select(key.alias("doc_id"), "text"), items, window, nearby=True).withColumnRenamed("doc_id", "_key")
    ids = F.coalesce(F.col("item_ids"), F.array().cast("array<string>"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0))
    return (
        docs.select(key.alias("_key"), "doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "_key", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            F.coalesce(F.size("near_ids"), F.lit(0)).cast("long").alias("n_near_items"),
        )
    )
