"""License notices in documents, found by votes on diagonals.

Every pair of neighbouring words of every document is joined with the word pairs of
known notices. A pair at word ``i`` of a document and word ``j`` of a notice votes for
the diagonal ``i - j``, where the notice would start. A notice that stands unaltered
gets all its votes on one diagonal; an inserted or missing word moves the rest to a
neighbouring one, so neighbouring diagonals are merged. Words that recur in a text vote
again and again; so of merged diagonals only those pairs count that follow each other in
the text as they do in the notice, each once. Their share of the notice is held against
a threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.words import find_words, slices

# Names of licenses: label and phrase. Each place where one stands counts.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# Opening words of license notices: label and text.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]

_PAIR = 2  # words in a hashed gram
_ROWS = "row bigint, doc bigint, words bigint, place bigint, gram bigint"


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word pair, and one for each document with its word count."""
    for part in slices(batches):
        rows = part.column(0).to_numpy(zero_copy_only=False)
        words = find_words(part.column(2))
        whole = np.flatnonzero(words.whole(_PAIR))
        owner = words.owner[whole]
        none = pa.nulls(len(whole), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows[owner]), none, none, pa.array(whole - words.first[owner]),
                pa.array(words.grams(_PAIR)[whole].view(np.int64)),
            ],
            ["row", "doc", "words", "place", "gram"],
        )
        none = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), part.column(1), pa.array(words.counts.astype(np.int64)), none, none],
            ["row", "doc", "words", "place", "gram"],
        )


def templates(spark: SparkSession) -> DataFrame:
    """The word pairs of all phrases and notices: a few hundred rows, whatever the corpus."""
    rows = []
    for number, (label, text) in enumerate([*PHRASES, *NOTICES]):
        words = find_words(pa.array([text]))
        pairs = words.grams(_PAIR)[: len(words.hashes) - _PAIR + 1].view(np.int64).tolist()
        rows += [(g, i, number, label, number < len(PHRASES), len(pairs)) for i, g in enumerate(pairs)]
    return spark.createDataFrame(rows, "gram bigint, at int, template int, label string, phrase boolean, pairs int")


def longest_runs(spans: pa.Array, drift: int) -> pa.Array:
    """For each list of votes (``diagonal`` and place in the notice, ``at``), how many follow
    each other both in the text and in the notice, with at most ``drift`` between the
    diagonals of one and the next; null for null."""
    sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = spans.flatten()
    if not len(flat):
        return pa.nulls(len(spans), pa.int64())
    diagonal, at = (flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("diagonal", "at"))
    full = np.flatnonzero(sizes)
    starts = np.cumsum(sizes[full]) - sizes[full]
    low, high = np.minimum.reduceat(diagonal, starts), np.maximum.reduceat(diagonal, starts)
    # All diagonals of all spans side by side, too far apart to reach from span to span.
    room = high - low + 1 + drift
    first = drift + np.cumsum(room) - room
    slot = diagonal + np.repeat(first - low, sizes[full])
    # The longest run that ends on each diagonal, up to the last few places in the notice.
    longest = [np.zeros(int(room.sum()) + drift, np.int32)] * (drift + 1)
    order = np.argsort(at, kind="stable")
    for here in np.split(slot[order], np.searchsorted(at[order], np.arange(1, at.max() + 1))):
        now = longest[-1].copy()
        # A run that comes from a later diagonal must have ended earlier in the notice.
        now[here] = 1 + np.max([longest[-1 - max(by, 0)][here + by] for by in range(-drift, drift + 1)], axis=0)
        longest = [*longest[1:], now]
    found = np.zeros(len(spans), np.int64)
    found[full] = np.maximum.reduceat(longest[-1], first)
    return pa.array(found, mask=sizes == 0)


def _in_order(spans: Column, drift: int) -> Column:
    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in batches:
            yield longest_runs(part, drift)

    return counted(spans)


def find_licenses(
    docs: DataFrame, doc: str = "doc_id", text: str = "text", share: float = 0.85, drift: int = 3
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of license names),
    ``first_word`` and ``last_word`` (the first and last such place), ``base_labels``,
    ``labels`` (those of notices of which ``share`` was found, too) and ``score``, the
    largest share of any notice or name that was found.

    ``drift`` is how far apart diagonals may lie and still be merged. Null and empty
    texts have no words and a score of 0. Other columns are not read.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc).cast("bigint").alias("doc"), F.col(text).alias("text")
    )
    pairs = texts.mapInArrow(_grams, _ROWS)
    votes = (
        pairs.join(F.broadcast(templates(docs.sparkSession)), "gram", "left")
        .where("template is not null or words is not null")
        .withColumn("diagonal", F.col("place") - F.col("at"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    # Names must stand unaltered: their diagonals are never merged.
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(drift)
    spans = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "template", "label", "phrase", "pairs", "span")
        .agg(
            F.count("at").alias("votes"), F.min("diagonal").alias("diagonal"), F.max("diagonal").alias("last"),
            F.collect_list(F.when(F.col("at").isNotNull(), F.struct("diagonal", "at"))).alias("places"),
            F.max("doc").alias("doc"), F.max("words").alias("words"),
        )
    )
    merged = F.when(F.col("last") > F.col("diagonal"), F.col("places"))
    spans = spans.withColumn("found", F.coalesce(_in_order(merged, drift), "votes") / F.col("pairs"))
    base = F.col("phrase") & (F.col("votes") == F.col("pairs"))

    def listed(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy("row").agg(
        F.max("doc").alias("doc_id"),
        F.max("words").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(base | (~F.col("phrase") & (F.col("found") >= share))).alias("labels"),
        F.coalesce(F.max("found"), F.lit(0.0)).alias("score"),
    ).drop("row")
