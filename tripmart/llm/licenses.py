"""License notices in texts, found by the diagonals of shared word runs.

Every run of a few words in a text is joined with the same runs of known
notices.  A notice that stands in the text meets it again and again at the same
distance between the two positions, on one diagonal.  A word more or less
moves the rest to a neighbouring diagonal, so neighbours are merged.  What is
left counts as the notice if it covers most of its words within a passage of
about its length, and if no other notice covers more of that passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.config import run_dir
from tripmart.llm.decontaminate import SEPARATOR
from tripmart.llm.tables import id_and_text, read_texts
from tripmart.llm.words import ascii_lower, split_words, window_keys

#: Names by which licenses are mentioned.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: The notices by which works are put under a license, short and long ones.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Words of a run.
RUN = 3
#: Words by which neighbouring diagonals may lie apart.
SLACK = 3
#: Part of a notice's words that must be there, and of the passage that must be the notice's.
COVERED = 0.9


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATOR)


def notice_runs(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``notice``, ``label``, ``n_notice`` words, ``key`` and place ``at`` of each run of each notice."""
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text"))
            for i, (label, text) in enumerate(notices)]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    words = table.select("notice", "label", _words(F.col("text")).alias("words"))
    hashes = words.select("notice", "label", F.size("words").alias("n_notice"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    return hashes.select("notice", "label", "n_notice", F.posexplode(window_keys(F.col("hashes"), RUN)).alias("at", "key"))


def _places(phrase: str) -> Column:
    """Where the words of ``phrase`` stand, of the places in ``starts``."""
    def here(i: Column) -> Column:
        found = F.lit(True)
        for k, word in enumerate(phrase.split()):
            found &= F.coalesce(F.get(F.col("words"), i + k) == word, F.lit(False))
        return found

    return F.filter("starts", here)


def _mentions(texts: DataFrame) -> DataFrame:
    """``doc``, a struct of the words, mentions and labels of each text, and ``keys``, one for each of its runs."""
    firsts = sorted({phrase.split()[0] for phrase in PHRASES})
    words = texts.select("doc_id", _words(F.col("text")).alias("words"))
    starts = words.select("*", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(firsts), i))).alias("starts"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    found = starts.select("doc_id", F.size("words").cast("long").alias("n_words"), "hashes",
                          *[_places(phrase).alias(label) for phrase, label in PHRASES.items()])
    places = F.concat(*[F.col(f"`{label}`") for label in PHRASES.values()])
    labels = F.array_compact(F.array(*[F.when(F.size(f"`{label}`") > 0, F.lit(label)) for label in PHRASES.values()]))
    return found.select(F.struct(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base_labels")).alias("doc"),
        window_keys(F.col("hashes"), RUN).alias("keys"))


def find_passages(hits: DataFrame) -> DataFrame:
    """Passages with parts of notices, from ``hits`` (``row``, ``notice``, ``label``, ``n_notice``, ``at`` in it, ``place`` in the text).

    Returns ``row``, ``label``, the words ``begin`` to ``end`` of the text and
    ``covered``, the part of the notice's words in order there.
    """
    own = ["row", "notice", "label", "n_notice"]
    votes = hits.groupBy(*own, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.min("place").alias("begin"), F.max("place").alias("end"), F.collect_set("at").alias("runs"))
    order = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > SLACK).cast("int"), F.lit(0))
    grouped = votes.withColumn("apart", apart).withColumn("group", F.sum("apart").over(order))
    spans = grouped.groupBy(*own, "group").agg(F.min("begin").alias("begin"), (F.max("end") + RUN).alias("end"),
                                               F.flatten(F.collect_list("runs")).alias("runs"))
    words = F.array_distinct(F.flatten(F.transform("runs", lambda at: F.sequence(at, at + (RUN - 1)))))
    return spans.select("row", "label", "begin", "end", "n_notice", (F.size(words) / F.col("n_notice")).alias("covered"))


def verified_notices(passages: DataFrame) -> DataFrame:
    """The ``passages`` that hold a whole notice; of those that overlap, the ones that cover most words."""
    whole = (F.col("covered") >= COVERED) & (F.col("n_notice") >= COVERED * (F.col("end") - F.col("begin")))
    order = Window.partitionBy("row").orderBy("begin", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = passages.where(whole).withColumn("new", F.coalesce((F.col("begin") >= before).cast("int"), F.lit(0)))
    placed = placed.withColumn("place", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    covered = F.round(F.col("covered") * F.col("n_notice"))
    most = F.max(covered).over(Window.partitionBy("row", "place"))
    return placed.withColumn("most", most).where(covered == F.col("most")).select(passages.columns)


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Licenses that the texts of ``docs`` (``doc_id``, ``text``) mention or are put under.

    One row for each input row, repeated ones too: ``n_words``; ``n_base``,
    ``first_word`` and ``last_word``, number and places of the PHRASES, with
    their ``base_labels``; ``labels``, these and those of the notices found;
    ``score``, the largest part of any notice that stands in the text.  NULL
    and empty texts have no words.
    """
    spark = docs.sparkSession
    none = F.struct(F.lit(-1).alias("place"), F.lit(None).cast("long").alias("key"))
    runs = F.concat(F.array(none), F.transform("keys", lambda key, i: F.struct(i.alias("place"), key.alias("key"))))
    scanned = _mentions(id_and_text(docs)).select("doc", F.inline(runs))
    # The notices are this module's constants or an argument of its size.
    met = scanned.join(F.broadcast(notice_runs(spark, notices)), "key", "left").where("place < 0 OR notice IS NOT NULL")
    path = run_dir(spark, "license-runs")
    met.select(F.col("doc.row").alias("row"), F.when(F.col("place") < 0, F.col("doc")).alias("doc"),
               "place", "notice", "label", "n_notice", "at").write.parquet(path)
    met = spark.read.parquet(path)
    passages = find_passages(met.where("notice IS NOT NULL"))
    scores = passages.select("row", F.lit(None).cast("string").alias("label"), "covered")
    found = scores.union(verified_notices(passages).select("row", "label", "covered")).groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("covered").alias("score"))
    none_found = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union("doc.base_labels", F.coalesce("found", none_found)))
    return met.where("notice IS NULL").join(found, "row", "left").select(
        "doc.doc_id", "doc.n_words", "doc.n_base", "doc.first_word", "doc.last_word", "doc.base_labels",
        labels.alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of all documents, labels as comma-joined text."""
    found = scan_licenses(read_texts(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
