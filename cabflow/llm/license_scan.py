"""Licence notices inside documents, found with DataFrame functions only.

Windows of text are compared with the templates by MinHash, over the three-word
shingles that occur in any template. Windows are a few times as long as the
templates they may hold and overlap, so that each notice lies whole in one. A
window and a template that agree in one of BANDS hash values become a candidate.

For a candidate, every shingle at its place in the template tells where the
notice would start; shingles that agree on the start, but for some words added or
left out, are counted together, and their exact share of the template's shingles
decides.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, text_column

SHINGLE_WORDS = 3
# Starts may differ by this part of a template's length.
DRIFT = 0.1
# A notice fills at least a fifth of its window's shingles, so a band finds it with a chance of 0.2, and one of 32 with 0.999.
BANDS = 32
# Versions of a long notice may all reach this; the one with the greatest share counts.
CONTAINMENT = 0.9

# Short notices by which texts declare their licence.
TEMPLATES = [
    ("Apache-2.0", "licensed under the apache license version 2.0"),
    ("Apache-2.0", "released under the apache 2.0 license"),
    ("MIT", "released under the mit license"),
    ("MIT", "licensed under the mit license"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("GPL-3.0", "this work is licensed under the gnu general public license version 3"),
    ("GPL-2.0", "licensed under the gnu general public license version 2"),
    ("LGPL", "licensed under the gnu lesser general public license"),
    ("AGPL-3.0", "licensed under the gnu affero general public license version 3"),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0"),
    ("BSD", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("BSD", "released under the bsd license"),
    ("CC-BY-4.0", "licensed under cc by 4.0"),
    ("CC-BY-SA-4.0", "licensed under cc by sa 4.0"),
    ("CC-BY-NC-4.0", "licensed under cc by nc 4.0"),
    ("CC-BY-ND-4.0", "licensed under cc by nd 4.0"),
    ("CC-BY-4.0", "licensed under a creative commons attribution 4.0 international license"),
    ("CC0-1.0", "to the extent possible under law the author has waived all copyright and related rights"),
    ("Proprietary", "all rights reserved"),
    ("Proprietary", "all rights reserved no part of this work may be reproduced"),
]

# The headers of source files under a GNU licence: versions and names differ by few words.
GNU_HEADER = "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software foundation either version {} of the license or at your option any later version"
GNU_LICENSES = [("GPL-2.0", "general", "2"), ("GPL-3.0", "general", "3"), ("LGPL-2.1", "lesser general", "2.1"), ("LGPL-3.0", "lesser general", "3"), ("AGPL-3.0", "affero general", "3")]
TEMPLATES += [(license, GNU_HEADER.format(name, version)) for license, name, version in GNU_LICENSES]

# Whole licence texts, without the advice on their use that may follow the terms.
TEMPLATES += [(path.stem, path.read_text().split("END OF TERMS AND CONDITIONS")[0]) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]


def shingles(text: Column) -> Column:
    """Hashes of every three lower-case words in a row."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    empty = F.array().cast("array<bigint>")

    def runs(found: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(found) - SHINGLE_WORDS)
        return F.when(F.size(found) >= SHINGLE_WORDS, F.transform(places, lambda i: F.xxhash64(*(found[i + k] for k in range(SHINGLE_WORDS))))).otherwise(empty)

    # Passed on as an array of one element, the words are made once, not for every shingle.
    return F.transform(F.array(words), runs)[0]


def template_table(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """One row per shingle of a template: template, license, wanted (how many differ), drift, place and h."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, notice string")
    made = rows.select("template", "license", shingles(F.col("notice")).alias("all"))
    drift = F.greatest(F.lit(2), F.ceil(F.size("all") * DRIFT)).cast("int").alias("drift")
    return made.select("template", "license", F.size(F.array_distinct("all")).alias("wanted"), drift, F.posexplode("all").alias("place", "h"))


def band_keys(size: int, found: Column) -> Column:
    """A key for each band: the smallest hash of the shingles ``found``, for windows that fit templates of up to ``size``."""
    least = lambda band: F.array_min(F.transform(found, lambda h: F.xxhash64(h, band)))
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(F.lit(size), band, least(band)))


def window_keys(hits: Column, size: int, fewest: int) -> Column:
    """Band keys of the windows for templates of up to ``size`` shingles.

    A window starts at the first hit in each stretch of half that size and is four
    stretches long. Those with fewer than ``fewest`` hits hold no whole template.
    """
    step, length = max(1, size // 2), 2 * max(2, size)
    cell = lambda hit: F.floor(hit["at"] / step)

    def begins(hit: Column, i: Column) -> Column:
        first = F.coalesce(cell(F.get(hits, i - 1)) != cell(hit), F.lit(True))
        return F.when(first & (F.get(hits, i + (fewest - 1))["at"] < hit["at"] + length), i)

    def content(i: Column) -> Column:
        inside = F.filter(F.slice(hits, i + 1, length), lambda x: x["at"] < F.get(hits, i)["at"] + length)
        return F.transform(inside, lambda x: x["h"])

    # As elements of an array, the contents are made once, not for every band.
    contents = F.transform(F.array_compact(F.transform(hits, begins)), content)
    return F.flatten(F.transform(contents, lambda found: band_keys(size, found)))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and licence found in it.

    Columns: doc_id, license, first_word (where its first notice starts, counted
    from 1) and containment (the best share of a template's shingles). Documents without a notice, NULL and empty texts have no rows.
    A repeated doc_id counts as one document. Where notices of two licences and
    of like length overlap, the one with the greater share is reported.
    """
    spark = prepare(docs.sparkSession)
    table = template_table(spark, templates).collect()  # the templates given
    vocabulary = sorted({row.h for row in table})
    known = F.broadcast(spark.createDataFrame(table, "template int, license string, wanted int, drift int, place int, h bigint"))

    # Templates of like length share their windows.
    wanted = {row.template: row.wanted for row in table}
    sizes = {template: 1 << (n - 1).bit_length() for template, n in wanted.items()}
    sets = known.groupBy("template").agg(F.collect_set("h").alias("found"))
    by_size = [sets.filter(F.col("template").isin([t for t in sizes if sizes[t] == size])).select("template", F.explode(band_keys(size, F.col("found"))).alias("key")) for size in sorted(set(sizes.values()))]
    holders: dict[int, list[int]] = {}
    for part in by_size:
        for row in part.collect():  # BANDS keys for each template
            holders.setdefault(row.key, []).append(row.template)
    keys = list(holders)
    templates_of = F.map_from_arrays(F.lit(keys), F.array(*[F.lit(holders[key]) for key in keys]))

    placed = F.transform(shingles(text_column(docs)), lambda h, i: F.struct(i.alias("at"), h.alias("h")))
    hits = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.filter(placed, lambda x: x["h"].isin(vocabulary)).alias("hits")).filter(F.size("hits") > 0)
    windows = F.flatten(F.array(*[window_keys(F.col("hits"), size, min(int(-(-wanted[t] * containment // 1)) for t in sizes if sizes[t] == size)) for size in sorted(set(sizes.values()))]))
    matched = F.filter(windows, lambda key: key.isin(keys))
    found = F.array_distinct(F.flatten(F.transform(matched, lambda key: F.element_at(templates_of, key))))
    candidates = hits.withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", "hits", F.explode(found).alias("template"))
    each = candidates.select("row", "doc_id", "template", F.explode("hits").alias("hit")).select("row", "doc_id", "template", "hit.at", "hit.h")
    # Two ranges of starts that overlap by half: starts no further apart than the drift share one.
    nearest = F.floor((F.col("at") - F.col("place")) / F.col("drift"))
    votes = each.join(known, ["template", "h"]).withColumn("start", F.explode(F.array(nearest, nearest - 1)))
    counted = votes.groupBy("row", "doc_id", "template", "license", "wanted", "start").agg(F.size(F.collect_set("h")).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    notices = counted.withColumn("share", F.col("n") / F.col("wanted")).filter(F.col("share") >= containment)
    found = notices.groupBy("row", "doc_id").agg(F.collect_set(F.struct("license", "wanted", "first", "last", "share")).alias("found"))

    def better(x: Column, y: Column) -> Column:
        overlap = (x["first"] <= y["last"]) & (y["first"] <= x["last"])
        return overlap & (x["license"] != y["license"]) & (x["share"] > y["share"]) & (2 * x["wanted"] >= y["wanted"])

    best = F.filter("found", lambda y: ~F.exists("found", lambda x: better(x, y)))
    matches = found.select("doc_id", F.explode(best).alias("m")).select("doc_id", "m.*")
    return matches.groupBy("doc_id", "license").agg((F.min("first") + 1).alias("first_word"), F.max("share").alias("containment"))
