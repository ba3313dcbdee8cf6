"""Search for license notices in whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.rows import stored

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Bands of one value. A window is at most four times as long as the notice it holds, so
#: they are alike by 0.17 or more, and one in 5,000 such pairs shares no band.
BANDS = 48

#: Public license notices, as they stand at the head of files and pages.
NOTICES = {
    "All-rights-reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def words(text: str) -> Column:
    """Lower-cased words of letters and digits; NULL counts as empty."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), lambda w: w != "")


def shingle(all_words: str, at: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hash of the words from ``at`` on; where the text ends earlier, of those that are left."""
    return F.xxhash64(*(F.get(all_words, at + k) for k in range(length)))


def places(all_words: str, length: int = SHINGLE_WORDS) -> Column:
    """Where shingles begin; none in a text of fewer words."""
    n = F.size(all_words) - length
    return F.when(n >= 0, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))


def bands(shingles: str) -> Column:
    """MinHash values of a set of shingles, each with the number of its band."""
    return F.array(
        *(F.xxhash64(F.lit(k), F.array_min(F.transform(shingles, lambda x: F.xxhash64(F.lit(k), x)))) for k in range(BANDS))
    )


def license_matches(docs: DataFrame, notices: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Find ``notices`` (license, notice) in the texts of ``docs`` (doc_id, text).

    A notice is found where a stretch of text holds at least ``contained`` of its 5-word
    shingles; case and punctuation do not matter. ``notices`` is a small table: texts
    are first searched for its shingles, and only where one stands are windows made, twice
    as long as the notices looked for and overlapping by half. Windows and notices meet by
    MinHash bands and are compared exactly. Returns, per row of ``docs`` and license found:
    doc_id, license, ``contained`` (share of the best notice) and ``word`` (where its window
    begins). A notice of under five words is one shingle of all its words, found where they
    stand in a row; ``word`` is that place. Texts without a notice, NULL texts and notices
    without words give no row; repeated rows are searched one by one.
    """
    brief = (
        notices.select("license", words("notice").alias("w"))
        .where(F.size("w").between(1, SHINGLE_WORDS - 1))
        .select("license", F.size("w").alias("length"), shingle("w", F.lit(0)).alias("own"))
        .distinct()
    )
    by_length: dict[int, list[int]] = {}
    for r in brief.collect():
        by_length.setdefault(r["length"], []).append(r["own"])
    templates = stored(
        notices.select("license", words("notice").alias("w"))
        .select("license", F.array_distinct(F.transform(places("w"), lambda i: shingle("w", i))).alias("own"))
        .where(F.size("own") > 0)
        .withColumn("width", (2 * F.pow(F.lit(2), F.ceil(F.log2(F.size("own"))))).cast("int"))
        .withColumn("band", F.explode(bands("own"))),
        "notices",
    )
    looked_for = [r[0] for r in templates.select(F.explode("own")).distinct().collect()]
    widths = [r[0] for r in templates.select("width").distinct().collect()] or [2 * SHINGLE_WORDS]
    if not looked_for and not by_length:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("contained"), F.lit(0).alias("word")).limit(0)
    whole = [
        F.transform(
            F.filter(places("w", n), lambda i: shingle("w", i, n).isin(own)),
            lambda i: F.struct(F.lit(n).alias("length"), shingle("w", i, n).alias("own"), i.alias("at")),
        )
        for n, own in by_length.items()
    ]
    near = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words("text").alias("w"))
        .withColumn("hits", F.filter(places("w"), lambda i: shingle("w", i).isin(looked_for)))
        .withColumn("whole", F.concat(F.array().cast("array<struct<length:int,own:bigint,at:int>>"), *whole))
        .where((F.size("hits") > 0) | (F.size("whole") > 0)),
        "near",
    )
    starts = F.array_distinct(
        F.flatten(
            F.transform(
                "hits",
                lambda i: F.array(
                    *(
                        F.struct(F.lit(width).alias("width"), (F.floor(i / (width // 2)) * (width // 2) - back).cast("int").alias("at"))
                        for width in sorted(widths)
                        for back in (0, width // 2)
                    )
                ),
            )
        )
    )
    last = F.least(F.col("s.at") + F.col("s.width"), F.size("w") - SHINGLE_WORDS + 1) - 1
    windows = (
        near.withColumn("s", F.explode(starts))
        .where("s.at >= 0")
        .select("row", "doc_id", "s.width", "s.at", F.array_distinct(F.transform(F.sequence("s.at", last), lambda i: shingle("w", i))).alias("window"))
    )
    windows = stored(windows, "windows")
    share = F.size(F.array_intersect("window", "own")) / F.size("own")
    in_windows = (
        windows.withColumn("band", F.explode(bands("window")))
        .join(templates, ["width", "band"])
        .withColumn("contained", share)
        .where(F.col("contained") >= contained)
        .select("row", "doc_id", "license", "contained", "at")
    )
    in_a_row = (
        near.select("row", "doc_id", F.inline("whole"))
        .join(F.broadcast(brief), ["length", "own"])
        .select("row", "doc_id", "license", F.lit(1.0).alias("contained"), "at")
    )
    return (
        in_windows.union(in_a_row)
        .groupBy("row", "doc_id", "license")
        .agg(F.max("contained").alias("contained"), F.max_by("at", F.struct("contained", -F.col("at"))).alias("word"))
        .drop("row")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents of the folder."""
    notices = spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts], "license string, notice string")
    return license_matches(spark.read.parquet(f"{folder}/documents.parquet"), notices)
