"""License notices in documents: MinHash bands over text windows, then exact containment.

Every run of five words is a window, so windows overlap by four words.  A window is sketched by
the smallest and the largest hash of its three-word shingles: two independent bands of one MinHash
value each.  A document retrieves the templates that share a band value with one of
its windows.  A notice counts as found if the document holds most of its five-word shingles; each of those is
a window that equals one of the template, so both bands collide with certainty and no such notice is missed.
Windows that share half of their shingles still collide three times in four.
A notice of fewer than five words is a single window of its own length and must stand in the document as it is.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.llm.words import let

WINDOW_WORDS = 5

CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Short notices by SPDX identifier, as they stand in files and pages.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("all rights reserved", "All rights reserved"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Apache-1.0", "Licensed under the Apache License, Version 1.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("GPL-1.0", "licensed under the GNU General Public License, version 1"),
    ("MPL-1.0", "subject to the Mozilla Public License Version 1.0"),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    *((f"{kind}GPL-{version}", f"licensed under the GNU {name} General Public License, version {version[0]}{minor}")
      for kind, name, version, minor in (("L", "Lesser", "2.1", ".1"), ("L", "Lesser", "3.0", ""), ("A", "Affero", "3.0", ""))),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}") for kind in CREATIVE_COMMONS
      for version in CC_VERSIONS if (kind, version) not in (("BY", "4.0"), ("BY-SA", "4.0"), ("BY-NC", "4.0"))),
    *((f"CC-{kind}-{version}", f"licensed under a Creative Commons {name} {version}") for kind, name in CREATIVE_COMMONS.items()
      for version in CC_VERSIONS if (kind, version) != ("BY", "4.0")),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "ISC", "Zlib", "Unlicense", "0BSD", "Apache-1.1", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
        "MPL-1.1", "MPL-2.0", "EPL-1.0", "EPL-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0",
        "AGPL-3.0", "CC0-1.0", *(f"CC-{kind}-{version}" for kind in CREATIVE_COMMONS for version in CC_VERSIONS))),
)


def notice_words(text: Column) -> Column:
    """Letters and digits in lower case; punctuation and line breaks do not matter in a notice."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def band_values(words: Column) -> Column:
    """Both bands of every window."""
    def windows(h: Column, extreme) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
                           lambda x, i: extreme(x, F.get(h, i + 1), F.get(h, i + 2)))

    shingles = let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2))))
    return let(shingles, lambda h: F.concat(windows(h, F.least), windows(h, F.greatest)))


def runs(words: Column, length: Column) -> Column:
    """All runs of ``length`` words as text."""
    return let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - length + 1, F.lit(0))),
        lambda first, i: F.array_join(F.slice(w, i + 1, length), " ")))


def short_values(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, by which notices of that length are retrieved."""
    return let(words, lambda w: F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - length + 1, F.lit(0))),
        lambda first, i: F.xxhash64(F.lit(length), first, *[F.get(w, i + k) for k in range(1, length)])))


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = 0.85) -> DataFrame:
    """Notices found in ``docs`` (doc_id, text): one row per document and notice.

    Returns doc_id, license, notice (its place in ``notices``), containment and first_word, the
    place of its first matching window.  Every notice needs a word.  The list is compiled into the scan, so it should hold
    hundreds of notices, not millions.  Null and empty texts hold none; other columns are ignored; repeated rows repeat
    their findings; an empty table gives no rows.
    """
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    short = F.coalesce(*[F.when(F.size("words") == n, short_values(F.col("words"), n)) for n in range(1, WINDOW_WORDS)])
    templates = (docs.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(notices)],
                                                   "notice int, license string, notice_text string")
                 .withColumn("words", notice_words(F.col("notice_text")))
                 .select("notice", "license", width.alias("width"),
                         F.array_distinct(F.coalesce(short, band_values(F.col("words")))).alias("bands"),
                         F.array_distinct(runs(F.col("words"), width)).alias("parts")).collect())
    # As JSON each list is one constant, which is planned much faster than thousands of them.
    known = F.from_json(F.lit(json.dumps([t.asDict() for t in templates])),
                        "array<struct<notice int, license string, width int, bands array<bigint>, parts array<string>>>")
    lengths = sorted({t.width for t in templates if t.width < WINDOW_WORDS})
    values = let(F.col("words"), lambda w: F.concat(band_values(w), *[short_values(w, n) for n in lengths]))
    hits = F.array_intersect(values, F.from_json(F.lit(json.dumps(sorted({b for t in templates for b in t.bands}))), "array<bigint>"))
    candidates = (docs.select("doc_id", notice_words(F.col("text")).alias("words"))
                  .withColumn("hits", hits).where(F.size("hits") > 0)
                  # Every hit has a notice.  The outer form keeps Spark from testing that in a filter that looks for hits once a notice.
                  .select("doc_id", "words", F.explode_outer(F.filter(known, lambda t: F.arrays_overlap("hits", t["bands"]))).alias("t"))
                  .select("doc_id", "t", runs(F.col("words"), F.col("t.width")).alias("windows")))
    return (candidates.withColumn("shared", F.array_intersect("windows", "t.parts"))
            .withColumn("containment", F.size("shared") / F.size("t.parts"))
            .where(F.col("containment") >= containment)
            .select("doc_id", "t.license", "t.notice", "containment",
                    (F.array_position("windows", F.get("shared", F.lit(0))) - 1).alias("first_word")))
