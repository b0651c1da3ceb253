"""License notices inside documents, found by the word shingles they share with known notices.

The known notices are few, so every shingle of a text is looked up among theirs. What
that finds is verified by the share of the notice's shingles that the text contains.
Everything is one projection; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.llm.texts import bind, words

#: Opening words of common notices, as they stand in source files and on pages.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "All rights reserved": "All rights reserved",
}
SHINGLE = 5
#: Also the marks that begin the lines of comments, where notices often stand.
PUNCTUATION = ".,;:!?\"'()#*/-%<>|"


def plain_words(text: Column) -> Column:
    """The words of a text without regard to case and punctuation."""
    plain = F.lower(text)
    for mark in PUNCTUATION:
        plain = F.replace(plain, F.lit(mark))
    return words(plain)


def shingles(w: Column, length: int = SHINGLE) -> Column:
    """Hashes of all runs of `length` words."""
    starts = F.sequence(F.lit(0), F.size(w) - length)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(length)]))
    return F.when(F.size(w) < length, F.array().cast("array<bigint>")).otherwise(hashes)


def license_notices(
    documents: DataFrame, templates: Mapping[str, str] = TEMPLATES, least: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, license, containment) for every notice of which a text contains the share `least` of the shingles.

    A notice of fewer than SHINGLE words is one shingle of its own length. NULL and empty texts match
    nothing, and repeated rows match alike. The templates become part of the plan,
    so they should stay a short list.
    """
    rows = documents.sparkSession.createDataFrame(list(templates.items()), "license string, body string")
    notices = rows.select("license", plain_words(F.col("body")).alias("w")).select(
        "license", F.least(F.size("w"), F.lit(SHINGLE)).alias("length"),
        F.array(*[F.array_distinct(shingles(F.col("w"), n)) for n in range(1, SHINGLE + 1)]).alias("of_length"),
    ).where("length > 0").select("license", "length", F.get("of_length", F.col("length") - 1).alias("hashes")).collect()
    if blank := sorted(set(templates) - {r["license"] for r in notices}):
        raise ValueError(f"notices without words: {blank}")
    lengths = sorted({r["length"] for r in notices})
    known = F.array(*[
        F.struct(F.lit(r["license"]).alias("license"), F.array(*map(F.lit, r["hashes"])).cast("array<bigint>").alias("hashes"))
        for r in notices
    ])

    wanted = sorted({h for r in notices for h in r["hashes"]})

    def verified(hashes: Column) -> Column:
        found = bind(F.filter(hashes, lambda h: h.isin(wanted)), lambda hits: F.when(
            F.size(hits) > 0, F.filter(known, lambda notice: F.arrays_overlap(notice["hashes"], hits))
        ))
        shares = F.transform(found, lambda notice: F.struct(
            notice["license"].alias("license"),
            (F.size(F.array_intersect(notice["hashes"], hashes)) / F.size(notice["hashes"])).alias("containment"),
        ))
        return F.filter(shares, lambda notice: notice["containment"] >= least)

    hashed = bind(plain_words(F.col(text_col)), lambda w: F.concat(*[shingles(w, n) for n in lengths]))
    matches = documents.select(F.col(id_col).alias("id"), bind(hashed, verified).alias("notices"))
    return matches.select(F.col("id").alias(id_col), F.explode("notices").alias("notice")).select(id_col, "notice.*")
