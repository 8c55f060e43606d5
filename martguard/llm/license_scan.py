"""License statements inside documents.

Texts and templates are read in windows of two overlapping five-word shingles. Every
window has one MinHash minimum a band. Templates are cut at every word and documents at every
second one, so a window of a quoted template matches in all bands, and even a template of a
single shingle, which shares half of its window, is found with a probability of
1 - 0.5**10 = 99.9%. What the bands retrieve is verified by containment: the share
of the template's shingles that the document holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martguard.llm.quality_rules import let
from martguard.session import read_table

SHINGLE_WORDS = 5
BANDS = 10
CONTAINMENT = 0.75

#: License statements as they stand in files and on pages, by SPDX name.
TEMPLATES = {
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-NC-ND-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-NC-ND 4.0.",
    ],
    "CC-BY-NC-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
    ],
    "CC-BY-ND-4.0": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0.",
    ],
    "CC-BY-SA-3.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "Licensed under CC BY-SA 3.0.",
    ],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ],
}


def shingles(text: Column) -> Column:
    """Hashes of the five-word shingles of a text; words are runs of ASCII letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")
    return let(
        words,
        lambda own: F.transform(
            F.slice(own, 1, F.greatest(F.size(own) - (SHINGLE_WORDS - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *(F.get(own, i + k) for k in range(1, SHINGLE_WORDS))),
        ),
    )


def window_minima(shingle: Column, step: int) -> Column:
    """One minimum for each band and each window of two neighbouring shingles; the last one may stand alone."""

    def minima(found: Column) -> Column:
        heads = F.filter(found, lambda h, i: i % step == 0)
        return F.transform(heads, lambda h, i: F.array(*(least(h, F.get(found, i * step + 1), band) for band in range(BANDS))))

    def least(first: Column, second: Column, band: int) -> Column:
        return F.least(F.xxhash64(first, F.lit(band)), F.xxhash64(F.coalesce(second, first), F.lit(band)))

    return F.flatten(let(shingle, minima))


def scan(
    spark: SparkSession, documents: DataFrame, templates: dict[str, list[str]], containment: float = CONTAINMENT
) -> DataFrame:
    """``doc_id, license, containment``: the licenses that each whole text states, with the share of the statement held.

    ``templates`` gives the statements of each license, of at least five words, and is kept in memory. Where
    a text holds a statement and others match by the words they share with it, only the best match
    counts, so versions of a license are told apart. NULL and short texts hold none; a document
    without a license has no row, and repeated rows count once.
    """
    rows = [(license, text) for license, texts in templates.items() for text in texts]
    known = spark.createDataFrame(rows, "license string, template string").select("license", shingles(F.col("template")).alias("own"))
    known = known.withColumn("minima", F.array_distinct(window_minima(F.col("own"), 1)))
    fitted = known.collect()

    def table(column: str) -> Column:
        values = sorted({value for row in fitted for value in row[column]})
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    read = documents.select("doc_id", shingles(F.col("text")).alias("found"))
    # A window can only share a minimum with a template if it holds one of the templates' shingles.
    near = read.withColumn("held", F.array_sort(F.array_intersect("found", table("own")))).where(F.size("held") > 0)
    hits = F.array_intersect(window_minima(F.col("found"), 2), table("minima"))
    retrieved = near.select("doc_id", "held", F.explode(hits).alias("minimum"))
    # The templates are the argument above, a list of fixed size.
    minima = F.broadcast(spark.createDataFrame(fitted, known.schema).select("license", "own", F.explode("minima").alias("minimum")))
    pairs = retrieved.join(minima, "minimum").select("doc_id", "held", "license", "own").distinct()
    shared = F.array_intersect("own", "held")
    share = F.size(shared) / F.size(F.array_distinct("own"))
    matches = pairs.select("doc_id", "held", F.struct("license", share.alias("containment"), shared.alias("shared")).alias("match"))
    matches = matches.where(F.col("match.containment") >= containment).groupBy("doc_id", "held").agg(F.collect_list("match").alias("all"))
    best = F.filter("all", lambda match: ~F.exists("all", lambda other: explains(other, match)))
    return (
        matches.select("doc_id", F.explode(best).alias("match"))
        .groupBy("doc_id", F.col("match.license").alias("license"))
        .agg(F.max("match.containment").alias("containment"))
    )


def explains(other: Column, match: Column) -> Column:
    """Whether ``other`` holds all that ``match`` was found by, fits at least as well, and is more or better."""
    within = F.size(F.array_except(match["shared"], other["shared"])) == 0
    better = (other["containment"] > match["containment"]) | (F.size(other["shared"]) > F.size(match["shared"]))
    return within & (other["containment"] >= match["containment"]) & better


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license statements in every document."""
    return scan(spark, read_table(spark, sf_dir, "documents"), TEMPLATES)
