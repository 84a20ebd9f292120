"""Licence notices in texts, found by MinHash bands and verified by their shingles.

Only shingles that occur in a template can count towards it, so all others are
dropped inside the row that holds the text. They have five words; a template of
fewer words is one shingle of its own length. What is left is put into
overlapping windows, at widths of 1, 2, 4 and so on. A window shares a MinHash
band with a template of its width if their least shingle is the same under the
band's hash; with enough bands, a notice is as good as never missed. Shared
bands only name candidates: a template is found if a window really holds enough
of its shingles, one with the template's version number among them. Notices of
different licences or versions share much of their wording, so of the templates
found at one place only the one that covers most words is reported.
"""

from __future__ import annotations

import json
import re
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslens.llm.common import row_key, stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Probability with which a notice may be missed, at worst.
MISS = 1e-4
WORD = r"[\p{L}\p{N}]+"

# Wording by which each licence is granted, as its publisher gives it, and common short forms.
NOTICES = [
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
     "without fee is hereby granted. The software is provided as is"),
    ("AGPL-3.0", "You can redistribute it and/or modify it under the terms of the GNU Affero General Public "
     "License as published by the Free Software Foundation, either version 3 of the License"),
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "You may not use this file except in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
     "permitted provided that the following conditions are met"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy "
     "of the software and accompanying documentation covered by this license"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the "
     "GNU Free Documentation License"),
    *(
        ("GPL-" + version + ".0", text.format(version))
        for version in "123"
        for text in (
            "This work is licensed under the GNU General Public License, version {}.",
            "You can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version {} of the License",
        )
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without "
     "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    *(
        ("LGPL-" + version, f"You can redistribute it and/or modify it under the terms of the GNU {kind} General "
         f"Public License as published by the Free Software Foundation, either version {said} of the License")
        for version, said, kind in (("2.0", "2", "Library"), ("2.0", "2", "Lesser"), ("2.1", "2.1", "Lesser"), ("3.0", "3", "Lesser"))
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software. "
     "Permission is granted to anyone to use this software for any purpose"),
]

# Names that short notices call a licence by, and its versions.
NAMES = [
    ("AGPL", ["GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL"], ["1.0", "3.0"]),
    ("Apache", ["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    ("Artistic", ["Artistic License"], ["1.0", "2.0"]),
    ("BSD", ["BSD License", "BSD-style license"], []),
    ("BSD-2-Clause", ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"], []),
    ("BSD-3-Clause", ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"], []),
    ("BSL", ["Boost Software License"], ["1.0"]),
    ("CC0", ["CC0", "Creative Commons Zero", "Creative Commons CC0"], ["1.0"]),
    *(
        (f"CC-{short}", [f"CC {short}", f"Creative Commons {short}", *(f"Creative Commons {name}" for name in names)],
         ["1.0", "2.0", "2.5", "3.0", "4.0"])
        for short, names in (
            ("BY", ["Attribution"]),
            ("BY-SA", ["Attribution-ShareAlike", "Attribution-Share Alike"]),
            ("BY-NC", ["Attribution-NonCommercial"]),
            ("BY-ND", ["Attribution-NoDerivatives", "Attribution-NoDerivs"]),
            ("BY-NC-SA", ["Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-Share Alike"]),
            ("BY-NC-ND", ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"]),
        )
    ),
    ("EPL", ["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    ("EUPL", ["European Union Public License", "EUPL"], ["1.1", "1.2"]),
    ("GFDL", ["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
    ("GPL", ["GNU General Public License", "GNU GPL", "GPL"], ["1.0", "2.0", "3.0"]),
    ("ISC", ["ISC License"], []),
    ("LGPL", ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
     ["2.0", "2.1", "3.0"]),
    ("MIT", ["MIT License", "MIT/X11 License", "Expat License"], []),
    ("MPL", ["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    ("ODbL", ["Open Database License", "ODbL"], ["1.0"]),
    ("OFL", ["SIL Open Font License", "Open Font License"], ["1.0", "1.1"]),
    ("Unlicense", ["Unlicense"], []),
    ("WTFPL", ["WTFPL", "Do What The Fuck You Want To Public License"], []),
    ("Zlib", ["zlib License", "zlib/libpng License"], []),
]
GRANTS = ["under", "under the", "under a", "under an", "terms of the"]
# Names that also mean other things, such as a league or artistic freedom. Without a
# version, they only count after a word that speaks of a grant.
AMBIGUOUS = {"AGPL", "Apache", "Artistic License", "CC BY", "EPL", "GPL", "MPL"}
GRANTING = ["available", "covered", "distributed", "licensed", "provided", "published", "released", "software"]


def short_notices(name: str, called: list[str], versions: list[str]) -> list[tuple[str, str]]:
    """Templates such as "under the GPL v3", and a licence's tag in source files."""
    found = [(name, call) for call in called]
    for version in versions:
        # "Version 2" also stands in "version 2.0".
        number = version.removesuffix(".0")
        for call in called:
            forms = [f" version {number}", f" v{number}", f" v. {number}", f" {number}"]
            if number != version:
                forms.append(f" v{version}")
            if call.endswith("GPL"):
                forms.append(f"v{number}")
            found += [(f"{name}-{version}", call + form) for form in forms]
    tags = [f"{name}-{version}" for version in versions] or [name]
    clear = [f"{word} {grant}" for word in GRANTING for grant in GRANTS[:4]] + GRANTS[4:]
    return [
        (license, f"{grant} {text}") for license, text in found for grant in (clear if text in AMBIGUOUS else GRANTS)
    ] + [
        (tag, f"SPDX-License-Identifier: {tag}") for tag in tags
    ]


TEMPLATES = NOTICES + [notice for names in NAMES for notice in short_notices(*names)]


def shingles(text: str) -> list[str]:
    """A template's five-word shingles, in lower case, each once; all of it if it is shorter."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    if not words:
        raise ValueError(f"a template needs a word: {text!r}")
    size = min(SHINGLE_WORDS, len(words))
    return list(dict.fromkeys(" ".join(words[i : i + size]) for i in range(len(words) - size + 1)))


def size_of(shingle: str) -> int:
    return shingle.count(" ") + 1


def width_of(n: int) -> int:
    """The least power of two that n places fit in."""
    return 1 << (n - 1).bit_length()


def bands_needed(containment: float = CONTAINMENT, miss: float = MISS) -> int:
    """Bands of one row with which a notice goes unseen with probability ``miss`` at most.

    A template of n places has a width w below 2n, and its notice lies in a
    window of 2w places. Their similarity is least if the notice has just
    enough of the template and the window's other places are taken as well.
    """
    similarity = containment / (4 + 1 - containment)
    return ceil(log(miss) / log(1 - similarity))


def _template_rows(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """A row for each template and shingle.

    ``at`` is the shingle's place in the template. ``tells`` is true for shingles
    with all the template's numbers, or for all shingles if it has none.
    """
    rows = []
    for i, (name, text) in enumerate(templates):
        found = shingles(text)
        numbers = {w for s in found for w in s.split(" ") if w.isdigit()}
        of_all = {"template": i, "license": name, "size": size_of(found[0])}
        of_all |= {"width": width_of(len(found)), "total": len(found)}
        rows += [
            of_all | {"at": at, "shingle": s, "tells": numbers <= set(s.split(" "))}
            for at, s in enumerate(found)
        ]
    kind = "template int, license string, size int, width int, total int, at int, shingle string, tells boolean"
    table = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>")
    return spark.range(1, numPartitions=1).select(F.inline(table))


def _found_shingles(docs: DataFrame, known: list[str]) -> DataFrame:
    """``doc_id``, ``row_key``, ``place``, ``size`` and ``shingle`` of all shingles that templates have."""
    text = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    words = docs.select(
        "doc_id", row_key().alias("row_key"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words")
    )

    def held(size: int) -> Column:
        wanted = [s for s in known if size_of(s) == size]
        # A place must begin like a template's shingle before its own shingle is put together.
        begins = sorted({s.split(" ")[0] for s in wanted})
        places = F.filter(
            F.sequence(F.lit(0), F.size("words") - size), lambda i: F.get("words", i).isin(begins)
        )

        def shingle(i: Column) -> Column:
            text = F.concat_ws(" ", F.slice("words", i + 1, size))
            return F.struct(i.alias("place"), F.lit(size).alias("size"), text.alias("shingle"))

        found = F.filter(F.transform(places, shingle), lambda s: s["shingle"].isin(wanted))
        return F.when(F.size("words") >= size, found)

    sizes = sorted({size_of(s) for s in known})
    every = F.flatten(F.array(*(F.coalesce(held(size), F.array()) for size in sizes)))
    return words.select("doc_id", "row_key", F.inline(every))


def _signatures(rows: DataFrame, groups: list[str]) -> DataFrame:
    """The least hash of each group's shingles under every band."""
    bands = F.explode(F.sequence(F.lit(1), F.lit(bands_needed())))
    hashed = rows.select(*groups, "shingle", bands.alias("band")).select(
        *groups, "band", F.xxhash64("band", "shingle").alias("hash")
    )
    return hashed.groupBy(*groups, "band").agg(F.min("hash").alias("least"))


def _best_stretch(hits: Column, total: Column) -> Column:
    """Where a window holds most of a template: ``n`` shingles, ``back`` (minus the first place), ``last``.

    Words may be put in or left out, but no more than the template has shingles,
    so that two notices that follow each other are never taken for one.
    """

    def stretch(hit: Column) -> Column:
        start = hit["place"] - hit["at"]
        near = F.filter(hits, lambda h: F.abs(h["place"] - h["at"] - start) <= total)
        places = F.transform(near, lambda h: h["place"])
        return F.struct(
            F.size(F.array_distinct(F.transform(near, lambda h: h["at"]))).alias("n"),
            (-F.array_min(places)).alias("back"),
            F.array_max(places).alias("last"),
        )

    return F.array_max(F.transform(F.filter(hits, lambda h: h["tells"]), stretch))


def _best_at_each_place(found: DataFrame, reach: int) -> DataFrame:
    """Leave out notices around whose middle another licence's template covers more words.

    No notice is longer than ``reach``.
    """
    near = Window.partitionBy("row_key").orderBy("place").rangeBetween(-reach, reach)
    notice = F.struct("license", "place", "last", F.struct("covered", "containment").alias("rank"))
    middle = (F.col("place") + F.col("last")) / 2
    beaten = F.exists(
        "near",
        lambda o: (o["license"] != F.col("license"))
        & middle.between(o["place"], o["last"])
        & (o["rank"] > F.struct("covered", "containment")),
    )
    return found.withColumn("near", F.collect_set(notice).over(near)).where(~beaten).drop("near")


def license_notices(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """The licences that document rows are under, by the notices in their texts.

    Returns a row for each document row and licence: ``doc_id``, ``row_key``,
    ``license``, ``containment`` (the best notice's part of its template's
    shingles) and ``place``, the position of the first word of a notice. Words
    are compared without case and punctuation. Null texts have no notice; rows
    equal in id, text and source are reported once.
    """
    wanted = _template_rows(docs.sparkSession, templates)
    found = [shingles(text) for _, text in templates]
    hits = stored(_found_shingles(docs, sorted({s for each in found for s in each})))
    widths = F.array(*(F.lit(w) for w in sorted({width_of(len(each)) for each in found})))
    # Templates of fewer words than a shingle have one place.
    widths = F.when(F.col("size") < SHINGLE_WORDS, F.array(F.lit(1))).otherwise(widths)
    wide = hits.select("*", F.explode(widths).alias("width"))
    first = F.floor(F.col("place") / F.col("width"))
    windows = wide.select("*", F.explode(F.array(first - 1, first)).alias("window"))
    window = ["row_key", "size", "width", "window"]
    candidates = (
        _signatures(windows, window)
        .join(_signatures(wanted, ["template", "size", "width"]), ["size", "width", "band", "least"])
        .select(*window, "template")
        .distinct()
    )
    hit = F.struct("place", "at", "tells")
    held = (
        windows.join(wanted, ["size", "width", "shingle"])
        .join(candidates, [*window, "template"], "left_semi")
        .groupBy("doc_id", *window, "template", "license", "total")
        .agg(F.collect_set(hit).alias("hits"))
        .select("doc_id", "row_key", "license", "size", "total", _best_stretch(F.col("hits"), F.col("total")).alias("best"))
        .select(
            "doc_id",
            "row_key",
            "license",
            (F.col("best.n") / F.col("total")).alias("containment"),
            (F.col("best.n") + F.col("size") - 1).alias("covered"),
            (-F.col("best.back")).alias("place"),
            (F.col("best.last") + F.col("size") - 1).alias("last"),
        )
    )
    reach = 2 * max(width_of(len(each)) for each in found) + SHINGLE_WORDS
    return (
        _best_at_each_place(held.where(F.col("containment") >= containment).distinct(), reach)
        .groupBy("doc_id", "row_key", "license")
        .agg(F.max("containment").alias("containment"), F.min("place").alias("place"))
    )
