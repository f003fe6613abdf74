"""Licence notices in documents."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplet.llm.passages import find_passages, find_phrases

#: Standard wording of public licence notices, by SPDX-style name.
NOTICES = [
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("All-Rights-Reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: How notices call a licence in running text, by SPDX-style name.
NAMES = [
    ("AGPL-3.0", "GNU Affero General Public License v3.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("BSD", "BSD License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    ("GPL-2.0", "GNU General Public License v2.0"),
    ("GPL-3.0", "GNU General Public License v3.0"),
    ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License v2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License v3.0"),
    ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
]
#: Creative Commons licences have one wording for all kinds and versions.
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
IDENTIFIERS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"]}


def short_notices() -> list[tuple[str, str]]:
    """Statements that a text is under a licence, and SPDX identifiers, by licence name.
    A licence's name alone is no such statement, except as a title."""
    notices = [(name, f"{verb} under the {called}") for name, called in NAMES for verb in ("licensed", "released", "distributed")]
    notices += [("BSD", "BSD 2-Clause License"), ("BSD", "BSD 3-Clause License")]
    names = {name for name, _ in NAMES}
    for kind, called in CREATIVE_COMMONS.items():
        for version in ("2.0", "3.0", "4.0"):
            name = f"CC-{kind}-{version}"
            names.add(name)
            notices.append((name, f"licensed under CC {kind} {version}"))
            notices.append((name, f"licensed under a Creative Commons {called} {version}"))
    return notices + [(name, f"SPDX-License-Identifier: {i}") for name in sorted(names) for i in IDENTIFIERS.get(name, [name])]


def full_texts() -> list[tuple[str, str]]:
    """Names and whole texts of licences, from the files in ``license_texts``."""
    folder = files("ripplet.llm") / "license_texts"
    return [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in sorted(folder.iterdir(), key=lambda f: f.name)]


def find_licenses(docs: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """Licences that each document states, wherever in its text.

    ``notices`` has ``license`` and ``text``; a licence may have several.  Gives one row
    per document and licence: ``doc_id``, ``license``, the best ``containment`` of a
    notice's five-word shingles, and how many ``notices`` were found.  A notice of fewer
    words must be there whole.  If a licence's name ends in a version that its notice
    mentions, the document must mention it too.  See ``find_passages`` for how notices
    are found and for odd rows.
    """
    version = F.regexp_extract("license", r"-(\d+(\.\d+)*)$", 1).alias("version")
    texts = notices.select(F.struct("license", F.sha2("text", 256).alias("text")).alias("item"), "text", version)
    found = find_passages(docs, texts, containment).unionByName(find_phrases(docs, texts))
    return found.groupBy("doc_id", F.col("item.license").alias("license")).agg(
        F.max("containment").alias("containment"), F.count("*").alias("notices")
    )
