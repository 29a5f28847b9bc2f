"""Licence notices recognised by sentences.

Normalised sentences that licences are known by have identifiers. A text's identifiers, in
order, are matched against rules: each licence is an ordered run of sentence identifiers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read

# Sentences of public licences and notices, by identifier.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-grant-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "all-rights": "All rights reserved.",
}

# Licences by SPDX identifier: the sentence identifiers that follow each other.
RULES = [
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-grant", "apache-copy", "apache-warranty"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("GPL-3.0-or-later", ["gpl-grant-3"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
]


def marked_words(text: Column) -> Column:
    """Lower-case words and numbers with one space between them, or ``|`` where a sentence may start or end.

    That is at a sentence end or colon, a blank line, and a line break before a capital letter.
    Comment marks at line starts do not count as text.
    """
    spaced = F.regexp_replace(text, r"[^\p{L}\p{N}.!?:\n]+", " ")
    borders = F.regexp_replace(spaced, r"[.!?:](?=[ \n]|\z)|\n(?= ?(?:\n|\p{Lu}))", "|")
    words = F.regexp_replace(F.lower(borders), r"[^\p{L}\p{N}|]+", " ")
    return F.regexp_replace(F.concat(F.lit("|"), words, F.lit("|")), r"[ |]*\|[ |]*", "|")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order.

    A known sentence starts and ends at a border, and any borders may lie inside it, so wrapped
    notices and addresses on a line of their own are found.
    """
    known = {" ".join(re.findall("[a-z0-9]+", sentence.lower())): name for name, sentence in SENTENCES.items()}
    pattern = r"\|(" + "|".join(plain.replace(" ", "[ |]") for plain in sorted(known, key=len, reverse=True)) + r")(?=\|)"
    names = F.create_map(*[F.lit(part) for item in known.items() for part in item])
    return F.transform(F.regexp_extract_all(marked_words(text), F.lit(pattern), 1), lambda found: names[F.replace(found, F.lit("|"), F.lit(" "))])


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) with known licence sentences: doc_id, sentence_ids, licences.

    ``sentence_ids`` are in text order; ``licences`` lists, sorted, each licence of which a rule
    matches, leaving out rules that are part of a longer match. It is empty where sentences are
    known but complete no rule. Null and empty texts have no sentences.
    """
    found = docs.select("doc_id", sentence_ids(F.col("text")).alias("sentence_ids")).where(F.size("sentence_ids") > 0)
    run = F.concat(F.lit("|"), F.array_join("sentence_ids", "|"), F.lit("|"))
    matches = []
    for licence, rule in RULES:
        part = "|" + "|".join(rule) + "|"
        longer = ["|" + "|".join(r) + "|" for _, r in RULES if part in "|" + "|".join(r) + "|" and r != rule]
        rest = run
        for whole in longer:
            rest = F.replace(rest, F.lit(whole), F.lit("|"))
        matches.append(F.when(F.contains(rest, F.lit(part)), F.lit(licence)))
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(F.array(*matches)))))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read(spark, tables_dir, "documents"))
