"""Licence notices in documents, recognised by their sentences.

Texts are cut into sentences and lines, normalised to lower-case words, and looked up among
known licence sentences.  Blank lines and copyright lines end a sentence too, whatever comment signs
stand around them, and so do the phrases in ``APART``, before which notices name their program.  The identifiers found, in text order, are matched against rules: a
licence is present if its identifiers occur in the rule's order, other text between them
allowed.  A null or empty text has no licence.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.sources.tables import read_table

# Known licence sentences by identifier.
SENTENCES = {
    "apache-2-line": "Licensed under the Apache License, Version 2.0.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                       "file except in compliance with the License.",
    "apache-2-asf": "The ASF licenses this file to You under the Apache License, Version 2.0 (the \"License\"); you may "
                    "not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at",
    "apache-2-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-address-s": "https://www.apache.org/licenses/LICENSE-2.0",
    "mit-line": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files (the \"Software\"), to deal in the Software without "
                 "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
                 "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                 "Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "gpl-3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-linux": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                   "version 2 as published by the Free Software Foundation.",
    "gpl-warranty": "the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-2-subject": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at "
                  "http://mozilla.org/MPL/2.0/.",
    "mpl-2-copy-s": "If a copy of the MPL was not distributed with this file, You can obtain one at "
                    "https://mozilla.org/MPL/2.0/.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
                     "fee is hereby granted, provided that the above copyright notice and this permission notice "
                     "appear in all copies.",
    "cc-by-nc-4-line": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-line": "Licensed under CC BY-SA 4.0.",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, are permitted "
               "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided "
                  "with the distribution.",
    "bsd-endorse": "its contributors may be used to endorse or promote products derived from this software without "
                   "specific prior written permission.",
}

# Licence and the identifiers that must occur in this order; a licence may have several rules.
RULES = [
    ("Apache-2.0", ["apache-2-line"]),
    *[("Apache-2.0", [header, "apache-2-copy", address]) for header in ("apache-2-header", "apache-2-asf")
      for address in ("apache-2-address", "apache-2-address-s")],
    ("MIT", ["mit-line"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0", ["gpl-3-line"]),
    ("GPL-2.0", ["gpl-2-linux"]),
    ("MPL-2.0", ["mpl-2-subject", "mpl-2-copy"]),
    ("MPL-2.0", ["mpl-2-subject", "mpl-2-copy-s"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-line"]),
    ("CC-BY-4.0", ["cc-by-4-line"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-line"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
]
# The GNU licences share one notice.
for short, kind, version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"),
                             ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]:
    grant = (f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as "
             "published by the Free Software Foundation, ")
    SENTENCES[f"{short}-only"] = f"{grant}version {version} of the License."
    SENTENCES[f"{short}-later"] = f"{grant}either version {version} of the License, or (at your option) any later version."
    RULES += [(short, [f"{short}-only", "gpl-warranty"]), (f"{short}-or-later", [f"{short}-later", "gpl-warranty"])]
# A licence whose sentences also open a longer one.
COVERED_BY = {"BSD-2-Clause": "BSD-3-Clause"}

CUT = "\x01"
# Full stops before white space, colons that end a line (the list after them is numbered), and
# lines without letters and digits.
SENTENCE_END = r"[.?!]+[)\"']*\s+|:\s*\R|\R[^\p{L}\p{N}\r\n]*+\R|(?i:all rights reserved)"
COPYRIGHT_LINE = r"(?:©|\([cC]\)|(?i:copyright)[ \t:]+(?:\d{4}|\p{Lu}))[^\r\n]*"
# Normalised phrases that stand between a name or address and a known sentence.
APART = r"\b(?:is free software|is distributed in|nor the names of|https? www apache org licenses license 2 0)\b"


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def words_of(text: Column, end: str) -> Column:
    """Lower-case words with ``CUT`` between sentences; ``end`` matches there."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, end, CUT)), f"[^a-z0-9{CUT}]+", " ")


def identifiers(words: Column) -> Column:
    """Identifiers of the known sentences, in order."""
    known = F.create_map(*[F.lit(x) for name, s in SENTENCES.items() for x in (normalised(s), name)])
    return F.filter(F.transform(F.split(words, CUT), lambda s: F.try_element_at(known, F.trim(s))),
                    lambda name: name.isNotNull())


def follows(found: Column, wanted: list[str]) -> Column:
    """Whether ``wanted`` occurs in ``found`` in this order."""
    line = F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))
    return line.like("%" + "%".join(f" {name} " for name in wanted) + "%")


def with_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, licenses (sorted names), sentences (identifiers found)."""
    text = F.coalesce("text", F.lit(""))
    prose = words_of(F.regexp_replace(text, COPYRIGHT_LINE, f"$0{CUT}"), SENTENCE_END)
    found = documents.select(
        "doc_id", identifiers(F.regexp_replace(prose, APART, f"{CUT}$0{CUT}")).alias("in_prose"),
        identifiers(words_of(text, r"\R")).alias("in_lines"))
    present = {}
    for name, wanted in RULES:
        present.setdefault(name, []).append(follows(F.col("in_prose"), wanted) | follows(F.col("in_lines"), wanted))
    held = {name: reduce(Column.__or__, tests) for name, tests in present.items()}
    for short, long in COVERED_BY.items():
        held[short] = held[short] & ~held[long]
    return found.select(
        "doc_id",
        F.array_compact(F.array(*[F.when(held[name], name) for name in sorted(held)])).alias("licenses"),
        F.array_union("in_prose", "in_lines").alias("sentences"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return with_licenses(read_table(spark, source_dir, "documents"))
