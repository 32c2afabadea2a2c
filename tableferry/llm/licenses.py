"""Recognise licences by their sentences.

A text is split into sentences, which are normalised and looked up among known
licence sentences.  What remains is a short sequence of sentence identifiers in
text order.  Licence rules, each a sequence of identifiers, are matched against
it from the most to the least specific; a match uses its sentences up, so a
full licence text doesn't also count as its one-line notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known sentences: identifier and wording (letter case, punctuation, line
# breaks and comment marks don't matter).
SENTENCES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2-use": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',
    "apache-2-copy": "You may obtain a copy of the License at",
    "apache-2-url": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-url-https": "https://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-2-see": "See the License for the specific language governing permissions and limitations under the License",
    "apache-2-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "apache-2-title-https": "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/",
    "apache-2-spdx": "SPDX-License-Identifier: Apache-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-title": "The MIT License (MIT)",
    "mit-name": "MIT License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "mit-spdx": "SPDX-License-Identifier: MIT",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-endorse-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-2-spdx": "SPDX-License-Identifier: BSD-2-Clause",
    "bsd-3-spdx": "SPDX-License-Identifier: BSD-3-Clause",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3-licensed": "Licensed under the GNU General Public License v3.0",
    "gpl-2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "gpl-no-warranty-long": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "agpl-3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl-2-1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2-1-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl-no-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "gpl-3-spdx": "SPDX-License-Identifier: GPL-3.0-or-later",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "mpl-2-spdx": "SPDX-License-Identifier: MPL-2.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc0-dedication": "This work is dedicated to the public domain under the CC0 1.0 license",
    "cc0-title": "CC0 1.0 Universal",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-as-is": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "psf-2-title": "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2",
    "reserved": "All rights reserved",
}
# Licence and sentence sequence, tried in this order.
RULES = [
    ("Apache-2.0", "apache-2-use apache-2-copy apache-2-url apache-2-as-is apache-2-see"),
    ("Apache-2.0", "apache-2-use apache-2-copy apache-2-url-https apache-2-as-is apache-2-see"),
    ("Apache-2.0", "apache-2-title apache-2-use"),
    ("Apache-2.0", "apache-2-use"),
    ("MIT", "mit-title mit-grant mit-keep mit-as-is"),
    ("MIT", "mit-name mit-grant mit-keep mit-as-is"),
    ("MIT", "mit-grant mit-keep mit-as-is"),
    ("MIT", "mit-grant mit-keep"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse-author"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    # full texts end with the notice to put on a program
    ("GPL-2.0-only", "gpl-2-title gpl-2-later gpl-no-warranty-long"),
    ("GPL-3.0-only", "gpl-3-title gpl-free gpl-no-warranty-long"),
    ("AGPL-3.0-only", "agpl-3-title agpl-3-later gpl-no-warranty-long"),
    ("LGPL-2.1-only", "lgpl-2-1-title lgpl-2-1-later lgpl-no-warranty"),
    ("MPL-2.0", "mpl-2-title mpl-2-terms"),
    ("GPL-2.0-or-later", "gpl-2-later gpl-no-warranty-long"),
    ("GPL-2.0-or-later", "gpl-2-later gpl-no-warranty"),
    ("GPL-3.0-or-later", "gpl-free gpl-no-warranty-long"),
    ("AGPL-3.0-or-later", "agpl-3-later gpl-no-warranty-long"),
    ("AGPL-3.0-or-later", "agpl-3-later"),
    ("LGPL-2.1-or-later", "lgpl-2-1-later lgpl-no-warranty"),
    ("LGPL-2.1-or-later", "lgpl-2-1-later"),
    ("Zlib", "zlib-as-is zlib-grant"),
    ("BSL-1.0", "boost-title boost-grant"),
    ("BSL-1.0", "boost-grant"),
    ("GPL-2.0-or-later", "gpl-2-later"),
    ("GPL-3.0-or-later", "gpl-free gpl-no-warranty"),
    ("GPL-3.0-or-later", "gpl-free"),
    ("Apache-2.0", "apache-2-notice"),
    ("Apache-2.0", "apache-2-title"),
    ("Apache-2.0", "apache-2-title-https"),
    ("Apache-2.0", "apache-2-spdx"),
    ("MIT", "mit-notice"),
    ("MIT", "mit-licensed"),
    ("MIT", "mit-title"),
    ("MIT", "mit-name"),
    ("MIT", "mit-spdx"),
    ("BSD-2-Clause", "bsd-2-spdx"),
    ("BSD-3-Clause", "bsd-3-spdx"),
    ("GPL-3.0-only", "gpl-3-notice"),
    ("GPL-3.0-only", "gpl-3-licensed"),
    ("GPL-3.0-or-later", "gpl-3-spdx"),
    ("GPL-2.0-only", "gpl-2-title"),
    ("GPL-3.0-only", "gpl-3-title"),
    ("AGPL-3.0-only", "agpl-3-title"),
    ("LGPL-2.1-only", "lgpl-2-1-title"),
    ("LGPL-3.0-only", "lgpl-3-title"),
    ("MPL-2.0", "mpl-2-title"),
    ("MPL-2.0", "mpl-2-terms"),
    ("MPL-2.0", "mpl-2-spdx"),
    ("CC-BY-4.0", "cc-by-notice"),
    ("CC-BY-4.0", "cc-by-long"),
    ("CC-BY-SA-4.0", "cc-by-sa-notice"),
    ("CC-BY-SA-4.0", "cc-by-sa-long"),
    ("CC-BY-NC-4.0", "cc-by-nc-notice"),
    ("CC-BY-NC-4.0", "cc-by-nc-long"),
    ("CC0-1.0", "cc0-dedication"),
    ("CC0-1.0", "cc0-title"),
    ("ISC", "isc-grant"),
    ("ISC", "isc-grant-and"),
    ("0BSD", "0bsd-grant"),
    ("Unlicense", "unlicense-free"),
    ("BSL-1.0", "boost-title"),
    ("PSF-2.0", "psf-2-title"),
    ("all-rights-reserved", "reserved"),
]
# Every known sentence holds one of these, so others need not be normalised.
CUE = "(?i)licen|permi|redistrib|warrant|notice|all rights|cc0|public domain"
# A stop before a capital letter or digit-free mark ends a sentence ("v. 2.0"
# doesn't), and so does a line with nothing but comment marks or the number of
# the next clause.
SENTENCE_END = r"(?<=[.!?])\s+(?=[^\sa-z0-9])|\n[ \t#*/;-]*(?:\n|\(?[0-9a-e][.)]\s)"
# Licences of this form name their own holder here.
HOLDER = "^neither the names? of .+ nor the names? of (its|any|other) contributors? "


def _normalised(text: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, HOLDER, "neither holder nor contributors ")


def _sentences(text: Column) -> Column:
    """Sentences in order; one that spans lines comes whole, then line by line,
    for a notice below a line that doesn't end in a full stop."""
    parts = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(CUE))
    return F.flatten(
        F.transform(parts, lambda s: F.when(s.contains("\n"), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s)))
    )


def recognise_licenses(documents: DataFrame) -> DataFrame:
    """The licences each document names or holds.

    Returns for every row ``doc_id``, ``sentence_ids`` (known licence sentences
    in text order) and ``licenses`` (distinct, most specific rule first).  Both
    are empty for null, empty and other texts.  Rows are read one by one, so
    null or repeated ids do no harm.
    """
    known = F.create_map(*[part for name, words in SENTENCES.items() for part in (_normalised(F.lit(words)), F.lit(name))])
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(f" {ids.replace(' ', '  ')} ").alias("ids")) for name, ids in RULES])
    found = F.filter(
        F.transform(_sentences(F.coalesce("text", F.lit(""))), lambda s: F.element_at(known, _normalised(s))),
        lambda name: name.isNotNull(),
    )
    ids = documents.select(F.col("doc_id").cast("long"), found.alias("sentence_ids"))
    # each identifier has its own blanks, so a text repeated right away matches again
    start = F.struct(
        F.concat(F.lit(" "), F.concat_ws("  ", "sentence_ids"), F.lit(" ")).alias("left"),
        F.array().cast("array<string>").alias("licenses"),
    )
    matched = F.aggregate(
        rules,
        start,
        lambda state, rule: F.struct(
            F.replace(state["left"], rule["ids"], F.lit(" | ")).alias("left"),
            F.when(state["left"].contains(rule["ids"]), F.array_append(state["licenses"], rule["license"]))
            .otherwise(state["licenses"])
            .alias("licenses"),
        ),
        lambda state: F.array_distinct(state["licenses"]),
    )
    nothing = F.array().cast("array<string>")
    return ids.withColumn("licenses", F.when(F.size("sentence_ids") > 0, matched).otherwise(nothing))


def scan_corpus(spark: SparkSession, source_root: str) -> DataFrame:
    """Scan the documents table for licences."""
    return recognise_licenses(spark.read.parquet(f"{source_root}/documents.parquet"))
