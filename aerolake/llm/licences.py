"""Which licences a document states: known sentences in it, in the order of a licence's text.

Sentences are reduced to lower-case words and looked up among the sentences that licences consist of. One with
marks inside at which texts are cut, such as a colon, is looked up part by part and counts if all parts follow each
other. The identifiers found in a document, in order, are then matched with the sequence that each licence requires.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import let

#: Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-name": "Released under the MIT License.",
    "mit-name-2": "Licensed under the MIT License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-warranty": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-free-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-name": "This work is licensed under the GNU General Public License, version 3.",
    "mpl-source": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-name": "Licensed under CC BY 4.0.",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0.",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}
#: The sentences that state each licence, in order; other text may lie between them, but no other known sentence.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-name-2"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty"]),
    ("Apache-2.0", ["apache-name"]),
    ("Apache-2.0", ["apache-grant", "apache-use"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-free-2"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("MPL-2.0", ["mpl-source"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("Unlicense", ["unlicense-free"]),
    ("All rights reserved", ["reserved"]),
]
#: Ends of sentences: closing marks before white space, and blank lines. Other line ends may be mere wraps.
_BREAK = r"(?<=[.!?:;])\s+|\n\s*\n"
#: Lines over which a licence sentence may be wrapped.
_WRAPS = 16


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _candidates(text: Column) -> Column:
    """Positions and hashes of all pieces that may be a sentence.

    A sentence ends with its piece and may begin at any of the last lines in it, or it is a line of its own.
    """
    def lines_of(piece: Column, at: Column) -> Column:
        def begun(lines: Column) -> Column:
            ends = F.transform(lines, lambda line, i: F.struct(at.alias("piece"), i.alias("line"), F.when(
                F.size(lines) - i <= _WRAPS, F.array_join(F.slice(lines, i + 1, _WRAPS), " ")).otherwise(line).alias("said")))
            single = F.transform(lines, lambda line, i: F.struct(at.alias("piece"), i.alias("line"), line.alias("said")))
            return F.when(F.size(lines) == 1, single).otherwise(F.concat(ends, single))

        return let(F.split(piece, "\n"), begun)

    pieces = F.flatten(F.transform(F.split(text, _BREAK), lines_of))
    return F.transform(pieces, lambda p: F.struct(p.piece.alias("piece"), p.line.alias("line"), F.xxhash64(_normal(p.said)).alias("hash")))


def scan(docs: DataFrame) -> DataFrame:
    """`(doc_id, sentences, licences)` of the documents with at least one known sentence.

    `sentences` are the identifiers in order of the text, `licences` the names whose rules they fulfil, sorted
    and possibly none. Null and empty texts have no sentences. Rows equal in id and text give one row.
    """
    parts = [(name, at, len(cut), re.sub(r"[^\w]+|_", " ", part.lower()).strip())
             for name, text in SENTENCES.items() for cut in [re.split(_BREAK, text)] for at, part in enumerate(cut)]
    known = docs.sparkSession.createDataFrame(parts, "name string, part int, parts int, said string")
    names = F.broadcast(known.select("name", "part", "parts", F.xxhash64("said").alias("hash")))  # the sentences listed above
    found = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(_candidates(F.col("text"))).alias("at"))
             .select("doc_id", "text_hash", "at.*").join(names, "hash"))
    whole = (found.groupBy("doc_id", "text_hash", "name", "parts", (F.col("piece") - F.col("part")).alias("piece"))
             .agg(F.collect_set("part").alias("met"), F.collect_set(F.when(F.col("part") == 0, F.col("line"))).alias("lines"))
             .where(F.size("met") == F.col("parts")).withColumn("line", F.explode("lines")))
    ordered = whole.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("piece", "line", "name"))).alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"|{s}|" for s in rule)).alias("rule")) for name, rule in RULES])
    read = F.concat(F.lit("|"), F.array_join("found.name", "||"), F.lit("|"))
    stated = let(read, lambda text: F.filter(rules, lambda r: F.contains(text, r.rule)))
    return ordered.select("doc_id", F.col("found.name").alias("sentences"),
                          F.array_sort(F.array_distinct(F.transform(stated, lambda r: r.licence))).alias("licences"))
