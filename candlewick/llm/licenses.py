"""Finds licence texts by digests of their canonical form.

Case, punctuation, white space, titles, copyright lines and equivalent spellings do not matter. A text
is looked up as a whole, and so is every line of it, as a one-line notice is an entire text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Licence identifier and an entire text or notice that grants it.
KNOWN = [
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", BSD.format(third="")),
    ("BSD-3-Clause", BSD.format(third="3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.")),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]
# Titles that licence files may start with, in canonical form.
TITLES = ["mit license", "the mit license", "mit license mit", "the mit license mit", "isc license", "the isc license", "isc license isc",
          "bsd license", "bsd 2 clause license", "the bsd 2 clause license", "simplified bsd license", "bsd 3 clause license",
          "the bsd 3 clause license", "new bsd license", "modified bsd license", "bsd zero clause license", "zero clause bsd",
          "0bsd license"]
# Different spellings in licence texts, each with its canonical form.
SPELLINGS = {"licence": "license", "merchantibility": "merchantability", "acknowledgement": "acknowledgment",
             "per cent": "percent", " v2": " version 2", " v3": " version 3"}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright(?! (?:notice|holder|owner))|\(c\)|©)[^\n]*$"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, without empty and copyright lines."""
    out = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return F.filter(F.transform(F.split(out, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def whole_digest(lines: Column) -> Column:
    """Digest of an entire text, whatever its line breaks; a title at its start does not count."""
    titled = (F.size(lines) > 1) & F.get(lines, F.lit(0)).isin(TITLES)
    return F.md5(F.array_join(F.when(titled, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))).otherwise(lines), " "))


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licences that each text of ``docs`` (doc_id, text) is, or states on a line of its own.

    Returns doc_id, license (the licence whose entire text it is, or null) and notices (sorted
    licences of its lines). Null and empty texts give null and an empty list. The table of known
    digests is as long as ``known``, so every task gets it whole.
    """
    spark = docs.sparkSession
    texts = spark.createDataFrame(known or KNOWN, "license string, text string") \
        .select("license", whole_digest(canonical_lines(F.col("text"))).alias("digest"))
    digests = texts.groupBy("digest").agg(F.min("license").alias("license"))
    table = F.broadcast(digests.agg(F.map_from_entries(F.collect_list(F.struct("digest", "license"))).alias("known")))
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = lines.select("doc_id", "lines", whole_digest(F.col("lines")).alias("digest")).join(F.broadcast(digests), "digest", "left")
    stated = F.transform("lines", lambda line: F.col("known")[F.md5(line)])
    return whole.join(table, F.lit(True)).select(
        "doc_id", "license", F.array_sort(F.array_distinct(F.filter(stated, lambda x: x.isNotNull()))).alias("notices"))


def document_licenses(spark, root: str) -> DataFrame:
    """Licences found in the document table."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
