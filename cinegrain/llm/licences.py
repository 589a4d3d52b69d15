"""Find known licence texts by digest, in DataFrame functions only.

A text is brought to a canonical form: lower case, copyright lines and
punctuation removed, and spellings that licences use alike made equal. Its
digest is then joined to those of known licences. A document that is a
licence from end to end is found that way, and so is each of its lines that
is a whole licence notice. Longer licences are in ``licence_texts``, and more
can be added as a folder of files.

Null and empty texts match nothing, nor do known texts that are empty in
canonical form. Repeated rows and ids each get the result of their own text.
"""

from __future__ import annotations

from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrain.llm.tables import small, table

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_0BSD_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted."""
_BSD_SOURCE_AND_BINARY = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_TEXTS = [
    ("MIT", "MIT License", [_MIT_GRANT]),
    ("ISC", "ISC License", [_ISC_GRANT, _ISC_DISCLAIMER]),
    ("0BSD", "BSD Zero Clause License", [_0BSD_GRANT, _ISC_DISCLAIMER]),
    ("BSD-2-Clause", "BSD 2-Clause License", [_BSD_SOURCE_AND_BINARY, _BSD_DISCLAIMER]),
    ("BSD-3-Clause", "BSD 3-Clause License", [_BSD_SOURCE_AND_BINARY, _BSD_NO_ENDORSEMENT, _BSD_DISCLAIMER]),
    ("Apache-2.0", "", [_APACHE_NOTICE]),
]

#: Licence texts, with and without their title, and the notices by which
#: documents usually name a licence.
KNOWN = [
    *((name, "\n\n".join(parts)) for name, _, parts in _TEXTS),
    *((name, "\n\n".join([title, *parts])) for name, title, parts in _TEXTS if title),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

#: Other titles under which the texts above are common.
TITLES = {
    "MIT": ["The MIT License (MIT)", "The MIT License", "MIT License (MIT)", "MIT"],
    "ISC": ["The ISC License", "ISC License (ISC)", "The ISC License (ISC)", "ISC"],
    "0BSD": ["Zero-Clause BSD", "Zero-Clause BSD License", "BSD Zero Clause License (0BSD)", "0BSD"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "The 2-Clause BSD License", "2-Clause BSD License",
                     "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["The BSD 3-Clause License", "The 3-Clause BSD License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License'],
}
#: What follows this line in a licence is advice on its use, which copies often leave out.
_LAST_LINE = "END OF TERMS AND CONDITIONS"

_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(copyright\s*(\(c\)|©|\d{4}|by\b|:|<|\[)|\(c\)|©|all rights reserved).*$")
#: Spellings on the left count as those on the right, once punctuation is gone.
ALIKE = [("licence", "license"), ("sub license", "sublicense"), ("copyright owner", "copyright holder"),
         ("non infringement", "noninfringement"), ("non commercial", "noncommercial")]


def canonical(text: Column) -> Column:
    text = F.replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " "), F.lit("&"), F.lit(" and "))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in ALIKE:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(F.nullif(canonical(text), F.lit("")).cast("binary"), 256)


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Licence names and texts as a table of ``licence`` and ``text``."""
    rows = F.array(*[F.struct(F.lit(n).alias("licence"), F.lit(t).alias("text")) for n, t in texts])
    return spark.range(1).select(F.inline(rows))


def all_licences(spark: SparkSession) -> DataFrame:
    """``KNOWN``, the same texts under their other titles, and the files of
    ``licence_texts``. These are read here, as executors may not see them."""
    rows = KNOWN + [(name, "\n\n".join([title, *parts])) for name, _, parts in _TEXTS for title in TITLES.get(name, [])]
    for file in files("cinegrain.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, last, _ = text.partition(_LAST_LINE)
        rows += [(name, text), (name, terms), (name, terms + last)]
    names, texts = zip(*rows)
    return spark.createDataFrame(pa.table({"licence": names, "text": texts}))


def licences_in_files(spark: SparkSession, path: str) -> DataFrame:
    """Such a table from a folder of text files, each named for its licence."""
    name = F.regexp_replace("_metadata.file_name", r"\.(txt|md)$", "")
    return spark.read.text(path, wholetext=True).select(name.alias("licence"), F.col("value").alias("text"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``licence`` if
    the whole text is one, and the ``notices`` found as lines, in order of name."""
    digests = small(known.select(digest(F.col("text")).alias("digest"), "licence").where("digest is not null")
                    .groupBy("digest").agg(F.min("licence").alias("licence")))
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), digest(F.col("text")).alias("digest"))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.split("text", "\n")).alias("line"))
    notices = (lines.select("doc_id", "text_hash", digest(F.col("line")).alias("digest")).join(digests, "digest")
               .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
               .agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return (whole.join(digests, "digest", "left").join(notices, same, "left")
            .select("doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and the licence notices in it."""
    return find_licences(table(spark, root, "documents").select("doc_id", "text"), all_licences(spark))
