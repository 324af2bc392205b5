"""Recognise licences by their sentences.

Sentences are normalised (lower case, letters and digits only) and looked up
among known licence sentences.  A notice such as "This project is released under
the MIT License" or an SPDX line becomes one identifier for each licence it names.
The identifiers found, in text order, are then matched against rules: a licence is
present if the identifiers of one of its rules occur in that order.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.  <name> stands for any words.
SENTENCES = {
    "apache-title": "Apache License\nVersion 2.0, January 2004",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-keep-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-no-endorsement": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author-no-endorsement": "The name of <name> may not be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-redistribute-3": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-redistribute-2": "<name> is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "lgpl2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007",
    "lgpl-redistribute-3": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl-redistribute-2.1": "<name> is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "agpl-redistribute-3": "<name> is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "cc0-notice": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "all-rights-reserved": "All rights reserved",
}

# Names that notices use, without the words "license" and "version".
NAMES = {
    "Apache-2.0": ("Apache 2.0", "Apache Software 2.0"),
    "MIT": ("MIT", "MIT (MIT)", "Expat"),
    "ISC": ("ISC",),
    "0BSD": ("0BSD", "BSD Zero Clause"),
    "BSD-2-Clause": ("BSD-2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"),
    "BSD-3-Clause": ("BSD-3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"),
    "GPL-2.0": ("GPL 2", "GNU GPL 2", "GNU General Public 2"),
    "GPL-3.0": ("GPL 3", "GNU GPL 3", "GNU General Public 3"),
    "LGPL-2.1": ("LGPL 2.1", "GNU LGPL 2.1", "GNU Lesser General Public 2.1"),
    "LGPL-3.0": ("LGPL 3", "GNU LGPL 3", "GNU Lesser General Public 3"),
    "AGPL-3.0": ("AGPL 3", "GNU AGPL 3", "GNU Affero General Public 3"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public 2.0"),
    "EPL-2.0": ("EPL 2.0", "Eclipse Public 2.0"),
    "BSL-1.0": ("BSL 1.0", "Boost Software 1.0"),
    "Zlib": ("zlib",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"),
}
# Of these licences, a notice may also allow later versions.
_WITH_LATER = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")

# Ordered identifiers that prove a licence; other sentences may stand between them.
RULES = (
    ("Apache-2.0", ("apache-title",)),
    ("Apache-2.0", ("apache-comply", "apache-as-is")),
    ("MIT", ("mit-grant", "mit-keep-notice")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author-no-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0", ("gpl3-title",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("LGPL-2.1", ("lgpl2.1-title",)),
    ("AGPL-3.0", ("agpl3-title",)),
    ("GPL-3.0-or-later", ("gpl-redistribute-3",)),
    ("GPL-2.0-or-later", ("gpl-redistribute-2",)),
    ("LGPL-3.0-or-later", ("lgpl-redistribute-3",)),
    ("LGPL-2.1-or-later", ("lgpl-redistribute-2.1",)),
    ("AGPL-3.0-or-later", ("agpl-redistribute-3",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("all-rights-reserved", ("all-rights-reserved",)),
)
# What belongs to the text of another licence is not reported beside it.
INCLUDED = {"all-rights-reserved": ("BSD-2-Clause", "BSD-3-Clause"), "BSD-2-Clause": ("BSD-3-Clause",)}

# Sentences end at these marks before white space, but not after "v." for version, or
# at a line that is empty but for comment signs.
_SENTENCE_END = r"(?<!\b[vV])[.;:!?](?=\s|$)|\n[\s/#*;%!<>-]*\n"
# How normalised notices begin, unless they deny or only mention a licence.
_NOTICE = (
    r"^(?!.*\b(?:not|never|no longer|formerly|previously|unless|if|that|which)\b.* under )"
    r"(?:(?:spdx )?licen[sc]e(?: identifier)? |(?:(?:\w+ ){1,8}(?:is|are) )?(?:(?:dual|also) )?(?:licensed|licenced|released|distributed|published|available|made available) under "
    r"|(?:\w+ ){1,8}licenses this \w+ to you under )(?:the )?(?:terms (?:and conditions )?of )?(?:either )?"
)
# What may follow the names in a notice.
_AFTER_NAMES = r" (?:the license|see|as found|found in|which|a copy)\b.*$"
# Between two names, but not before "or later".
_NEXT_NAME = r" (?:or|and) (?!later|at your|any)"
# Words that names are told apart without, and a final zero of versions.
_FILLER = r"\b(?:a|the|licen[sc]es?|version|only|international|public domain dedication)\b|\bv(?= ?\d)|(?<=gpl)v(?=\d)|(?<=\b\d) 0\b"
_LATER = r" or (?:at your option )?(?:any )?later(?: version)?$"


def _plain(text: str) -> str:
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


def _name_key(name: str) -> str:
    """A licence's name as notices are looked up by it."""
    return "licence " + re.sub(" +", " ", re.sub(_FILLER, " ", _plain(name))).strip()


def _names_in(piece: Column) -> Column:
    """One lookup key for each licence that a notice names; other pieces stay as they are."""

    def key(name: Column) -> Column:
        later = F.when(name.rlike(_LATER), F.lit(" or later")).otherwise(F.lit(""))
        bare = F.regexp_replace(F.regexp_replace(name, _LATER, ""), _FILLER, " ")
        return F.concat(F.lit("licence "), F.trim(F.regexp_replace(bare, " +", " ")), later)

    # Few pieces pass the plain search, which is faster than the pattern.
    notice = (piece.contains(" under ") | piece.startswith("licen") | piece.startswith("spdx ")) & piece.rlike(_NOTICE)
    names = F.regexp_replace(F.regexp_replace(piece, _NOTICE, ""), _AFTER_NAMES, "")
    return F.when(notice, F.transform(F.split(names, _NEXT_NAME), key)).otherwise(F.array(piece))


def sentence_ids(text: Column, end: str, sentences: dict[str, str], names: dict[str, tuple[str, ...]]) -> Column:
    """Identifiers of the known sentences and named licences in ``text`` cut at ``end``, in text order.

    A known sentence that is cut itself needs all its pieces, one after the other.
    """
    later = F.regexp_replace(F.lower(text), r"\+(?<=\d\+)", " or later")
    normal = F.regexp_replace(F.regexp_replace(later, end, "\u0001"), "[^a-z0-9\u0001]+", " ")
    pieces = F.filter(F.transform(F.split(normal, "\u0001"), lambda p: F.trim(p)), lambda p: p != "")
    pieces = F.flatten(F.transform(pieces, _names_in))

    known = {}
    for name, sentence in sentences.items():
        parts = [tuple(map(_plain, part.split("<name>"))) for part in re.split(end, sentence)]
        known[name] = [part for part in parts if any(part)]
    for licence, written in names.items():
        for i, name in enumerate(written):
            known[f"named-{licence}", i] = [(_name_key(name),)]
            if licence in _WITH_LATER:
                known[f"named-{licence}-or-later", i] = [(_name_key(name) + " or later",)]
    numbers = {part: i for i, part in enumerate(dict.fromkeys(chain.from_iterable(known.values())))}
    table = F.create_map(*[F.lit(x) for part, i in numbers.items() if len(part) == 1 for x in (part[0], i)])
    # Sentences of one piece, by its number.
    single = {numbers[parts[0]]: name if isinstance(name, str) else name[0] for name, parts in known.items() if len(parts) == 1}
    single_table = F.create_map(*[F.lit(x) for x in chain.from_iterable(single.items())])

    def number(piece: Column) -> Column:
        open_parts = [(part, i) for part, i in numbers.items() if len(part) == 2]
        return F.coalesce(
            F.try_element_at(table, piece),
            *[F.when(piece.startswith(a) & piece.endswith(b), F.lit(i)) for (a, b), i in open_parts],
        )

    def found_names(found: Column) -> Column:
        def ending_at(number: Column, i: Column) -> Column:
            hits = []
            for name, parts in sorted(((n, p) for n, p in known.items() if len(p) > 1), key=lambda item: -len(item[1])):
                hit = number == numbers[parts[-1]]
                for back, part in enumerate(parts[-2::-1], 1):
                    hit = hit & (F.get(found, i - back) == numbers[part])
                hits.append(F.when(hit, F.lit(name)))
            return F.when(number.isNotNull(), F.coalesce(*hits, F.try_element_at(single_table, number)))

        return F.filter(F.transform(found, ending_at), lambda name: name.isNotNull())

    # An array of one element, so that the numbers are found once and not for each piece.
    return F.transform(F.array(F.transform(pieces, number)), found_names)[0]


def recognise_licences(
    docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES, names: dict[str, tuple[str, ...]] = NAMES
) -> DataFrame:
    """Per document: doc_id, ``sentence_ids`` in text order and the sorted ``licences`` they prove.

    A text is read twice, once by sentences that may run over several lines
    and once by lines, because notices often stand on a line of their own.
    Null and empty texts have no sentences and no licence.  Every row is judged by itself, repeated ones too.
    """
    later = [f"{name}-or-later" for name in names if name in _WITH_LATER]
    rules = (*rules, *[(name, (f"named-{name}",)) for name in [*names, *later]])

    def proven(ids: Column) -> Column:
        sequence = F.concat(F.lit(";"), F.array_join(ids, ";;"), F.lit(";"))
        hits = [F.when(sequence.like("%" + "%".join(f";{i};" for i in rule) + "%"), F.lit(name)) for name, rule in rules]
        return F.array_compact(F.array(*hits))

    found = docs.select(
        "doc_id",
        sentence_ids(F.coalesce("text", F.lit("")), _SENTENCE_END, sentences, names).alias("by_sentence"),
        sentence_ids(F.coalesce("text", F.lit("")), r"\n", sentences, names).alias("by_line"),
    )
    licences = F.array_union(proven(F.col("by_sentence")), proven(F.col("by_line")))
    for part, wholes in INCLUDED.items():
        whole = F.arrays_overlap(licences, F.array(*map(F.lit, wholes)))
        licences = F.when(whole, F.array_remove(licences, part)).otherwise(licences)
    longer = F.when(F.size("by_sentence") >= F.size("by_line"), F.col("by_sentence")).otherwise(F.col("by_line"))
    return found.select("doc_id", longer.alias("sentence_ids"), F.array_sort(licences).alias("licences"))
