"""Corpus operators against plain versions, on small texts made up here."""

import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tableferry.llm import benchmark_leaks, compression, licenses, packing, repeated_passages, simhash, token_lengths
from tableferry.llm.batches import map_batches
from tableferry.llm.tokens import TextEncoder, tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, key string, row string, features string"
WORDS = [f"w{i}" for i in range(400)]


def _prose(seed, size):
    return " ".join(random.Random(seed).choices(WORDS, k=size))


@pytest.fixture(scope="module")
def texts():
    shared = _prose(1, 60)
    copy = _prose(2, 80)
    odd = [None, "", " \n\t ", "one", "a b c", "x " * 300, " nbsp  \x1c kept\x85together", "Ü# ä\r\n\r\nÜ# ä"]
    return [
        *odd, copy, copy, copy + " end", f"{_prose(3, 30)}\n{shared} {_prose(4, 50)}", f"{_prose(5, 9)}  {shared}",
        shared + "\t" + shared, _prose(6, 20_000), _prose(7, 34), _prose(7, 34), _prose(8, 35), _prose(8, 35),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Null and repeated ids, repeated rows, and columns named like the operators' own."""
    rows = [(None if i == 3 else i // 2 * 2 if i in (8, 9) else i, t, "en", "k", "r", "f") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _plain_ids(text):
    return Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids


def _words(text):
    return (text or "").encode().split()


def test_repeated_passages_equal_a_count_of_all_windows(documents, texts, empty):
    size, counts = 35, Counter()
    for text in texts:
        words = _words(text)
        counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    want = Counter()
    for text in texts:
        words = _words(text)
        gone = {i + j for i in range(len(words) - size + 1) if counts[tuple(words[i : i + size])] > 1 for j in range(size)}
        want[len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    result = repeated_passages.remove_repeated_passages(documents)
    got = Counter((r.n_words, r.n_removed, b" ".join(_words(r.text))) for r in result.collect())
    assert got == want
    assert set(documents.columns) < set(result.columns)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_notice_in_very_many_texts_is_split_to_fit_an_index(spark):
    notice, size = _prose(1, 33), 35
    rows = repeated_passages.INDEX_WORDS // size
    texts = [f"a{i} b{i} {notice} c{i % (rows - 20)} d{i % (rows - 20)}" for i in range(rows)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    cut = repeated_passages.remove_repeated_passages(documents).where("n_removed > 0")
    assert {(r.doc_id, r.n_removed) for r in cut.collect()} == {(i, size) for i in [*range(20), *range(rows - 20, rows)]}

    shared = repeated_passages._compressed(documents).withColumnRenamed("packed", "text")
    shared = shared.join(repeated_passages._shared_anchors(documents), "key").drop("key")
    segments = map_batches(shared, repeated_passages._contents, "anchor long, codes binary").distinct()
    words = segments.groupBy("anchor").agg({"*": "count"}).agg({"count(1)": "max"}).first()[0] * size
    assert words <= repeated_passages.INDEX_WORDS / 2


def _bits(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_comparing_all_pairs(spark, documents, texts, empty):
    rows = simhash.near_duplicate_groups(documents).collect()
    assert Counter(r.fingerprint % (1 << 64) for r in rows) == Counter(map(_bits, texts))
    assert simhash.near_duplicate_groups(empty).count() == 0
    chooser = random.Random(3)
    values = [chooser.getrandbits(64) for _ in range(20)]
    for value in list(values):
        for _ in range(6):
            for bit in chooser.sample(range(64), chooser.randint(1, 5)):
                value ^= 1 << bit
            values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in set(values)]
    for distance in (1, 4):
        pairs = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
        found = [tuple(r) for r in pairs.collect()]
        assert len(found) == len(set(found)) and set(found) == want


def test_a_segment_differs_by_at_most_one_bit_within_the_distance():
    for distance in range(10):
        segments = simhash._segments(distance)
        for seed in range(3000):
            difference = sum(1 << bit for bit in random.Random(seed).sample(range(64), distance))
            assert min((difference & s).bit_count() for s in segments) <= 1
    assert all(s.bit_count() > 30 for s in simhash._segments(simhash.MAX_DISTANCE))


def test_one_row_of_each_group_stays(documents, texts):
    kept = simhash.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert kept.count() == simhash.near_duplicate_groups(documents).select("root").distinct().count()


def test_chain_of_links_is_one_component(spark):
    from tableferry.llm.components import connected_components

    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (7, 7)], "u long, v long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert roots == {**{i: 0 for i in range(101)}, 400: 400, 500: 400}
    assert connected_components(edges.limit(0)).count() == 0


def test_packing_holds_every_token_once(documents, texts, empty):
    rows = packing.pack_documents(documents).collect()
    want = Counter(np.array([*_plain_ids(t or ""), 1], "<u4").tobytes() for t in texts)
    by_sequence, tokens = {}, Counter()
    for r in rows:
        assert len(r.ids) == 4 * r.length
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        tokens[r.doc_tokens, r.start] += r.length
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= packing.WINDOW_TOKENS
    assert sum(r.length for r in rows) == sum(len(i) // 4 for i in want.elements())
    longest = max(want, key=len)
    pieces = sorted((r for r in rows if r.doc_tokens == len(longest) // 4), key=lambda r: r.start)
    assert zlib.crc32(b"".join(r.ids for r in pieces)) == zlib.crc32(longest)
    assert sum(sum(n for _, n in p) < packing.WINDOW_TOKENS - packing.SMALL_GAP for p in by_sequence.values()) <= 1
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_plain_tokenizers(vocabulary):
    path = tokenizer_path(vocabulary)
    encoder, plain = TextEncoder(path), Tokenizer.from_file(path)
    assert bool(encoder.fast) == (vocabulary == "byte_bpe_50k.json")
    pieces = [" ", "  ", "   ", "\n", "\n\n", "\t", "\xa0", "\x1c", "ab", "Don't", "42", "€%", "é", "<|endoftext|>", "x" * 999]
    texts = ["".join(random.Random(i).choices(pieces, k=12)) for i in range(3000)]
    assert encoder.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_token_profile_equals_sums_over_all_lengths(spark, empty):
    lengths = [0, 3, 3, 5000, 9000, 9000, 9001]
    rows = {r.length: r for r in token_lengths.length_profile(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert row.documents_longer == sum(n > limit for n in lengths)
        assert row.tokens_up_to == sum(n for n in lengths if n <= limit)
        assert row["quantile"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_lengths.length_profile(token_lengths.token_lengths(empty)).count() == 0


def test_screen_statistics_equal_plain_counts(documents, texts, empty):
    want = Counter()
    for text in texts:
        words = _words(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        want[
            len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered), len(words) < 50 or 2 * len(covered) > len(words),
        ] += 1
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, compression.screen(documents).select(names).collect())) == want
    assert compression.screen(empty).count() == 0


def _distance_to_part(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_leaks_equal_the_plain_edit_distance(spark, empty):
    chooser = random.Random(5)
    items = [_prose(100 + i, 20 + i) for i in range(12)]
    rows = []
    for i in range(120):
        passage = list(chooser.choice(items))
        for _ in range(chooser.randint(0, 12)):
            place = chooser.randrange(len(passage))
            passage[place : place + chooser.randint(0, 1)] = chooser.choice(["", "z", "q"])
        rows.append((i, f"{_prose(i, 5)} {''.join(passage)}, {_prose(i + 1, 5)}"))
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "w1")], "item_id long, text string")
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in benchmark_leaks.find_leaks(documents, benchmark).collect()}
    want = {}
    for doc, text in rows:
        for item, pattern in enumerate(items):
            distance = _distance_to_part(pattern, benchmark_leaks.compared_form(text))
            if distance <= len(pattern) * benchmark_leaks.EDIT_PERCENT // 100:
                want[doc, item] = distance
        # a short item counts where it stands as a whole word
        want |= {(doc, 92): 0} if "w1" in benchmark_leaks.compared_form(text).split() else {}
    assert found == want and 20 < len(want) < 120
    clean = benchmark_leaks.without_leaks(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in [*rows, (900, ""), (901, "")]} - {d for d, _ in want}
    assert benchmark_leaks.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_short_items_are_found_with_their_symbols(spark):
    items = ["C++", "2 + 2", "2 + 2", "what is love?", " \n", None]
    texts = ["I learn\nC++.", "Write c and C+++ and C", "So 2 +\t2, he said", "12 + 2", "What  is love? Nobody", "what is lovely", None, ""]
    # a repeated row, a very long text and columns named like the result's
    rows = [(i, text, "x", 1) for i, text in enumerate([*texts, texts[0], "w " * 200_000 + "C++"])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, passage string, item_id int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_leaks.find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (8, 0), (9, 0), (2, 1), (2, 2), (4, 3)}
    assert {(r.start, r.passage) for r in found if r.doc_id == 2} == {(3, "2 + 2")}
    clean = benchmark_leaks.without_leaks(documents, benchmark)
    assert clean.columns == documents.columns and {r.doc_id for r in clean.collect()} == {1, 3, 5, 6, 7}


BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_START + """3. Neither the name of Harbour Boats Inc. nor the names of its contributors may
   be used to endorse or promote products derived from this software without
   specific prior written permission.
"""
# Openings and notices as their authors publish them; holders are made up.
PUBLISHED = {
    BSD_START: ["BSD-2-Clause"],
    BSD_3: ["BSD-3-Clause"],
    BSD_3 + "\n" + BSD_3: ["BSD-3-Clause"],
    "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   1. Definitions.": ["Apache-2.0"],
    "The MIT License (MIT)\n\nCopyright (c) 2020 Harbour Boats": ["MIT"],
    "Copyright 2020 A\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
    "provided that the above\ncopyright notice and this permission notice appear in all copies.\n": ["ISC"],
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.": ["0BSD"],
    "This software is provided 'as-is', without any express or implied\nwarranty. In no event will the authors be held liable for any damages\n"
    "arising from the use of this software.\n\nPermission is granted to anyone to use this software for any purpose,\nincluding commercial applications, "
    "and to alter it and redistribute it\nfreely, subject to the following restrictions:\n\n1. The origin of this software": ["Zlib"],
    "Boost Software License - Version 1.0 - August 17th, 2003\n\nPermission": ["BSL-1.0"],
    "This is free and unencumbered software released into the public domain.\n\nAnyone is free": ["Unlicense"],
    "Mozilla Public License Version 2.0\n==================\n\n1. Definitions": ["MPL-2.0"],
    "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS": ["CC0-1.0"],
    "  GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n Copyright": ["GPL-2.0-only"],
    "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0-only"],
    "  GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n\n Copyright": ["AGPL-3.0-only"],
    "  GNU LESSER GENERAL PUBLIC LICENSE\n   Version 2.1, February 1999\n\n Copyright": ["LGPL-2.1-only"],
    "  GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright": ["LGPL-3.0-only"],
    "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n# License as published "
    "by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version.\n#\n": ["LGPL-2.1-or-later"],
}


def test_licenses_in_their_published_wording(spark):
    texts = [*PUBLISHED, "word " * 200_000 + "\n\n" + BSD_3]
    rows = [(1, text, "x") for text in texts for _ in range(2)]
    found = licenses.recognise_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string").coalesce(1)).collect()
    assert [r.licenses for r in found[::2]] == [r.licenses for r in found[1::2]] == [*PUBLISHED.values(), ["BSD-3-Clause"]]


def test_licenses_by_notice_and_by_full_text(spark, empty):
    parts = (textwrap.fill(licenses.SENTENCES[s], 70) + "." for s in ("mit-grant", "mit-keep", "mit-as-is"))
    mit = textwrap.indent("\n\n".join(parts), "// ", lambda line: True)
    texts = {
        "Some text without a stop\nReleased under the MIT License.": ["MIT"],
        "Copyright (c) 2020 Someone\n\n" + mit.replace("conditions:.", "conditions:"): ["MIT"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': ["Apache-2.0"],
        "Licensed under CC BY-NC 4.0. All rights reserved.": ["CC-BY-NC-4.0", "all-rights-reserved"],
        "A licence to write": [],
        "": [],
    }
    rows = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.recognise_licenses(rows).collect()}
    assert found == {**dict(enumerate(texts.values())), None: []}
    assert licenses.recognise_licenses(empty).count() == 0
    assert all(re.search(licenses.CUE, sentence) for sentence in licenses.SENTENCES.values())
    assert {s for _, ids in licenses.RULES for s in ids.split()} <= set(licenses.SENTENCES)


def test_near_duplicate_groups_broadcast_no_table(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "else")], "doc_id bigint, text string")
    pairs = simhash.close_fingerprints(docs.selectExpr("doc_id AS fingerprint"))
    for frame in (simhash.near_duplicate_groups(docs), simhash.keep_one_of_each_group(docs), pairs):
        frame.collect()
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
