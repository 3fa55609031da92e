"""Language, toxicity, URL and licence judgements: held-out accuracy and odd rows."""

import re
import zlib

import pytest
from pyspark.sql import functions as F

from gapcast.llm import language_id, licences, queries, toxicity, url_filter
from gapcast.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, score double, found string"

# Made-up rows: no text, no letters, one letter, a very long text.
ODD = [(1, None, None, 0.0, ""), (2, "", "en", 0.0, ""), (3, "12 % 34", "en", 0.0, ""), (4, "x", None, 0.0, ""), (5, "the " * 50_000, "en", 0.0, "")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


def test_held_out_languages(spark, sf_medium):
    found = queries.document_languages(spark, sf_medium).join(read_table(spark, sf_medium, "documents"), "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in found)
    held_out = [r["lang_pred"] == r["lang"] for r in found if r["held_out"] and r["lang_pred"] != "und"]
    assert len(held_out) > 250 and sum(held_out) / len(held_out) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_languages_of_odd_rows(spark, sf_small, odd):
    profiles = language_id.learn_profiles(read_table(spark, sf_small, "documents"))
    found = {r["doc_id"]: r["found"] for r in odd.drop("found").withColumn("found", language_id.language(F.col("text"), profiles)).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3)] == ["und"] * 3 and found[5]["lang"] == "en" and found[4]["lang"] != "und"
    kept = language_id.drop_unidentified(odd, profiles)
    assert kept.columns == odd.columns and 5 in [r["doc_id"] for r in kept.collect()]
    nothing = language_id.learn_profiles(odd.limit(0))
    assert nothing.names == [] and nothing.closest("some text") == ("und", 0.0)


def test_out_of_place_distance():
    a, b = (language_id.ranked(language_id.ngrams(t), 9).tolist() for t in ("abc abd", "xyz xyw"))
    profiles = language_id.Profiles({"one": a, "two": b}, 9)
    assert profiles.closest("abc abd") == ("one", 1.0)
    assert profiles.closest("XYZ, xyw!") == ("two", 1.0)


def test_held_out_toxicity(spark, sf_medium):
    labels = read_table(spark, sf_medium, "labels")
    scored = queries.toxic_documents(spark, sf_medium)
    assert scored.count() == read_table(spark, sf_medium, "documents").count()
    rows = scored.join(labels, "doc_id").where("toxic is not null").collect()
    held_out = [r for r in rows if r["held_out"]]
    bad, good = ([r["score"] for r in held_out if r["toxic"] == t] for t in (1, 0))
    ranked = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert ranked > 0.85


def test_toxicity_of_odd_rows(spark, sf_small, odd):
    docs, labels = read_table(spark, sf_small, "documents"), read_table(spark, sf_small, "labels")
    untaught = toxicity.learn_toxicity(docs, labels.limit(0))
    taught = toxicity.learn_toxicity(docs, labels)
    for model, top in ((untaught, 0.0), (taught, 0.5)):
        scores = [r[0] for r in odd.select(toxicity.toxicity(F.col("text"), model)).collect()]
        assert all(0 <= s <= top for s in scores[:3])


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_url_rules(spark, odd_dir):
    urls = {r["page_id"]: r["url"] for r in read_table(spark, odd_dir, "pages").select("page_id", "url").collect()}
    for r in queries.page_verdicts(spark, odd_dir).collect():
        host, path, rule, verdict = plain_verdict(urls[r["page_id"]], queries.URL_RULES)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")


def test_odd_urls(spark):
    # Made-up addresses.
    urls = ["http://A.Example.NET/en/x?q#f", "x://net", "x://net/", "notnet://hotnet/", "a?b://c.net/d", None, "no scheme", "", "://", "http://example.com:80/de/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = pages.select("url", F.lit(None).cast("int").alias("bad"))
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, outcomes, queries.URL_RULES).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = plain_verdict(url, queries.URL_RULES)
        assert tuple(found[i])[1:5] == (host, path, rule, verdict or "allow")
    assert url_filter.judge_urls(pages.limit(0), outcomes.limit(0), queries.URL_RULES).count() == 0


def test_bad_hosts_are_blocked_and_small_ones_follow_their_domain(spark):
    # Made-up outcomes: one bad host, one bad domain with a host seen once, many good hosts.
    seen = [("http://bad.good.org/", 1)] * 40 + [(f"http://h{i}.good.org/", 0) for i in range(30) for _ in range(20)]
    seen += [(f"http://h{i}.evil.com/", 1) for i in range(30) for _ in range(20)] + [("http://new.evil.com/", None), ("http://once.good.org/", 1)]
    outcomes = spark.createDataFrame(seen, "url string, bad int")
    pages = outcomes.distinct().withColumn("page_id", F.monotonically_increasing_id())
    verdict = {r["host"]: r["verdict"] for r in url_filter.judge_urls(pages, outcomes, []).collect()}
    assert verdict["bad.good.org"] == verdict["new.evil.com"] == "block"
    assert verdict["once.good.org"] == verdict["h3.good.org"] == "allow"


def test_reputation_equals_a_plain_computation(spark):
    # Made-up counts of bad and of all judged pages, for hosts of two domains under two suffixes.
    seen = {"a.x.com": (9, 10), "b.x.com": (1, 2), "a.y.org": (0, 30), "b.y.org": (3, 40), "c.y.org": (0, 0)}
    rows = [(h, int(i < bad)) for h, (bad, n) in seen.items() for i in range(n)] + [("c.y.org", None)]
    found = {r["host"]: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}

    def shrunk(groups, prior):
        """Posterior means of one level, from (bad, total) per group and the group's prior."""
        judged = [(b, n, prior[g]) for g, (b, n) in groups.items() if n]
        excess = sum(n * (b / n - p) ** 2 - p * (1 - p) for b, n, p in judged)
        room = sum((n - 1) * p * (1 - p) for _, n, p in judged)
        weight = 1 / min(max(excess / room, 1e-3), 0.5) - 1
        return {g: (b + weight * prior[g]) / (n + weight) for g, (b, n) in groups.items()}

    def level(labels):
        names = {h: ".".join(h.split(".")[-labels:]) for h in seen}
        return {g: tuple(sum(seen[h][i] for h in seen if names[h] == g) for i in (0, 1)) for g in names.values()}

    means = shrunk(level(1), dict.fromkeys(level(1), 13 / 82))
    for labels in (2, 3):
        means = shrunk(level(labels), {g: means[g.split(".", 1)[1]] for g in level(labels)})
    assert {h: r["mean"] for h, r in found.items()} == pytest.approx(means)


def test_domains_follow_the_given_suffixes(spark):
    # Made-up hosts with their domain and suffix.
    expected = {
        "www.a.com.sg:80": ("a.com.sg", "com.sg"), "b.com.sg": ("b.com.sg", "com.sg"), "com.sg": ("com.sg", "com.sg"), "x.y.org": ("y.org", "org"),
        "a.b.c.ck": ("b.c.ck", "c.ck"), "a.www.ck": ("www.ck", "ck"), "ck": ("ck", "ck"), "a.b.s3.host.com": ("b.s3.host.com", "s3.host.com"), "": ("", ""),
    }
    names = spark.createDataFrame([(h,) for h in expected], "host string")
    columns = url_filter.domain_and_suffix(F.col("host"), ["com", "com.sg", "*.ck", "!www.ck", "s3.host.com", "host.com"])
    assert {r[0]: (r[1], r[2]) for r in names.select("host", *columns).collect()} == expected


def test_strangers_under_a_given_suffix_share_no_reputation(spark):
    # Made-up outcomes: bad and good sites under one suffix, and an unjudged host of a good site.
    seen = [("http://www.evil.com.sg/", 1)] * 400 + [(f"http://www.good{h}.com.sg/", 0) for h in range(3) for _ in range(20)]
    outcomes = spark.createDataFrame([*seen, ("http://new.good1.com.sg/", None)], "url string, bad int")
    pages = outcomes.select("url").distinct().withColumn("page_id", F.monotonically_increasing_id())
    share = {r["host"]: r["bad_share"] for r in url_filter.judge_urls(pages, outcomes, [], suffixes=["com.sg"]).collect()}
    assert share["new.good1.com.sg"] < 0.1 < 0.9 < share["www.evil.com.sg"]


def test_a_host_far_worse_than_the_others_is_blocked(spark):
    # Made-up outcomes: three in ten pages of one host are bad, one in a hundred of the others.
    seen = [("http://poor.site.org/", int(i % 10 < 3)) for i in range(200)]
    seen += [(f"http://h{h}.site.org/", int(i == 0)) for h in range(30) for i in range(100)]
    outcomes = spark.createDataFrame(seen, "url string, bad int")
    pages = outcomes.select("url").distinct().withColumn("page_id", F.monotonically_increasing_id())
    blocked = url_filter.judge_urls(pages, outcomes, []).where("verdict = 'block'").collect()
    assert [r["host"] for r in blocked] == ["poor.site.org"]


def test_licence_statements(spark, sf_small):
    # Made-up paragraphs around real licence phrases.
    texts = {
        1: "Some words.\nLicensed under the Apache License, Version 2.0.\nMore words.", 2: "Released under the MIT License.",
        3: "This work is licensed under the GNU General Public License, version 3.", 4: "He lost his driving licence on a version of the road.",
        5: None, 6: "", 7: "permission " * 20_000,
    }
    model = licences.learn_licences(read_table(spark, sf_small, "documents"))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, family string")
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in licences.find_licences(docs, model).collect()}
    assert found == {(1, 1): "Apache-2.0", (2, 0): "MIT", (3, 0): "GPL"}
    assert licences.find_licences(docs.limit(0), model).count() == 0


def test_licence_notices_with_other_wording(spark, sf_medium):
    # Made-up files with notices as projects word them; none repeats a template in full.
    texts = [
        ("Apache-2.0", """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */"""),
        ("GPL", """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public License
# as published by the Free Software Foundation; either version 2
# of the License, or (at your option) any later version."""),
        ("BSD", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""),
        ("ISC", """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the notice appears in all copies."""),
        ("EPL-2.0", """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at its site"""),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("GPL", "SPDX-License-Identifier: GPL-2.0-only"),
        ("unknown", "Licensed under the terms of the Quokka Public License, version 5."),
        ("MIT", "Released under the MIT License.\nThis software is licensed under the MIT license."),
    ]
    model = licences.learn_licences(read_table(spark, sf_medium, "documents"))
    docs = spark.createDataFrame([(i, f"The first words.\n\n{text}\n\nThe last words.") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licences.find_licences(docs, model).collect())
    assert found == [(i, 1, family) for i, (family, _) in enumerate(texts)]


def test_licence_classifier_learns_from_all_text(spark):
    # Made-up texts: 30 ordinary paragraphs in each of 200 documents, and one notice that is not ordinary.
    text = "\n\n".join(f"The end of the road, part {i}." for i in range(30))
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(text + "\n\nReleased under the MIT License.").alias("text"))
    windows = licences.template_windows(docs)
    counts = licences.ordinary_text(windows).agg(F.sum(F.col("fitted") + F.col("held_out")), F.min("fitted"), F.min("held_out")).first()
    assert counts[0] == 200 * 30 and counts[1] > 0 and counts[2] > 0
    found = licences.find_licences(docs, licences.learn_licences(docs, windows), windows=windows)
    assert found.where("family = 'MIT' and paragraph = 30").count() == found.count() == 200


def test_licence_statements_in_long_lines(spark, sf_medium):
    docs = read_table(spark, sf_medium, "documents")
    words = " ".join(r["text"] for r in docs.where("lang = 'en' and length(text) > 3000").orderBy("doc_id").limit(40).collect()).split()
    # Made-up lines: every known statement in the middle of 3,000 ordinary words, and one line with two of them.
    known = [(family, sentence) for family, sentences in licences.TEMPLATES.items() for sentence in sentences]
    lines = [" ".join([*words[:1500], sentence, *words[1500:3000]]) for _, sentence in known]
    lines.append(" ".join([known[0][1], *words[:1000], "Released under the MIT License."]))
    rows = spark.createDataFrame([*enumerate(lines), (0, lines[0])], "doc_id long, text string")
    found = sorted((r["doc_id"], r["family"], r["text"]) for r in licences.find_licences(rows, licences.learn_licences(docs)).collect())
    expected = [(i, family, lines[i]) for i, (family, _) in enumerate(known)] + [(0, known[0][0], lines[0])]
    assert found == sorted([*expected, (len(known), "Apache-2.0", lines[-1]), (len(known), "MIT", lines[-1])])


def test_windows_cover_the_text(spark):
    for count in (0, 1, 7, 8, 9, 12, 13, 100):
        text = "(" + ", ".join(f"word{i}" for i in range(count)) + ")."
        parts = spark.createDataFrame([(text,)], "text string").select(licences.windows_of(F.col("text"), 8)).first()[0]
        assert parts[0][0] == "(" and parts[-1].endswith(").")
        assert {w for p in parts for w in re.findall(r"\w+", p)} == set(re.findall(r"\w+", text))
        assert all(len(re.findall(r"\w+", p)) <= 8 for p in parts)
