"""Toxic spans, page text, pseudonyms, licences and URL lists on small made-up rows."""

import datetime as dt
import itertools
import random
import re

import numpy as np

from lendlens.llm.license_scan import HEADERS, license_texts, scan_licenses
from lendlens.llm.pseudonyms import pseudonymise
from lendlens.llm.toxicity import score_toxicity, toxic_marginals
from lendlens.llm.url_lists import filter_urls, list_intervals


def test_marginals_match_all_paths():
    rng = np.random.default_rng(0)
    odds, transition = rng.normal(size=9), rng.normal(size=(2, 2))
    starts = np.isin(np.arange(9), [0, 4, 5])
    weights = np.zeros((9, 2))
    for path in itertools.product((0, 1), repeat=9):
        score = sum(odds[t] * s for t, s in enumerate(path)) + sum(transition[path[t - 1], path[t]] for t in range(9) if not starts[t])
        for t, s in enumerate(path):
            weights[t, s] += np.exp(score)
    assert np.allclose(toxic_marginals(odds, starts, transition), weights[:, 1] / weights.sum(axis=1))


def toxic_corpus():
    """Made-up texts in which two invented insults mark the toxic ones."""
    rng = random.Random(0)
    rows = []
    for i in range(400):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randint(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Glorphead!", "snurkface"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    rows = toxic_corpus()
    odd = [(1000, None), (1001, ""), (1002, "İ GLORPHEAD"), (1003, "waa " * 20_000 + "snurkface"), (1003, "waa " * 20_000 + "snurkface")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*[r[:2] for r in rows], *odd]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 4] + [(None, 1), (7, None)], "doc_id long, toxic int")
    got = [r for r in score_toxicity(docs, labels).collect()]
    assert len(got) == len(rows) + len(odd)
    held_out = [(r["score"] >= 0.5) == bool(rows[r["doc_id"]][2]) for r in got if r["doc_id"] < 400 and r["doc_id"] % 4 == 0]
    assert np.mean(held_out) > 0.97
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1000]["score"] == by_id[1001]["score"] < 0.5 and by_id[1000]["toxic_spans"] == []
    assert [r["text"][s["start"]:s["end"]] for r in [by_id[1003]] for s in r["toxic_spans"]] == ["snurkface"]
    assert score_toxicity(docs, labels.limit(0)).where("score >= 0.5").count() == 0
    assert score_toxicity(docs.limit(0), labels).count() == 0


ARTICLE = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='side-bar ad'>Buy</div>"
           "<article><h1>Big &amp; bold</h1><p>One\n two<br>three <b>four<p>Five</p><div id=comments>Nice!</div><script>var t='</p>';</script>"
           "</article><footer>Foot</footer></body></html>")


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data here is made up.
    values = ["4111 1111 1111 1111", "+1 (743) 555-3824", "152.143.123.131", "1984-02-29", "078-05-1120", "jo.smith7@mail.example.com"]
    plain = ["4111 1111 1111 1112", "999.1.1.1", "1984-02-30", "000-12-3456", "2.5.1", "version 1.2", "0000000000000000"]
    docs = [(1, "; ".join(values) + "."), (2, " and ".join(reversed(values))), (3, "; ".join(plain)), (4, None), (5, ""), (5, ""),
            (6, 'token = "24be64439e3e49cf46b2"'), (7, "4111111111111111!!"), (8, "a" * 200_000 + "@")]
    frame = spark.createDataFrame([(*d, 7, "x") for d in docs], "doc_id long, text string, n_chars long, found string")
    got = {r["doc_id"]: r for r in pseudonymise(frame, "k").collect()}
    first = got[1]["text"][:-1].split("; ")
    assert first == list(reversed(got[2]["text"].split(" and "))) and got[1]["n_replaced"] == len(values)
    for old, new in zip(values, first, strict=True):
        assert old != new and (len(old) == len(new) or "." in old)
        if "@" not in old and old.count(".") != 3:
            assert [c if not c.isdigit() else "0" for c in old] == [c if not c.isdigit() else "0" for c in new]
    dt.date.fromisoformat(first[3])
    assert all(int(p) <= 255 for p in first[2].split(".")) and first[5].endswith("@mail.example.com")
    assert got[7]["text"][:16] == first[0].replace(" ", "") and got[7]["text"].endswith("!!")
    assert got[3]["text"] == docs[2][1] and got[3]["n_replaced"] == 0 and got[3]["n_chars"] == 7
    assert got[4]["text"] is None and got[5]["text"] == "" and got[8]["text"] == docs[8][1]
    assert "24be" not in got[6]["text"] and got[1]["found"] == "x" and got[1]["n_chars"] == len(got[1]["text"])
    assert pseudonymise(frame, "other").where("doc_id = 1").first()["text"] != got[1]["text"]
    assert pseudonymise(frame.limit(0), "k").count() == 0


def test_pseudonyms_cover_any_area_code_and_whole_secrets(spark):
    # Phone numbers and secrets here are made up.
    long = "9233A8cd" * 100
    texts = ["+1 (017) 555-7713", "(100) 055-0000", "017-155-7713", 'TOKEN = "9233A8cd9233A8cd"', f"Secret: {long}", "key=eyJhbGciOiJub25lIn0.eyJzdWIiOiJhYmMifQ.c2lnbmVk"]
    got = {r["doc_id"]: r for r in pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    for i, old in enumerate(texts):
        new = got[i]["text"]
        assert got[i]["n_replaced"] == 1 and len(new) == len(old)
        assert [c for c in new if not c.isalnum()] == [c for c in old if not c.isalnum()]
    assert got[3]["text"].startswith('TOKEN = "') and "9233A8cd" not in got[4]["text"]
    assert all(a != b for a, b in zip(got[5]["text"][4:].split("."), texts[5][4:].split("."), strict=True))


def test_pseudonyms_of_further_formats(spark):
    # All values are made up or come from published examples.
    hidden = {"_joe@example.com": r"_[a-z]{3}@example\.com", "password: hunter2!xyz": r"password: [a-z]{6}\d![a-z]{3}",
              "pwd=p@ss1234": r"pwd=[a-z]@[a-z]{2}\d{4}", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "5552234567": r"\d{10}", "+15552234567": r"\+1\d{10}",
              "03/12/1984": r"(0[1-9]|1[0-2])/(0[1-9]|1[0-2])/(19|20)\d\d", "25/12/1984": r"(1[3-9]|2[0-8])/(0[1-9]|1[0-2])/(19|20)\d\d",
              "02/29/1984": r"02/29/(19|20)\d\d", "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d",
              "Bearer abc123.def456.ghi789": r"Bearer [a-z]{3}\d{3}\.[a-z]{3}\d{3}\.[a-z]{3}\d{3}"}
    kept = ["key: internationalisation", "password: required", "GB83 WEST 1234 5698 7654 32", "31/02/1984", "13/13/1984", "1700000000", "+44 20", "1/2 cup", "a bearer of news"]
    texts = [*(f"so {v}, then" for v in hidden), *(f"so {v}, then" for v in kept)]
    got = {r["id"]: r["text"] for r in pseudonymise(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").collect()}
    for i, (value, form) in enumerate(hidden.items()):
        assert re.fullmatch(f"so {form}, then", got[i]) and got[i] != texts[i], (value, got[i])
    assert [got[i] for i in range(len(hidden), len(texts))] == texts[len(hidden):]
    account = re.search("GB[^,]*", got[list(hidden).index("GB82 WEST 1234 5698 7654 32")])[0].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_slashed_dates_never_collide(spark):
    values = [f"{a:02d}/{b:02d}/{y}" for a in range(1, 32) for b in range(1, 32) for y in (1950, 1984, 2001) if min(a, b) <= 12 and max(a, b) <= 28]
    got = [r["text"] for r in pseudonymise(spark.createDataFrame([(v,) for v in values], "text string"), "k").collect()]
    assert len(set(got)) == len(values)


def test_pseudonyms_never_collide(spark):
    # Made-up addresses and dates: all 256 of one network, and 3000 days in a row.
    first = dt.date(1990, 1, 1)
    values = [f"10.0.0.{i}" for i in range(256)] + [str(first + dt.timedelta(days=i)) for i in range(3000)]
    got = [r["text"] for r in pseudonymise(spark.createDataFrame([(v,) for v in values], "text string"), "k").collect()]
    assert len(set(got)) == len(values)


def test_licences_are_matched_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0."),
             ("a/b/c/z.py", None), ("d/w.py", "no word"), ("a/b/c/d/LICENSE", "This work is licensed under the GNU General Public License, version 3."),
             ("a/b/c/d/e/v.py", ""), (None, "text"), ("top.py", "your driving license expired"), ("a/x.py", "code")]
    got = scan_licenses(spark.createDataFrame([(*f, 1) for f in files], "path string, text string, license int")).collect()
    found = {r["path"]: (r["license"], r["license_from"], r["inherited"]) for r in got}
    assert len(got) == len(files)
    assert found["a/LICENSE"] == ("MIT", "a/LICENSE", False) and found["a/x.py"] == ("MIT", "a/LICENSE", True)
    assert found["a/b/y.py"][0] == "Apache-2.0" and found["a/b/c/z.py"] == ("MIT", "a/LICENSE", True)
    assert found["a/b/c/d/e/v.py"] == ("GPL-3.0-only", "a/b/c/d/LICENSE", True)
    assert found["d/w.py"] == found["top.py"] == found[None] == (None, None, False)


def test_licence_files_headers_and_identifiers_are_read(spark):
    full = dict(license_texts()[:-len(HEADERS)])
    gnu = next(text for name, text in HEADERS if name == "GPL-2.0-or-later" and "WARRANTY" in text).split(". ")
    files = [(name, f"Copyright (c) 2020 Some Author\n\n{text}") for name, text in full.items()]
    files += [("GPL-2.0-or-later", "# A tool that counts words.\n#\n# " + ".\n#\n# ".join(gnu) + "\n\nimport os\n" + "print(os.name)\n" * 50),
              ("BSD-3-Clause", f"/* Copyright 2021 Some Author\n\n{full['BSD-3-Clause']}*/\nint main(void) {{ return 0; }}\n" + "int x;\n" * 50),
              ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("MIT OR Apache-2.0", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"),
              (None, "The permission to use the hall is granted by the club, and the license of the bar ends at ten. " * 30)]
    rows = [(f"d{i}/LICENSE", text, name) for i, (name, text) in enumerate(files)] + [("d0/deep/x.py", "code", files[0][0])]
    got = scan_licenses(spark.createDataFrame(rows, "path string, text string, wanted string")).collect()
    assert len(got) == len(rows) and [(r["path"], r["license"]) for r in got if r["license"] != r["wanted"]] == []


def test_urls_are_judged_by_the_list_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad.com", "spam", day(5), "add"), ("bad.com", "spam", day(6), "add"), ("bad.com", "spam", day(9), "remove"), ("x.bad.com", "ads", day(1), "add"),
               ("BAD.com", "spam", day(20), "add"), (None, "spam", day(1), "add"), ("no.com", None, day(3), "add"), ("bad.com", "spam", None, "remove")]
    frame = spark.createDataFrame(entries, "host string, category string, listed_at timestamp, action string")
    assert list_intervals(frame).count() == 4
    captures = [(1, "http://bad.com/a", day(4)), (2, "http://bad.com/a", day(5)), (3, "https://u@www.BAD.com:80/a", day(8)), (4, "http://bad.com", day(9)),
                (5, "http://x.bad.com/", day(7)), (6, "http://notbad.com", day(7)), (7, None, day(7)), (8, "http://bad.com", None), (9, "http://no.com", day(30)),
                (9, "http://no.com", day(30)), (10, "http://bad.com", day(20) - dt.timedelta(minutes=1))]
    rows = spark.createDataFrame([(*c, "x") for c in captures], "page_id long, url string, fetched_at timestamp, host string")
    got = filter_urls(rows, frame).collect()
    assert len(got) == len(captures) and {r["host"] for r in got} == {"x"}
    assert {r["page_id"] for r in got if r["blocked"]} == {2, 3, 5, 9}
    by_id = {r["page_id"]: r for r in got}
    assert by_id[5]["categories"] == ["ads", "spam"] and by_id[5]["listed_host"] == "x.bad.com" and by_id[1]["categories"] == []
    assert filter_urls(rows, frame.limit(0)).where("blocked").count() == 0 and filter_urls(rows.limit(0), frame).count() == 0
