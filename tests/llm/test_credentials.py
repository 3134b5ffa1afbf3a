"""The secret scan against a plain search, on long texts, and on values that are pasted everywhere.

All keys are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from orderlens.llm.credentials import KINDS, UNNAMED, find_candidates, find_secrets

FORMS = [
    (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    (r"AKIA[A-Z0-9]+", 0, 16),
    (r"[0-9a-f]+", 0, 32),
]


def made_up_key(rng: random.Random, n: int = 24, letters: str = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") -> str:
    return "a1" + "".join(rng.choice(letters) for _ in range(n))


def noisy_text(rng: random.Random, n: int) -> str:
    parts = ["token=", "API_KEY: '", "Secret ", "AKIA", "é ", " ", "\n", "x", "0123456789abcdef" * 2, "passwd="]
    return "".join(rng.choice(parts) if rng.random() < 0.7 else made_up_key(rng, rng.randrange(2, 40)) for _ in range(n))


def test_named_forms_and_overlaps_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(60):
        text = noisy_text(rng, 40)
        plain = [(m.start(), k, m.end()) for k, (form, group, least) in enumerate(FORMS) for m in re.finditer(form, text, re.A) if len(m[group]) >= least]
        found = [x[:3] for x in find_candidates(text)]
        assert [x for x in found if x[1] < 3] == sorted(plain)
        unnamed = [x for x in found if KINDS[x[1]] == "unnamed"]
        free = {(m.start(), m.end()) for m in UNNAMED.finditer(text) if all(m.end() <= a or b <= m.start() for a, _, b in plain)}
        assert {(a, b) for a, _, b in unnamed} <= free
        # every free token of random letters is long and varied enough to be a key
        assert all(any(a == x[0] for x in unnamed) for a, b in free if re.fullmatch(r"a1[a-zA-Z2-9]{38,}", text[a:b]))


def test_text_full_of_keys():
    rng = random.Random(6)
    line = lambda: f"token={made_up_key(rng)} {made_up_key(rng)}\n"
    found = find_candidates("".join(line() for _ in range(40_000)))
    assert len(found) == 80_000


def test_key_in_many_repositories_of_one_owner_is_an_example(spark):
    rng = random.Random(7)
    template, own, everywhere = (made_up_key(rng) for _ in range(3))
    rows = [(i, f"{template} and", "team") for i in range(12)] + [(20 + i, f"{own} or", "team") for i in range(3)]
    rows += [(30 + i, f"password={everywhere}", f"s{i}") for i in range(3)]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {got[i].spans for i in range(12)} == {""}
    assert {(got[20 + i].spans, got[20 + i].n_live) for i in range(3)} == {("unnamed:0:26", 1)}
    assert {(got[30 + i].spans, got[30 + i].n_live, got[30 + i].n_copied) for i in range(3)} == {("assign:0:35", 0, 1)}
    assert got[30].base_sha256 == hashlib.sha256(b"assign:0:35").hexdigest()
