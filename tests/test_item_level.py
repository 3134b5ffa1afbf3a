"""Item lines, ledger and complaint words over small made-up rows and the samples."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest

from orderlens.plans import complaints, items, settlement
from orderlens.plans.fact import retained_orders
from orderlens.sources import schemas as S
from orderlens.sources.readers import load_sources


def plain_words(text: str | None) -> set[str]:
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    kept = "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
    return set("".join(c if unicodedata.category(c)[0] == "L" else " " for c in kept).split())


def plain_terms(rows):
    found, bad, n, n_bad = Counter(), Counter(), 0, 0
    for score, title, message in rows:
        words = plain_words(title) | plain_words(message)
        if score is None or not words:
            continue
        n, n_bad = n + 1, n_bad + (score <= 2)
        found.update(words)
        bad.update(words if score <= 2 else ())
    return {w: (c, bad[w], bad[w] / c / (n_bad / n) if n_bad else None) for w, c in found.items()}


def as_dict(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def assert_same_terms(got, expected):
    assert got.keys() == expected.keys()
    for word, (n, bad, lift) in expected.items():
        assert got[word] == (n, bad, None if lift is None else pytest.approx(lift))


# made-up comments in several scripts, composed and decomposed
COMMENTS = [
    (1, "NÃO", "nao chegou... não!"),
    (5, "한국어 각", unicodedata.normalize("NFD", "한국어")),
    (2, "Ελλάδα ΟΔΟΣ", "Йод ёлка ﬁ x2y"),
    (4, "कोलकाता बाংলা কোন", "İstanbul ǅ Ⅷ \U0001d11e 漢字豈"),
    (None, "ignored", None),
    (1, "123 😀", ""),
    (3, None, "ok_ok don't"),
    (1, "NÃO", "nao chegou... não!"),
]


def reviews_of(spark, rows):
    return spark.createDataFrame([(f"r{i}", "o", s, t, m, None, None) for i, (s, t, m) in enumerate(rows)], S.ORDER_REVIEWS)


def test_complaint_words_in_mixed_scripts(spark):
    assert_same_terms(as_dict(complaints.review_complaint_terms(reviews_of(spark, COMMENTS))), plain_terms(COMMENTS))


def test_complaint_lift_is_null_without_negative_reviews(spark):
    assert as_dict(complaints.review_complaint_terms(reviews_of(spark, [(5, "bom", None)]))) == {"bom": (1, 0, None)}
    assert as_dict(complaints.review_complaint_terms(reviews_of(spark, []))) == {}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_complaint_words_of_all_reviews(spark, request, which):
    reviews = load_sources(spark, request.getfixturevalue(which)).order_reviews
    rows = reviews.select("review_score", "review_comment_title", "review_comment_message").collect()
    assert_same_terms(as_dict(complaints.review_complaint_terms(reviews)), plain_terms(rows))


def order(spark, *ids, status="delivered"):
    return spark.createDataFrame([(i, "c", status, "2017-01-01 00:00:00", None, None, None, "2017-01-09 00:00:00") for i in ids], S.ORDER_HEADERS)


def test_ledger_gives_left_over_cents_to_the_largest_loss(spark):
    line = lambda o, n, seller, price, freight: (o, n, "p", seller, "2017-01-05 00:00:00", price, freight)
    lines = [line("o1", 1, "b", 1.0, 0.0), line("o1", 1, "b", 1.0, 0.0), line("o1", 2, "a", 1.0, 0.0), line("o1", 3, None, None, 1.0), line("o2", 1, "a", None, 0.0)]
    payments = [("o1", 1, "card", 1, 1.0), ("o1", 1, "card", 1, 1.0), ("o1", 2, "voucher", 1, 9.0), ("o2", 1, "card", 1, 5.0), ("o3", 1, "card", 1, 7.0), ("o4", 1, "card", 1, 7.0)]
    got = settlement.seller_payment_ledger(
        order(spark, "o1", "o1", "o2", "o3"), spark.createDataFrame(lines, S.ORDER_ITEMS), spark.createDataFrame(payments, S.ORDER_PAYMENTS)
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("o1", "a", 1.0, 3.34), ("o1", "b", 1.0, 3.33), ("o1", None, 1.0, 3.33), ("o2", None, 0.0, 5.0), ("o3", None, 0.0, 7.0)], key=str
    )


def test_item_fact_versions_and_quarantine(spark, odd_dir, scratch):
    src = load_sources(spark, odd_dir)
    items.write_item_fact(src, scratch)
    stored = items.write_item_fact(src, scratch)
    assert stored.columns == items.ITEM_COLUMNS
    known = {r[0] for r in src.order_headers.select("order_id").collect()}
    kept = {r[0] for r in retained_orders(src.order_headers).select("order_id").collect()}
    lines = [r[0] for r in src.order_items.select("order_id").collect()]
    assert stored.count() == sum(o in kept for o in lines)
    quarantined = items.current_item_table(src, scratch, "quarantine")
    assert sorted(r["order_id"] for r in quarantined.collect()) == sorted(o for o in lines if o not in known)
