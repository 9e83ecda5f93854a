"""Secret scanning on made-up credentials and look-alikes."""

import random

import numpy as np

from linkrank.llm.secret_labels import labelled_findings
from linkrank.llm.secret_scan import Forest, candidates, common_words, learn_secrets, scan_secrets

HEX = "0123456789abcdef"


def made_up_findings(rng, n):
    """Invented keys after credential names, and addresses, numbers, paths and long words elsewhere."""
    rows = []
    for _ in range(n):
        key = "".join(rng.choices(HEX, k=rng.choice([32, 40])))
        rows.append((key, f'{rng.choice(["token", "api_key", "password"])} = "', '" and', True))
        other = rng.choice(["".join(rng.choices("0123456789", k=16)), f"user.{rng.randrange(999)}@mail.example.com", f"src/main/part{rng.randrange(99)}/file.txt", key])
        rows.append((other, "see the page ", " for more", False))
    return rows


def test_finds_secrets_and_drops_look_alikes(spark):
    rng = random.Random(4)
    findings = spark.createDataFrame(made_up_findings(rng, 300), "candidate string, before string, after string, is_secret boolean")
    forest = learn_secrets(findings)
    held_out = made_up_findings(rng, 100)
    texts = [f"some words {b}{c}{a} the end" for c, b, a, _ in held_out]
    rows = [*enumerate(texts), (None, texts[0]), (500, None), (501, ""), (0, texts[0])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    found = scan_secrets(frame, forest).collect()
    secret = {i for i, f in enumerate(held_out) if f[3]}
    right = len({r.doc_id for r in found} & secret)
    assert right >= 0.98 * len(secret)
    assert len(found) - 2 - right <= 2
    by_id = dict(rows)
    assert all(by_id[r.doc_id][r.start : r.start + r.length] == r.secret for r in found)
    assert scan_secrets(frame.limit(0), forest).collect() == []


def test_forest_separates_a_corner():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 4))
    y = ((x[:, 0] > 0.5) & (x[:, 2] < 0.3)).astype(float)
    forest = Forest.fit(x[:1000], y[:1000])
    assert ((forest.shares(x[1000:]) > 0.5) == (y[1000:] > 0)).mean() > 0.95


def test_one_label_or_none(spark):
    kinds = "candidate string, before string, after string, is_secret boolean"
    documents = spark.createDataFrame([(1, "see 0123456789abcdef0123")], "doc_id long, text string")
    for rows, found in [([], 0), ([("a" * 20, "", "", True)] * 3, 1), ([("a" * 20, "", "", False)], 0), ([("a" * 20, "", "", None)], 0)]:
        assert scan_secrets(documents, learn_secrets(spark.createDataFrame(rows, kinds))).count() == found


#: Common forms of credentials, all invented for the test.
SECRETS = {
    "API_KEY={}\n": "9fK2mQ7xV4bT1zR8wL5n",
    "curl -H 'Authorization: Bearer {}' x": "c2a9F1e7b4D8a6035e1f9b7c",
    '{{"token": "{}"}}': "7d1e9a40c3b2f8e65a90",
    'access_token = "{}"': "b81f0c2d9e7a4f6350d1c2b3a4958677",
    "client_secret = '{}'": "Zx81kQp03LmN7vB2",
    "password: {}\n": "h4nter2x9",
    "the id {} was": "AKIA" + "Q7ZK2MX9RT4WB1LP",
    "push with {} here": "ghp_" + "a8Kd02Lm" * 4 + "Zq3v",
}
OTHERS = ["write to first.last@mail.example.com today", "see https://www.example.com/some/long/path", "number 1234567890123456 is", "a veryveryverylongword here", "password: required"]


def test_common_forms(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    dictionary = common_words(documents)
    forest = learn_secrets(labelled_findings(candidates(documents)), dictionary)
    texts = [f"some text {form.format(key)}" for form, key in SECRETS.items()] + OTHERS
    found = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), forest, dictionary).collect()
    assert {r.doc_id: r.secret for r in found} == dict(enumerate(SECRETS.values()))
